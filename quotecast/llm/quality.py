"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors of its words, of repeated words and of
the byte n-grams inside words, all hashed to ``BUCKETS`` vectors, followed by a
softmax over the two labels.  Vectors and output layer are trained together by stochastic gradient
descent in NumPy on a bounded sample of labelled documents.

The model is linear in the average, so scoring needs one number for each bucket:
the difference of the two output scores that its vector adds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import held_out, training_texts
from quotecast.llm.wordhash import blocks, span_hashes, word_spans
from quotecast.sources.tables import read_table

BITS = 15
BUCKETS = 1 << BITS
NGRAMS = (3, 4)
DIMENSIONS = 8
EPOCHS = 12
RATE = 1.0
MOST_EXAMPLES = 3000
KEEP_FROM = 0.3

_END_OF_TEXT = 0
_REPEATED_WORD = 1
_SPACES = bytes(32 if b in b" \t\n\r\x0b\x0c" else b for b in range(256))


def _buckets(held: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of all features of some texts joined by spaces.

    Features are the words, the pairs of equal neighbouring words (one bucket for
    all of them) and the n-grams inside words.

    An n-gram may start or end with the space beside a word, which marks the
    word's edge, but has none inside.
    """
    data = np.frombuffer((b" " + b" ".join(held) + b" ").translate(_SPACES), dtype=np.uint8)
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends)
    yield starts, (words >> np.uint64(64 - BITS)).astype(np.int64)
    again = starts[1:][words[1:] == words[:-1]]
    yield again, np.full(len(again), _REPEATED_WORD)
    space = data == 32
    for n in NGRAMS:
        last = len(data) - n + 1
        if last <= 0:
            continue
        code, inner = np.full(last, n, dtype=np.uint32), np.zeros(last, dtype=bool)
        for k in range(n):
            code = code * np.uint32(257) + data[k : k + last]
            if 0 < k < n - 1:
                inner |= space[k : k + last]
        at = np.flatnonzero(~inner)
        yield at, ((code[at] * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)


def _averages(texts: list[bytes], value: np.ndarray) -> np.ndarray:
    """Mean of ``value`` over the features of every text."""
    total, count = np.full(len(texts), value[_END_OF_TEXT], dtype=np.float64), np.ones(len(texts))
    for numbers, held in blocks(texts):
        firsts = np.cumsum([1] + [len(p) + 1 for p in held[:-1]]) - 1
        for at, bucket in _buckets(held):
            bounds = np.append(np.searchsorted(at, firsts), len(at))
            sums = np.concatenate(([0.0], np.cumsum(value[bucket])))
            np.add.at(total, numbers, sums[bounds[1:]] - sums[bounds[:-1]])
            np.add.at(count, numbers, np.diff(bounds))
    return total / count


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of every text with their share of its features."""
    for batch in batches:
        buckets, shares = [], []
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            counts = np.zeros(BUCKETS)
            counts[_END_OF_TEXT] = 1
            for _, held in blocks([text or b""]):
                for _, bucket in _buckets(held):
                    counts += np.bincount(bucket, minlength=BUCKETS)
            found = np.flatnonzero(counts)
            buckets.append(found.astype(np.int32).tobytes())
            shares.append((counts[found] / counts.sum()).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["label", "buckets", "shares"]
        )


def train(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Fit the embedding model; returns each bucket's difference of output scores.

    ``examples`` are label, buckets and shares.  Without examples all values are
    0 and every text scores 0.5.
    """
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output = np.zeros((DIMENSIONS, 2))
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            label, buckets, shares = examples[i]
            mean = shares @ vectors[buckets]
            scores = mean @ output
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            rate = RATE * (1 - step / steps)
            back = output @ error
            output -= rate * np.outer(mean, error)
            vectors[buckets] -= rate * shares[:, None] * back
            step += 1
    return vectors @ (output[:, 1] - output[:, 0])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Train on at most ``most`` labelled documents outside the held-out fifth."""
    sample = training_texts(docs, labels, ["quality"], most)
    rows = sample.orderBy("doc_id").select("text", "quality").mapInArrow(_features, "label int, buckets binary, shares binary")
    return train([(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in rows.collect()])


def _scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_averages([t or b"" for t in texts.cast(pa.binary()).to_pylist()], model)))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model.value))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Learns from ``labels`` (``doc_id``, ``quality``), except for the held-out
    fifth of all ids.  Returns ``doc_id``, ``held_out``, ``score`` (probability
    of label 1) and ``predicted`` (1 from ``KEEP_FROM``), one row per input row.
    Null and empty texts share one score.  Label rows that are null count as not
    labelled; without any label every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_score(model), f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, with all their columns, without the documents predicted to be of low quality.

    Every row is judged by its own text, whatever its ``doc_id``.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), model.value) >= KEEP_FROM))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
