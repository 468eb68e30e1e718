"""Exact token counts, also of documents too large to encode in one piece.

A huge document is cut into overlapping chunks that are encoded apart from each
other, so one document spreads over many tasks and each task's memory stays small.
Neighbouring chunks are then spliced at a boundary that both have in their overlap.

Which boundaries are safe: the tokenizer first splits a text into words by a scan
from left to right that looks at most ``LOOK_AHEAD`` characters ahead, and merges
bytes only inside a word.  What follows a word's start depends on nothing before
it.  So a word start found by both chunks, far enough from the left chunk's end,
is one of the whole text, and both chunks agree with the whole text from there on.
If an overlap has no common word start (one endless word, say), the document is cut
again with a wider overlap, up to encoding it whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize, read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 512
WIDEN = 16
LIMIT = 512
# Contractions need three characters, special tokens their own length.
LOOK_AHEAD = 3
_BATCH_CHARS = 1 << 19


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Token ends then are exact, white space included; ids don't change.
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def _count(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            counts: list[int] = []
            while len(counts) < len(texts):
                end, size = len(counts), 0
                while end < len(texts) and size < _BATCH_CHARS:
                    size += len(texts[end])
                    end += 1
                counts += [len(e.ids) for e in tokenizer.encode_batch_fast(texts[len(counts) : end], add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def _cut(chunk: int, overlap: int):
    """Cut every text into chunks; each starts ``overlap`` characters before the last one's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "number", "start", "last", "text"]
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = number = 0
                while True:
                    last = start + chunk >= len(text)
                    row = [[key], [number], [start], [last], [text[start : start + chunk]]]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in row], names)
                    if last:
                        break
                    start, number = start + chunk - overlap, number + 1

    return run


def _encode(definition, overlap: int, margin: int):
    """Per chunk, its tokens and the word starts in its overlaps, with the tokens before each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        kind = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
        for batch in batches:
            heads, tails, counts = [], [], []
            for row in batch.to_pylist():
                encoded = tokenizer.encode(row["text"], add_special_tokens=False)
                words, offsets, size = encoded.word_ids, encoded.offsets, len(row["text"])
                head, tail = [], []
                i = 0
                while i < len(words) and offsets[i][0] < overlap:
                    if i and words[i] != words[i - 1]:
                        head.append({"at": row["start"] + offsets[i][0], "before": i})
                    i += 1
                i = len(words) - 1
                while i > 0 and offsets[i][0] >= size - overlap:
                    if words[i] != words[i - 1] and offsets[i][0] <= size - margin:
                        tail.append({"at": row["start"] + offsets[i][0], "before": i})
                    i -= 1
                heads.append(head if row["number"] else [])
                tails.append([] if row["last"] else tail)
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(4)), pa.array(counts, pa.int64()), pa.array(heads, kind), pa.array(tails, kind)],
                ["key", "number", "start", "last", "n", "head", "tail"],
            )

    return run


def _splice(chunks: DataFrame) -> DataFrame:
    """Tokens of every text from its chunks; null where two neighbours have no common word start."""
    order = Window.partitionBy("key").orderBy("number")
    joined = chunks.withColumn("left", F.lag("tail").over(order))
    places = F.array_intersect(F.transform("head", lambda x: x["at"]), F.transform("left", lambda x: x["at"]))

    def before(side: str):
        return F.get(F.filter(side, lambda x: x["at"] == F.col("place")), F.lit(0))["before"]

    # What the left chunk counts from the common start on, the right one counts, too.
    spliced = joined.withColumn("place", F.array_min(places)).withColumn("skipped", before("head")).withColumn("used", before("left"))
    own = F.when(F.col("number") == 0, 0).otherwise(F.col("used") - F.col("skipped"))
    # The n of a chunk that is followed by another one is replaced by what that one says is used of it.
    return spliced.groupBy("key").agg(
        F.sum(own + F.when(F.col("last"), F.col("n")).otherwise(0)).alias("n_tokens"),
        F.max((F.col("number") > 0) & F.col("place").isNull()).alias("apart"),
    )


def _huge(texts: DataFrame, definition, margin: int, chunk: int, overlap: int) -> DataFrame:
    """Token counts of huge texts by ``key``."""
    counted = None
    while True:
        cut = texts.mapInArrow(_cut(chunk, overlap), "key string, number long, start long, last boolean, text string")
        # Deal the chunks of one text to many tasks.
        chunks = cut.repartition("key", "number").mapInArrow(
            _encode(definition, overlap, margin),
            "key string, number long, start long, last boolean, n long, "
            "head array<struct<at: long, before: long>>, tail array<struct<at: long, before: long>>",
        )
        found = materialize(_splice(chunks), "spliced")
        done = found.where("not apart").select("key", "n_tokens")
        counted = done if counted is None else counted.unionByName(done)
        apart = found.where("apart").select("key")
        if apart.isEmpty():
            return counted
        texts = texts.join(apart, "key", "left_semi")
        chunk, overlap = chunk * WIDEN, overlap * WIDEN


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``tokenizer_file`` is a byte-level BPE definition of the ``tokenizers``
    library.  Counts equal those of encoding each text in one piece without
    added special tokens, truncation or padding.  Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one row per input row.
    A null text counts as empty: no bytes, no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    parsed = json.loads(text)
    splitter = parsed["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parsed["normalizer"]:
        raise ValueError(f"{tokenizer_file} isn't a byte-level BPE without normalizer and prefix space")
    margin = max([LOOK_AHEAD, *(len(t["content"]) for t in parsed["added_tokens"])])
    definition = docs.sparkSession.sparkContext.broadcast(text)

    kind = docs.schema["doc_id"].dataType.simpleString()
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text"))
    huge = F.length("text") > 2 * chunk
    small = rows.where(~huge).mapInArrow(_count(definition), f"doc_id {kind}, n_bytes long, n_tokens long")
    # Copies of a huge text are encoded once.
    large = materialize(rows.where(huge).withColumn("key", F.sha2("text", 256)), "huge-texts")
    counted = small
    if not large.isEmpty():
        texts = large.groupBy("key").agg(F.first("text").alias("text"))
        found = _huge(texts, definition, margin, chunk, overlap)
        counted = small.unionByName(large.join(found, "key").select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)
