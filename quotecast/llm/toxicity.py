"""Toxicity categories from a classifier chain of linear models.

The categories are predicted one after the other.  The model of each one sees which
telling words a document holds and the probabilities of all earlier categories.  In
training, these probabilities come from models that didn't see the document
(out-of-fold), so a later model learns how far it can trust them.

Telling words are chosen per category from counts over all labelled documents, by
how unlikely their link with the label is by chance.  The models are then fitted in
NumPy on a bounded number of documents, of which only the telling words are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import held_out, sample_ids, training_texts
from quotecast.llm.wordhash import FOLD, word_hashes
from quotecast.sources.tables import materialize, read_table

LEAST_DOCUMENTS = 3
# Log-likelihood ratio of a word and a label: 15 is exceeded by chance once in 10,000 words.
LEAST_RATIO = 15.0
MOST_WORDS = 1000
MOST_EXAMPLES = 10_000
FOLDS = 5
STEPS = 150
SHRINK = 1e-4


@dataclass
class Link:
    """The linear model of one category in the chain."""

    weights: np.ndarray  # of the telling words, of the earlier categories' log odds, and the constant
    cut: float = 0.5  # the probability from which a document counts as one of the category

    def log_odds(self, rows: np.ndarray, words: np.ndarray, n: int, earlier: np.ndarray) -> np.ndarray:
        k = earlier.shape[1]
        split = len(self.weights) - k - 1
        return np.bincount(rows, self.weights[words], n) + earlier @ self.weights[split : split + k] + self.weights[-1]


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit_link(rows: np.ndarray, words: np.ndarray, earlier: np.ndarray, label: np.ndarray, n_words: int) -> Link:
    """Logistic regression by gradient steps of adaptive length; rows with a negative label are left out."""
    n, used = len(label), label >= 0
    total = max(1, used.sum())
    link = Link(np.zeros(n_words + earlier.shape[1] + 1))
    mean, spread = np.zeros_like(link.weights), np.zeros_like(link.weights)
    for step in range(1, STEPS + 1):
        error = np.where(used, _probability(link.log_odds(rows, words, n, earlier)) - label, 0.0) / total
        slope = np.concatenate([np.bincount(words, error[rows], n_words), error @ earlier, [error.sum()]]) + SHRINK * link.weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        link.weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return link


def best_cut(probability: np.ndarray, label: np.ndarray) -> float:
    """The probability that splits documents with the best balance of precision and recall."""
    probability, label = probability[label >= 0], label[label >= 0]
    if not label.any():
        return 0.5
    order = np.argsort(-probability, kind="stable")
    ranked, found = probability[order], np.cumsum(label[order])
    score = 2 * found / (np.arange(1, len(label) + 1) + label.sum())
    best = int(np.argmax(score))
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def fit_chain(rows: np.ndarray, words: np.ndarray, labels: np.ndarray, n_words: int) -> list[Link]:
    """One model per label column; labels are 0, 1 or -1 for unknown."""
    n = len(labels)
    fold = np.arange(n) % FOLDS
    earlier, chain = np.zeros((n, 0)), []
    for label in labels.T:
        chain.append(fit_link(rows, words, earlier, label, n_words))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            part = fit_link(rows, words, earlier, np.where(fold == k, -1, label), n_words)
            unseen = np.where(fold == k, part.log_odds(rows, words, n, earlier), unseen)
        chain[-1].cut = best_cut(_probability(unseen), label)
        earlier = np.column_stack([earlier, np.clip(unseen, -30, 30)])
    return chain


def _known_words(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text number, number of a known word in it), each once."""
    hashes, owners = word_hashes([t.translate(FOLD) for t in texts])
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[place] == hashes
    pairs = np.unique(owners[hit] * len(known) + place[hit])
    return pairs // len(known), pairs % len(known)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            hashes, owners = word_hashes([(t or b"").translate(FOLD) for t in part.column(1).cast(pa.binary()).to_pylist()])
            bounds = np.searchsorted(owners, np.arange(part.num_rows + 1))
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            names = ["doc_id", *part.schema.names[2:], "words"]
            columns = [part.column(0), *part.columns[2:], pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names)


def _ratio(category: str):
    """Log-likelihood ratio of the table word x label, from counts."""
    both, word, label, n = F.col(f"with_{category}"), F.col("known_" + category), F.col("all_" + category), F.col("docs_" + category)

    def part(seen, margins):
        return F.when(seen > 0, 2 * seen * F.log(seen * n / margins)).otherwise(0.0)

    return (
        part(both, word * label) + part(word - both, word * (n - label))
        + part(label - both, (n - word) * label) + part(n - word - label + both, (n - word) * (n - label))
    )


def telling_words(labelled: DataFrame, categories: list[str]) -> np.ndarray:
    """Sorted hashes of the words whose presence goes with a label, over all labelled documents.

    Each category has its own ``MOST_WORDS`` places, so that its words don't compete with those of others.
    """
    totals = labelled.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"all_{c}") for c in categories],
        *[F.count(c).cast("double").alias(f"docs_{c}") for c in categories],
    ).first().asDict()
    counts = labelled.select(*categories, F.explode("words").alias("word")).groupBy("word").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"with_{c}") for c in categories],
        *[F.count(c).cast("double").alias(f"known_{c}") for c in categories],
        F.count("*").alias("n"),
    ).where(F.col("n") >= LEAST_DOCUMENTS)
    ratios = counts.withColumns({k: F.lit(v) for k, v in totals.items()}).select("word", *[_ratio(c).alias(f"ratio_{c}") for c in categories])
    rated = materialize(ratios.where(F.greatest(F.lit(0.0), *[f"ratio_{c}" for c in categories]) >= LEAST_RATIO), "rated-words")
    best: set[int] = set()
    for c in categories:
        own = rated.where(F.col(f"ratio_{c}") >= LEAST_RATIO).orderBy(F.desc(f"ratio_{c}"), "word").limit(MOST_WORDS)
        best.update(r["word"] for r in own.select("word").collect())
    return np.sort(np.array(list(best), dtype=np.int64).view(np.uint64))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> tuple[np.ndarray, list[Link]]:
    """Telling words and chain, learned from ``labels`` outside the held-out fifth."""
    texts = training_texts(docs, labels, categories)
    kinds = ", ".join(f"{c} int" for c in categories)
    labelled = materialize(texts.mapInArrow(_distinct_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}, words array<long>"), "labelled-words")
    known = telling_words(labelled, categories)
    # The word list has at most MOST_WORDS words a category.
    few = F.array_intersect("words", F.lit(known.view(np.int64).tolist()) if len(known) else F.array().cast("array<bigint>"))
    examples = labelled.join(sample_ids(labelled.select("doc_id"), MOST_EXAMPLES), "doc_id", "left_semi")
    sample = sorted(examples.select("doc_id", *categories, few.alias("words")).collect())
    rows = np.repeat(np.arange(len(sample)), [len(r["words"]) for r in sample])
    found = np.array([w for r in sample for w in r["words"]], dtype=np.int64).view(np.uint64)
    label = np.array([[-1 if r[c] is None else r[c] for c in categories] for r in sample]).reshape(-1, len(categories))
    return known, fit_chain(rows, np.searchsorted(known, found), label, len(known))


def _score(model, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chain = model.value
        for batch in batches:
            n = batch.num_rows
            rows, words = _known_words([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], known)
            earlier = np.zeros((n, 0))
            for link in chain:
                earlier = np.column_stack([earlier, np.clip(link.log_odds(rows, words, n, earlier), -30, 30)])
            found = [_probability(c) for c in earlier.T]
            flags = [p >= link.cut for p, link in zip(found, chain)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found + flags)], ["doc_id", *names])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Probability of each category for every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order of
    the chain; null means unknown.  Returns ``doc_id``, ``held_out``, and for each
    category ``p_<category>`` and whether the document belongs to it, one row per
    input row.  A null or empty text holds no
    telling words; without labels every probability is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_chain(docs, labels, categories))
    names = [*(f"p_{c}" for c in categories), *categories]
    kinds = ["double"] * len(categories) + ["boolean"] * len(categories)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _score(model, names), f"doc_id {kind}, " + ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    )
    return scored.select("doc_id", held_out().alias("held_out"), *names)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table.

    The chain runs over the two judgements that ``labels`` holds: whether a text
    is junk, then whether it is toxic.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity_scores(read_table(spark, folder, "documents"), labels, ["junk", "toxic"])
