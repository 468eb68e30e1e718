"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact check.

1. Every document becomes its set of five-word shingles and a MinHash signature
   of it.  Documents with the same set form one class, so a group of thousands of
   copies enters the search as a single representative.
2. Representatives that share a band of their signatures are candidates.  Their
   signatures are compared in batches; after each batch a pair is dropped if the
   posterior probability that its similarity reaches the threshold is below
   ``miss_probability``.
3. Survivors are confirmed on their full shingle sets.

No bucket is expanded into all its pairs.  First every member of a bucket is
compared with the bucket's smallest member, which joins large groups of near
copies.  After that only pairs whose ends still lie in different components can
change the result, and these are compared without a limit on their number: in
buckets of up to ``CROWD`` members, those outside the largest component against all
others; in larger ones, by what sets them apart from the rest (``crowds``).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.components import components
from quotecast.llm.crowds import crowd_links
from quotecast.llm.tables import id_list
from quotecast.llm.wordhash import shingle_sets
from quotecast.sources.tables import materialize, read_table

BANDS = 40
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
BATCH = 40
THRESHOLD_PERCENT = 75
# Buckets with more members are searched by differences instead of pair by pair.
CROWD = 16
_HASH_BLOCK = 1 << 16

_rng = np.random.default_rng(7)
_XOR = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_ODD = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """Low 16 bits of the smallest hash per hash function, one row per non-empty set."""
    out = np.full((len(sets), HASHES), 2**32 - 1, dtype=np.uint32)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    values = (values >> np.uint64(32)).astype(np.uint32)
    owners = np.repeat(np.arange(len(sets)), sizes)
    for at in range(0, len(values), _HASH_BLOCK):
        part, own = values[at : at + _HASH_BLOCK], owners[at : at + _HASH_BLOCK]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        rows = own[firsts]
        for k in range(HASHES):
            least = np.minimum.reduceat((part ^ _XOR[k]) * _ODD[k], firsts)
            out[rows, k] = np.minimum(out[rows, k], least)
    return out.astype(np.uint16)


@lru_cache(maxsize=8)
def least_matches(miss_probability: float) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair stays.

    With a uniform prior, the posterior probability of a similarity of at least t
    after m matches in n hashes is P(Binomial(n + 1, t) <= m).
    """
    t, out = THRESHOLD_PERCENT / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if total >= miss_probability:
                out.append(m)
                break
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [(t or b"").lower() for t in part.column(1).cast(pa.binary()).to_pylist()]
            sets = shingle_sets(texts)
            signatures = minhash(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_digest", "signature"],
            )


def shingle_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of distinct shingles, digest of their set, MinHash signature."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _sign, "doc_id long, n_shingles long, set_digest binary, signature binary"
    )


def _prune(miss_probability: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = least_matches(miss_probability)
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, HASHES) for i in (2, 3)
            )
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for step, need in enumerate(least):
                span = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (left[alive, span] == right[alive, span]).sum(axis=1)
                alive = alive[matches[alive] >= need]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(alive)), batch.column(1).take(pa.array(alive)), pa.array(matches[alive])],
                ["a", "b", "matches"],
            )

    return run


def _likely(pairs: DataFrame, classes: DataFrame, miss_probability: float) -> DataFrame:
    """Pairs ``(a, b)`` that stay after the sequential comparison, with their equal hashes."""
    def end(name: str) -> DataFrame:
        return classes.select(F.col("rep").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    sized = pairs.join(end("a"), "a").join(end("b"), "b")
    # Sets whose sizes differ by more than the threshold can't reach it.
    sized = sized.where(100 * F.least("n_a", "n_b") >= THRESHOLD_PERCENT * F.greatest("n_a", "n_b"))
    return sized.select("a", "b", "signature_a", "signature_b").mapInArrow(
        _prune(miss_probability), "a long, b long, matches long"
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for at in range(0, batch.num_rows, 250):
            part = batch.slice(at, 250)
            left, right = (
                shingle_sets([t.lower() for t in part.column(i).cast(pa.binary()).to_pylist()]) for i in (2, 3)
            )
            for i, (x, y) in enumerate(zip(left, right)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= THRESHOLD_PERCENT * (len(x) + len(y) - shared):
                    keep.append(at + i)
        taken = pa.array(keep, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(1).take(taken)], ["a", "b"])


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    pairs = materialize(pairs.select("a", "b"), "pairs")
    ids = id_list(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))))
    texts = materialize(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long"), "links")


def _buckets(classes: DataFrame, *more: str) -> DataFrame:
    """One row for each band of each representative."""
    width = 2 * BAND_ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    return classes.select("rep", *more, F.explode(F.array(*keys)).alias("bucket"))


def _mixed_buckets(classes: DataFrame, linked: DataFrame) -> DataFrame:
    """Rows of buckets whose members the links so far leave in different components."""
    known = classes.select("rep", "n_shingles", "signature").join(
        linked.withColumnRenamed("node", "rep"), "rep", "left"
    ).withColumn("component", F.coalesce("component", "rep"))
    rows = _buckets(known, "n_shingles", "component")
    mixed = rows.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("members")
    )
    return materialize(rows.join(mixed.where("lo != hi").select("bucket", "members"), "bucket"), "mixed-buckets")


def _left_over(rows: DataFrame) -> DataFrame:
    """Bucket pairs whose ends are in different components."""
    sizes = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    outside = rows.join(largest, "bucket").where("component != largest")
    a, b = outside.alias("a"), rows.alias("b")
    return a.join(
        b,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("a.largest")) | (F.col("a.rep") < F.col("b.rep")))
        & (100 * F.least("a.n_shingles", "b.n_shingles") >= THRESHOLD_PERCENT * F.greatest("a.n_shingles", "b.n_shingles")),
    ).select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct()


def near_duplicates(docs: DataFrame, miss_probability: float = 1e-4) -> DataFrame:
    """Near-duplicate group of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (whether the document is that smallest
    one), one row per input row.  Texts are compared with ASCII letters
    lower-cased.  A null or blank text has no shingles and no links, and so keeps
    its own id; a null ``doc_id`` has a null component and is kept.  An empty
    table gives no rows.
    """
    signed = materialize(shingle_signatures(docs), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("rep")),
        "classes",
    )
    rows = _buckets(classes)
    leaders = rows.groupBy("bucket").agg(F.min("rep").alias("leader"), F.count("*").alias("n")).where("n > 1")
    stars = rows.join(leaders, "bucket").where("rep != leader").select(F.col("rep").alias("a"), F.col("leader").alias("b")).distinct()
    best = _likely(stars, classes, miss_probability).groupBy("a").agg(F.max_by("b", F.struct("matches", -F.col("b"))).alias("b"))
    links = _confirmed(best, docs)
    mixed = _mixed_buckets(classes, components(links))
    stars, apart = crowd_links(mixed.where(F.col("members") > CROWD), docs, THRESHOLD_PERCENT)
    pairs = _left_over(mixed.where(F.col("members") <= CROWD)).unionByName(apart).distinct()
    rest = _confirmed(_likely(pairs, classes, miss_probability), docs)
    linked = components(links.unionByName(stars).unionByName(rest))
    member = classes.join(linked, classes["rep"] == linked["node"], "left").select(
        "set_digest", F.coalesce("component", "rep").alias("component")
    )
    out = signed.select("doc_id", "n_shingles", "set_digest").join(member, "set_digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
