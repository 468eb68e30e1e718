"""Helpers for tables of document ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize

# Ids up to this number (8 bytes each) go to every executor instead of shuffling all texts.
BROADCAST_IDS = 1_000_000


def id_list(ids: DataFrame, name: str = "ids") -> DataFrame:
    """The distinct ids, written once; marked for broadcast only if they are few."""
    ids = materialize(ids.distinct(), name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with a number ``row`` of its own; written once, so that the numbers stay.

    Ids may be null or repeated, so they can't tell rows apart.
    """
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def sample_ids(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` ids in the order of a hash of them, for broadcast."""
    name = ids.columns[0]
    picked = ids.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), name).limit(most)
    return F.broadcast(materialize(picked, "sample"))


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` picks; its columns stay.

    ``find`` gets the ``text`` of every row, with the row's number as ``doc_id``,
    and returns the ``doc_id`` of the rows to drop.
    """
    rows = numbered(docs)
    dropped = find(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"))
    return rows.join(id_list(dropped, "dropped"), "row", "left_anti").select("doc.*")


def held_out() -> Column:
    """True for the fifth of all documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, columns: list[str], most: int | None = None) -> DataFrame:
    """``doc_id``, ``text`` and the label columns of documents to learn from.

    Leaves out the held-out fifth and ids without any label.  A document with
    several label rows gets the largest value of each column.  With ``most``,
    at most that many documents are taken, in the order of a hash of their ids.
    """
    known = labels.where(~held_out() & F.coalesce(*columns).isNotNull()).groupBy("doc_id").agg(
        *[F.max(c).cast("int").alias(f"label_{c}") for c in columns]
    )
    if most is not None:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = materialize(known, "labels")
    if known.count() <= BROADCAST_IDS:
        known = F.broadcast(known)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(known, "doc_id").select("doc_id", "text", *[F.col(f"label_{c}").alias(c) for c in columns])
