"""Exact duplicates by skew-safe combining, in DataFrame operations only.

Copies are combined in three steps, each of which groups by the digest *and* the
full text, so texts that share a digest are never taken for equal:

1. within each task, where grouping starts before anything is shuffled;
2. per salt, so that the copies of one very common text that remain spread over
   ``SALTS`` tasks;
3. over the salts, where at most ``SALTS`` rows of a text are left.

Rows then find their group by two independent digests of the text, so that the
texts themselves aren't shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize, read_table

SALTS = 16


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))


def combine_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``text``, ``keep_id`` (largest ``doc_id``), ``group_size``."""
    # The salt is the task that read a row: its copies of a text leave it as one row.
    salted = _texts(docs).withColumn("salt", F.spark_partition_id() % SALTS)
    per_salt = salted.groupBy("text_sha256", "text", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return per_salt.groupBy("text_sha256", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Copy group of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``keep_id`` (largest ``doc_id`` with the same text),
    ``group_size``, ``kept`` and ``text_sha256``, one row per input row.  A null
    text counts as empty.  Rows that repeat a ``doc_id`` and its text count in
    ``group_size`` and are kept or dropped together.  A null ``doc_id`` is never
    the largest one unless its whole group has none, and such a group is kept.
    An empty table gives no rows.
    """
    groups = materialize(combine_copies(docs).select("text_sha256", F.md5("text").alias("second"), "keep_id", "group_size"), "copies")
    rows = _texts(docs).select("doc_id", "text_sha256", F.md5("text").alias("second"))
    out = rows.join(groups, ["text_sha256", "second"])
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark, folder: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
