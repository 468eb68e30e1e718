"""The document pipeline: what of a corpus goes into training, and how often.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept and returns a DataFrame.  ``folder`` holds the tables that stages
look things up in (``labels``, ``benchmark``).  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.benchmark_leaks import find_leaks
from quotecast.llm.exact_duplicates import exact_duplicates
from quotecast.llm.near_duplicates import near_duplicates
from quotecast.llm.quality import drop_low_quality
from quotecast.llm.source_mix import mix_sources
from quotecast.llm.tables import BROADCAST_IDS, id_list, numbered, without
from quotecast.sources.tables import materialize, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text, also where ids are null or repeated."""
    rows = numbered(docs)
    # Among rows with the largest id of a group, the row number decides.
    copies = exact_duplicates(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")).where("not kept")
    return rows.join(id_list(copies.select("doc_id.row"), "copies"), "row", "left_anti").select("doc.*")


def keep_one_variant(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, lambda texts: near_duplicates(texts).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = read_table(spark, folder, "benchmark")
    return without(docs, lambda texts: find_leaks(texts, benchmark).where(F.size("spans") > 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighted mix takes, with the number of copies of each.

    The number is in ``copies``, or in ``mix_copies`` if the documents have such a column themselves.
    """
    name = "copies"
    while name in {c.lower() for c in docs.columns}:
        name = f"mix_{name}"
    rows = numbered(docs)
    mixed = mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), carried=("row",))
    taken = materialize(mixed.where("copies > 0").select("row", "copies"), "mix")
    # A list this short goes to every executor instead of shuffling all texts.
    taken = F.broadcast(taken) if taken.count() <= BROADCAST_IDS else taken
    return rows.join(taken, "row").select("doc.*", F.col("copies").alias(name))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_variant),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
