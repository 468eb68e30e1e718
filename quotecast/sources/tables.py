"""Batch sources: the Parquet tables a job reads, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, else one in the warehouse.

    Jobs that cut lineage or keep tables between micro-batches write there, so
    that every executor (and a restarted driver) sees the same files.  The
    warehouse is storage that the whole cluster shares, too.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "quotecast", f"{job}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where a costly intermediate (such as a joined pair panel) feeds
    several branches of one plan: later stages scan the written columns
    instead of re-running the joins, and a lost executor re-reads files rather
    than recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
