"""The stored tick table: Parquet partitioned by the UTC date of ``timestamp``.

Upserts by ``id`` rewrite only the date partitions they touch: the merged
rows of those dates are staged first (a table cannot be overwritten while it
is being read) and then written with dynamic partition overwrite, so every
other date stays as it is.  Rerunning an upsert with the same rows rewrites
the same content.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.columns import utc_day
from quotecast.schemas import TICK, TICK_COLUMNS

DATE = "date"


def with_date(ticks: DataFrame) -> DataFrame:
    return ticks.select(*TICK_COLUMNS, utc_day("timestamp").alias(DATE))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_ticks(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The tick table's five columns (the date partition column dropped).

    ``fmt`` and ``options`` select another store, e.g. a connector table
    named by its options, with ``path`` None.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return (reader.load(path) if path else reader.load()).select(*TICK_COLUMNS)


def write_ticks(ticks: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) tick rows, partitioned by UTC date."""
    with_date(ticks).write.mode(mode).partitionBy(DATE).parquet(path)


def upsert_ticks(spark: SparkSession, incoming: DataFrame, path: str, staging_root: str) -> None:
    """Insert or replace rows by ``id``; ``incoming`` must hold each id once."""
    rows = with_date(incoming.select([F.col(f.name).cast(f.dataType) for f in TICK.fields]))
    run = os.path.join(staging_root, f"upsert-{uuid.uuid4().hex}")
    # The incoming rows feed several branches below, so they are computed once.
    rows.write.parquet(os.path.join(run, "incoming"))
    incoming = spark.read.parquet(os.path.join(run, "incoming"))
    if not _exists(spark, path):
        _write_by_date(incoming, path)
        return
    existing = spark.read.parquet(path)
    # Dates whose content changes: where new rows land, and where replaced rows lived.  Hashes of
    # the ids find these; should two ids share one, a date more is rewritten as it is.
    name = F.xxhash64("id").alias("_name")
    replaced = existing.select(DATE, name).join(incoming.select(name), "_name", "left_semi")
    incoming.select(DATE).union(replaced.select(DATE)).distinct().write.parquet(os.path.join(run, "touched"))
    touched = spark.read.parquet(os.path.join(run, "touched"))
    kept = existing.join(F.broadcast(touched), existing[DATE].eqNullSafe(touched[DATE]), "left_semi").join(
        incoming.select("id"), "id", "left_anti"
    )
    # Staged as the rows come; they are brought together by date once, on their way into the table.
    staged = os.path.join(run, "merged")
    kept.select(*TICK_COLUMNS, DATE).unionByName(incoming).write.parquet(staged)
    # A dynamic overwrite never clears a partition it writes nothing to, so
    # dates whose every row moved to another date are overwritten with nothing,
    # one static partition each (a short list: only dates the upsert touched).
    filled = spark.read.parquet(staged).select(F.col(DATE).alias("filled")).distinct()
    emptied = [r[DATE] for r in touched.join(filled, touched[DATE].eqNullSafe(filled["filled"]), "left_anti").collect()]
    _write_by_date(spark.read.parquet(staged).select(*TICK_COLUMNS, DATE), path)
    if emptied:
        _clear_dates(spark, path, emptied)


def _write_by_date(rows: DataFrame, path: str) -> None:
    """Overwrite the dates that ``rows`` has; a date's rows meet in few tasks, and so in few files."""
    writer = rows.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DATE).parquet(path)


def _clear_dates(spark: SparkSession, path: str, dates) -> None:
    name = f"quotecast_ticks_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TICK.fields)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}, `{DATE}` date) USING parquet PARTITIONED BY (`{DATE}`) "
        f"LOCATION '{location}'"
    )
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in TICK.fields)
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{DATE}` = {f"DATE'{d.isoformat()}'" if d else 'NULL'}) "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# ---- compaction --------------------------------------------------------------

BUCKET = "bucket"
ROWS_PER_BUCKET = 20_000_000
# Rows that one task sorts and writes.
ROWS_PER_FILE = 5_000_000


def _fingerprint(ticks: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which don't depend on the order of rows."""
    return tuple(ticks.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*TICK_COLUMNS).cast("decimal(38,0)"))).first())


def compact_ticks(
    spark: SparkSession, ticks: DataFrame, path: str, rows_per_bucket: int = ROWS_PER_BUCKET, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``ticks`` to ``path`` with each symbol's rows together, in time order; returns the table with its ``bucket``.

    All rows of a symbol lie in one bucket.  A bucket's files follow one another
    in order of symbol, time and id, so a busy symbol takes many files and tasks.
    The new table is written beside ``path`` and moves there only if it holds the
    same rows.  A table that was there before, which may be ``ticks`` itself, is
    renamed to ``<path>-before-<run>`` and never deleted.
    """
    run = uuid.uuid4().hex
    staged = f"{path}-staged-{run}"
    before = _fingerprint(ticks)
    # The number of rows alone decides on the buckets, so compacting again moves nothing.
    buckets = max(1, -(-before[0] // rows_per_bucket))
    bucket = F.pmod(F.xxhash64("base_currency"), F.lit(buckets)).cast("int").alias(BUCKET)
    order = [BUCKET, "base_currency", "timestamp", "id"]
    rows = ticks.select(*TICK_COLUMNS, bucket).repartitionByRange(max(1, -(-before[0] // rows_per_file)), *order)
    rows.sortWithinPartitions(*order).write.partitionBy(BUCKET).parquet(staged)
    schema = T.StructType([*TICK.fields, T.StructField(BUCKET, T.IntegerType())])
    written = _fingerprint(spark.read.schema(schema).parquet(staged))
    if written != before:
        raise RuntimeError(f"{staged} holds {written[0]} rows that differ from the {before[0]} rows read; {path} stays as it is")
    if _exists(spark, path):
        _rename(spark, path, f"{path}-before-{run}")
    _rename(spark, staged, path)
    return spark.read.schema(schema).parquet(path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(old)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, jvm.org.apache.hadoop.fs.Path(new)):
        raise RuntimeError(f"{old} can't be renamed to {new}")
