"""Typing a tick snapshot that was read as text, and choosing rows to merge.

Three UTC time forms are accepted, each matched exactly before parsing:

* ``2026-02-20T08:53:50.817Z``
* ``2026-02-20 08:53:50.817000+00:00``
* ``2026-02-20 08:53:50`` (no zone: read as UTC)

Anything else (a bare date, ``0``, ``N/A``, empty) is not a usable time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.columns import finite_or_null, number_text

ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
SPACE_MICROS_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\+00:00$"
SPACE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

SNAPSHOT_REJECTS = ["bad_timestamp", "no_amount", "no_symbol"]


def parse_snapshot_time(text: Column) -> Column:
    """UTC timestamp from one of the three snapshot forms, else null."""
    return (
        F.when(text.rlike(ISO_MILLIS_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
        .when(
            text.rlike(SPACE_MICROS_OFFSET),
            F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")),
        )
        .when(
            text.rlike(SPACE_SECONDS),
            F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        )
    )


def is_header_line(rows: DataFrame) -> Column:
    return (F.col("id") == F.lit("id")) & (F.col("timestamp") == F.lit("timestamp"))


def type_snapshot(text_rows: DataFrame) -> DataFrame:
    """Typed ticks plus ``reject_reason``; header lines inside the data are dropped."""
    body = text_rows.where(~F.coalesce(is_header_line(text_rows), F.lit(False)))
    ts = parse_snapshot_time(F.col("timestamp"))
    amount = finite_or_null(number_text("amount").try_cast("double"))
    typed = body.select(
        "id",
        amount.alias("amount"),
        "base_currency",
        "target_currency",
        ts.alias("timestamp"),
        F.col("timestamp").alias("timestamp_text"),
        F.col("amount").alias("amount_text"),
    )
    reason = (
        F.when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("amount").isNull(), "no_amount")
        .when(F.col("base_currency").isNull(), "no_symbol")
    )
    return typed.withColumn("reject_reason", reason)


def latest_usable_per_id(typed: DataFrame) -> DataFrame:
    """One usable snapshot row per id: the one with the latest timestamp.

    Remaining ties go to the larger amount, then symbol, then quote currency,
    so reruns pick the same row.

    Rows of one id are few, so the window per id stays small even when the
    snapshot is large.
    """
    usable = typed.where(F.col("reject_reason").isNull())
    w = Window.partitionBy("id").orderBy(
        F.col("timestamp").desc(),
        F.col("amount").desc(),
        F.col("base_currency").desc(),
        F.col("target_currency").desc_nulls_last(),
    )
    return usable.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "id",
        F.col("amount").cast("float").alias("amount"),
        "base_currency",
        "target_currency",
        "timestamp",
    )
