"""Data-quality and feed-health reports over ticks and topic messages.

All of them are single-pass aggregations (combined map-side) or a window over
an already reduced per-key table.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, is_finite, micros, utc_day, utc_hour
from quotecast.operators.blocks import HALO, block_window, with_blocks
from quotecast.operators.envelopes import MESSAGE_KEY, decode_messages, distinct_messages
from quotecast.operators.series import KEY, TIME

# The fixed checks of the tick table, in report order.
TICK_CHECKS = [
    "null_id",
    "repeated_id",
    "null_amount",
    "bad_amount",
    "nonpositive_amount",
    "null_base",
    "untidy_base",
    "null_target",
    "non_usd_target",
    "null_timestamp",
]


def tick_table_checks(ticks: DataFrame) -> DataFrame:
    """``(check, failing_rows)``: one row per check in :data:`TICK_CHECKS`.

    The per-row checks are one global aggregation; the repeated-id check
    counts rows per id (map-side combined) rather than self-joining.  Both
    sides reduce to one row before they are put together.
    """
    amount = F.col("amount")
    base = F.col("base_currency")
    target = F.col("target_currency")
    flags = {
        "null_id": F.col("id").isNull(),
        "null_amount": amount.isNull(),
        "bad_amount": amount.isNotNull() & ~is_finite(amount),
        "nonpositive_amount": is_finite(amount) & (amount <= 0),
        "null_base": base.isNull(),
        "untidy_base": base.isNotNull() & (base != F.upper(F.regexp_replace(base, r"^\s+|\s+$", ""))),
        "null_target": target.isNull(),
        "non_usd_target": target.isNotNull() & (target != F.lit("USD")),
        "null_timestamp": F.col(TIME).isNull(),
    }
    totals = ticks.agg(*[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(name) for name, c in flags.items()])
    stack = ", ".join(f"'{name}', CAST({name} AS BIGINT)" for name in flags)
    per_row = totals.selectExpr(f"stack({len(flags)}, {stack}) AS (check, failing_rows)")
    repeated = (
        ticks.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("failing_rows"))
        .select(F.lit("repeated_id").alias("check"), "failing_rows")
    )
    return per_row.unionByName(repeated)


def unlisted_symbols(ticks: DataFrame, universe: DataFrame) -> DataFrame:
    """Tick symbols absent (as exact text) from the configured universe, with volume and range."""
    listed = universe.select(F.col("symbol").alias(KEY)).where(F.col(KEY).isNotNull())
    unlisted = ticks.where(F.col(KEY).isNotNull()).join(listed, KEY, "left_anti")
    return unlisted.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min(TIME).alias("first_seen"),
        F.max(TIME).alias("last_seen"),
    )


def feed_gaps(
    prices: DataFrame, min_gap_seconds: int = 3600, block_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between consecutive distinct stamps of a symbol.

    Stamps are first reduced to distinct values; the previous stamp comes from
    a blocked window with a one-row halo, so a busy symbol is split by time.
    """
    stamps = prices.select(KEY, TIME).distinct()
    framed = with_blocks(stamps, [KEY], [TIME], halo=1, block_micros=block_micros)
    w = block_window([KEY], [TIME])
    prev = F.lag(TIME).over(w)
    gaps = (
        framed.withColumn("gap_start", prev)
        .where(~F.col(HALO) & F.col("gap_start").isNotNull())
        .withColumn(
            "gap_seconds",
            F.floor((micros(TIME) - micros("gap_start")) / F.lit(MICROS_PER_SECOND)).cast("long"),
        )
        .where(micros(TIME) - micros("gap_start") > F.lit(min_gap_seconds * MICROS_PER_SECOND))
    )
    return gaps.select(KEY, "gap_start", F.col(TIME).alias("gap_end"), "gap_seconds")


def daily_price_percentiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol and UTC day: exact tick count, approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a busy symbol-day needs no sort of its ticks; its
    answers are values of the group within rank error ``n / accuracy``.
    """
    pct = F.percentile_approx("price", [0.5, 0.95], accuracy)
    out = prices.groupBy(KEY, utc_day(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), pct.alias("_p")
    )
    return out.select(KEY, "day", "ticks", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def distinct_symbols_per_hour(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct symbols per UTC hour (HyperLogLog++)."""
    rows = ticks.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
    return rows.groupBy(utc_hour(TIME).alias("hour")).agg(
        F.approx_count_distinct(KEY, rsd).alias("symbols")
    )


def reject_counts(records: DataFrame) -> DataFrame:
    """Messages per UTC day and validation outcome (``ok`` for usable ones)."""
    decoded = decode_messages(distinct_messages(records))
    return decoded.groupBy(
        utc_day("timestamp").alias("day"),
        F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("reject_reason"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct messages, archive copies, and producer resends.

    A resend is a message whose value bytes and timestamp equal another
    message's; each such group adds its size minus one.
    """
    per_message = records.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("value").alias("value"),
        F.first("timestamp").alias("timestamp"),
    )
    per_day_rows = per_message.groupBy(utc_day("timestamp").alias("day")).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("messages")
    )
    resends = (
        per_message.where(F.col("value").isNotNull())
        .groupBy("value", "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.sum(F.col("_n") - 1).alias("resent"))
    )
    out = per_day_rows.join(resends, "day", "left")
    return out.select(
        "day",
        F.col("rows").cast("long").alias("rows"),
        F.col("messages").cast("long").alias("messages"),
        (F.col("rows") - F.col("messages")).cast("long").alias("copies"),
        F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"),
    )


def missing_positions(records: DataFrame) -> DataFrame:
    """Unbroken runs of offsets absent between two messages of a topic partition.

    Every message marks its own position as present and the next one as
    expected, so one aggregation by position finds where runs begin and end.
    Only these ends are ordered per partition, never all its messages.
    """
    part = ["topic", "partition"]
    marks = F.array(
        F.struct(F.col("offset").alias("at"), F.col("timestamp").alias("own"), F.lit(None).cast("timestamp").alias("prev")),
        F.struct((F.col("offset") + 1).alias("at"), F.lit(None).cast("timestamp").alias("own"), F.col("timestamp").alias("prev")),
    )
    positions = records.select(*part, F.inline(marks)).groupBy(*part, "at").agg(
        F.max("own").alias("own"), F.max("prev").alias("prev")
    )
    ends = positions.where(F.col("own").isNull() | F.col("prev").isNull())
    by_offset = Window.partitionBy(*part).orderBy("at")
    runs = ends.withColumn("_next", F.lead("at").over(by_offset)).withColumn("after", F.lead("own").over(by_offset))
    return runs.where(F.col("own").isNull() & F.col("_next").isNotNull()).select(
        *part,
        F.col("at").alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("at")).alias("missing"),
        F.col("prev").alias("before"),
        "after",
    )


def poll_latency(outcomes: DataFrame) -> DataFrame:
    """Per round and symbol: time since the symbol's and the round's previous request, and failures in a row.

    ``outcomes`` are poll replies with a ``reason``, null for those that gave a price.
    """
    rows = outcomes.groupBy("round_no", "symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("requested_at"),
        F.every(F.col("reason").isNotNull()).alias("failed"),
    )
    of_symbol = Window.partitionBy("symbol").orderBy("requested_at", "round_no")
    of_round = Window.partitionBy("round_no").orderBy("requested_at", "symbol")

    def since(window):
        gap = micros("requested_at") - F.lag(micros("requested_at")).over(window)
        return F.floor(gap / F.lit(1000)).cast("long")

    number = F.row_number().over(of_symbol)
    last_good = F.last(F.when(~F.col("failed"), F.col("_number")), ignorenulls=True).over(of_symbol)
    return rows.withColumn("_number", number).select(
        "round_no",
        "symbol",
        "requests",
        "requested_at",
        since(of_symbol).alias("since_symbol_ms"),
        since(of_round).alias("since_request_ms"),
        "failed",
        (F.col("_number") - F.coalesce(last_good, F.lit(0))).cast("long").alias("failure_streak"),
    )


def _plain_spelling(symbol: str):
    """A symbol without outer white space, the letters A to Z in lower case."""
    return F.translate(F.btrim(symbol, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)


def repair_outcomes(ticks: DataFrame, universe: DataFrame) -> DataFrame:
    """Ticks with their symbol as listed, and an ``outcome`` that says whether they can be used.

    A symbol that differs from exactly one listed symbol only in case or outer
    white space is renamed to it.  Repairing repaired ticks changes nothing.
    """
    listed = (
        universe.where(F.col("symbol").isNotNull())
        .groupBy(_plain_spelling("symbol").alias("_plain"))
        .agg(F.collect_set("symbol").alias("_listed"))
    )
    base = F.col(KEY)
    known = ticks.withColumn("_plain", _plain_spelling(KEY)).join(listed, "_plain", "left")
    outcome = (
        F.when(F.col(TIME).isNull(), "no_timestamp")
        .when(~is_finite("amount"), "bad_amount")
        .when(base.isNull(), "no_symbol")
        .when(F.array_contains("_listed", base), "kept")
        .when(F.size("_listed") == 1, "renamed")
        .otherwise("unlisted")
    )
    named = known.withColumn("outcome", outcome)
    return named.withColumn(KEY, F.when(F.col("outcome") == "renamed", F.col("_listed")[0]).otherwise(base)).select(
        *ticks.columns, "outcome"
    )
