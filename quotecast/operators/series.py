"""Per-symbol price series: cleaning, stamp collapsing, previews and tails.

A series is keyed by ``base_currency`` as exact text ('KRN' and ' krn' are
different series) and ordered by ``timestamp`` and then ``id`` in binary text
order, which makes every ordered result deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.columns import is_finite, micros
from quotecast.operators.blocks import BLOCK, block_window, time_block

KEY = "base_currency"
TIME = "timestamp"
TIE = "id"


def clean_prices(ticks: DataFrame) -> DataFrame:
    """Rows with a time, a symbol and a finite amount, as ``(id, base_currency, timestamp, price)``.

    The 32-bit amount widens exactly to a double.  The null checks reach the
    Parquet scan as pushed filters.
    """
    return ticks.where(
        F.col(TIME).isNotNull() & F.col(KEY).isNotNull() & is_finite("amount")
    ).select(TIE, KEY, TIME, F.col("amount").cast("double").alias("price"))


def collapse_stamps(prices: DataFrame, keys=(KEY,)) -> DataFrame:
    """One row per (symbol, timestamp) with the mean price of the rows on that stamp.

    A plain aggregation: Spark combines map-side before the shuffle, so a busy
    symbol costs no more than a quiet one per stamp.
    """
    return prices.groupBy(*keys, TIME).agg(
        F.avg("price").alias("price"), F.count(F.lit(1)).alias("ticks")
    )


def symbols_first_seen(ticks: DataFrame) -> DataFrame:
    """Symbols in order of first appearance, with their tick counts.

    The ranking runs over the per-symbol aggregate (one row per symbol), never
    over ticks.
    """
    per_symbol = (
        ticks.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(KEY)
        .agg(F.min(TIME).alias("first_seen"), F.count(F.lit(1)).alias("ticks"))
    )
    order = Window.orderBy(F.col("first_seen"), F.col(KEY))
    return per_symbol.withColumn("position", F.row_number().over(order).cast("int"))


def first_n_rows(df: DataFrame, n: int, name: str = "position", keys=(KEY,)) -> DataFrame:
    """The first ``n`` rows of every key in (timestamp, id) order, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial per-key limit before the
    shuffle, so at most ``n`` rows per key leave each map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(TIME).asc(), F.col(TIE).asc())
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def last_n_rows(df: DataFrame, n: int, name: str = "recency", keys=(KEY,)) -> DataFrame:
    """The last ``n`` rows of every key, ``recency`` 1 for the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(TIME).desc(), F.col(TIE).desc())
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def chart_lines(rows: DataFrame, lines: list[str], pixels: int, keys=(KEY,), ticks: DataFrame | None = None) -> DataFrame:
    """First, last, lowest and highest value of each line in every pixel column of a chart.

    A drawn line covers its column from the lowest to the highest value and
    meets its neighbours in the first and last one, so these four draw the same
    line as all rows.  A key's first and last stamp are the edges of its chart;
    ``ticks`` may give them where ``rows`` are costly to compute.
    """
    keys = list(keys)
    ends = (rows if ticks is None else ticks).groupBy(*keys).agg(F.min(micros(TIME)).alias("_t0"), F.max(micros(TIME)).alias("_tn"))
    width = F.col("_tn") - F.col("_t0")
    place = F.expr(f"({pixels}L * (unix_micros({TIME}) - _t0)) div nullif(_tn - _t0, 0)")
    pixel = F.when(width == 0, 0).otherwise(F.least(place, F.lit(pixels - 1))).cast("int").alias("pixel")
    # One number for a row's place: its day, then its row of that day.  Grouping by text order would sort all rows once more.
    blocked = rows.select(*keys, TIME, TIE, *lines, time_block(TIME).alias(BLOCK))
    order = F.col(BLOCK) * F.lit(1 << 36) + F.row_number().over(block_window(keys, [TIME, TIE]))
    placed = blocked.withColumn("_order", order).join(ends, keys).select(*keys, pixel, "_order", *lines)
    sums = []
    for i, c in enumerate(lines):
        own = F.when(F.col(c).isNotNull(), F.col("_order"))
        sums += [F.min_by(c, own).alias(f"_first{i}"), F.max_by(c, own).alias(f"_last{i}"), F.min(c).alias(f"_low{i}"), F.max(c).alias(f"_high{i}")]
    parts = ", ".join(f"'{c}', _first{i}, _last{i}, _low{i}, _high{i}" for i, c in enumerate(lines))
    columns = placed.groupBy(*keys, "pixel").agg(*sums)
    return columns.selectExpr(*keys, f"stack({len(lines)}, {parts}) AS (line, first, last, low, high)", "pixel").where("first is not null").select(
        *keys, "line", "pixel", "first", "last", "low", "high"
    )
