"""Resampling irregular tick series onto regular grids.

Two resamplers with different meanings:

* :func:`asof_grid` *samples*: the grid is ``t0 + i*step`` from the series'
  first stamp, and each point takes the price of the latest stamp at or before
  it.  Ticks after the last grid point are not sampled.
* :func:`hourly_mean_bars` / :func:`fill_hourly_bars` *average*: clock-aligned
  UTC hours, a mean of per-stamp means, with empty hours carrying the previous
  hour's mean.

Both reduce ticks with map-side combined aggregations first; the only
windows run over the reduced per-key grid, whose size is bounded by the time
range divided by the step, not by the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.columns import MICROS_PER_HOUR, from_micros, micros, utc_hour
from quotecast.operators.series import KEY, TIME, collapse_stamps


def hourly_mean_bars(prices: DataFrame, keys=(KEY,)) -> DataFrame:
    """``(keys, hour, price, ticks)``: mean of per-stamp means per UTC hour."""
    keys = list(keys)
    stamps = collapse_stamps(prices, keys)
    return stamps.groupBy(*keys, utc_hour(TIME).alias("hour")).agg(
        F.avg("price").alias("price"), F.sum("ticks").alias("ticks")
    )


def fill_hourly_bars(bars: DataFrame, keys=(KEY,)) -> DataFrame:
    """Gap-free hourly grid from each key's first to last bar; ``filled`` marks carried hours."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("hour")
    hour_us = micros("hour")
    nxt = F.lead(hour_us).over(w)
    spans = bars.select(
        *keys,
        "hour",
        "price",
        hour_us.alias("_start"),
        F.coalesce(nxt - F.lit(MICROS_PER_HOUR), hour_us).alias("_end"),
    )
    grid = spans.select(
        *keys,
        "hour",
        "price",
        F.explode(F.sequence("_start", "_end", F.lit(MICROS_PER_HOUR))).alias("_us"),
    )
    return grid.select(
        *keys,
        from_micros(F.col("_us")).alias("hour"),
        "price",
        (F.col("_us") != micros("hour")).alias("filled"),
    )


def asof_grid(
    prices: DataFrame,
    step_micros: int,
    keys=(KEY,),
    index: str | None = None,
) -> DataFrame:
    """``(keys, timestamp, price)`` sampled every ``step_micros`` from each key's first stamp.

    Stamps first collapse to their mean.  A stamp at ``u`` is first seen by
    grid point ``ceil((u - t0) / step)``; each grid cell keeps its latest stamp
    (``max`` of a struct, combined map-side), and a window over the cells of
    one key carries a cell's price forward to the next non-empty cell.  With
    ``index`` set, the grid position ``i`` is returned in that column.
    """
    keys = list(keys)
    stamps = collapse_stamps(prices, keys).select(*keys, micros(TIME).alias("_us"), "price")
    bounds = stamps.groupBy(*keys).agg(F.min("_us").alias("_t0"), F.max("_us").alias("_tn"))
    step = F.lit(step_micros)
    cells = (
        stamps.join(bounds, keys)
        .withColumn("_cell", F.ceil((F.col("_us") - F.col("_t0")) / step).cast("long"))
        .withColumn("_last", F.floor((F.col("_tn") - F.col("_t0")) / step).cast("long"))
        .where(F.col("_cell") <= F.col("_last"))
        .groupBy(*keys, "_cell", "_t0", "_last")
        .agg(F.max(F.struct("_us", "price")).alias("_latest"))
    )
    w = Window.partitionBy(*keys).orderBy("_cell")
    upto = F.coalesce(F.lead("_cell").over(w) - F.lit(1), F.col("_last"))
    grid = cells.withColumn("_upto", upto).select(
        *keys,
        "_t0",
        F.col("_latest.price").alias("price"),
        F.explode(F.sequence(F.col("_cell"), F.col("_upto"))).alias("_i"),
    )
    out = grid.select(
        *keys,
        from_micros(F.col("_t0") + F.col("_i") * step).alias(TIME),
        "price",
        *([F.col("_i").alias(index)] if index else []),
    )
    return out
