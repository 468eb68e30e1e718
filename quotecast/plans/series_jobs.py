"""Jobs over the tick table: clean series, resampled grids, previews and averages.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR
from quotecast.operators import resample, series, smoothing
from quotecast.sources.tables import read_table


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_ticks")


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return series.clean_prices(ticks(spark, folder))


def clean_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Clean per-symbol series: rows with a time, a symbol and a finite price."""
    return clean_prices(spark, folder).select("id", "base_currency", "timestamp", "price")


def collapse_duplicate_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per symbol and stamp with the mean price and the tick count."""
    return series.collapse_stamps(clean_prices(spark, folder)).select(
        "base_currency", "timestamp", "price", "ticks"
    )


def distinct_symbols_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols in order of first appearance, as offered to forecast users."""
    return series.symbols_first_seen(ticks(spark, folder)).select(
        "base_currency", "first_seen", "ticks", "position"
    )


def hourly_mean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clock-hour mean prices (mean of per-stamp means); empty hours give no row."""
    return resample.hourly_mean_bars(clean_prices(spark, folder)).select(
        "base_currency", "hour", "price"
    )


def hourly_mean_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means on a gap-free grid, empty hours carrying the previous mean."""
    bars = resample.hourly_mean_bars(clean_prices(spark, folder))
    return resample.fill_hourly_bars(bars).select("base_currency", "hour", "price", "filled")


def asof_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Last price at or before each hour from every symbol's first tick."""
    return resample.asof_grid(clean_prices(spark, folder), MICROS_PER_HOUR)


def asof_daily_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Last price at or before each day (86,400 s) from every symbol's first tick."""
    return resample.asof_grid(clean_prices(spark, folder), MICROS_PER_DAY)


def simple_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Five-tick simple moving average of every symbol, one value per tick."""
    out = smoothing.moving_averages(clean_prices(spark, folder), window=5, span=None)
    return out.select("id", "base_currency", "timestamp", "price", "sma")


def exponential_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive span-5 exponential moving average of every symbol, one value per tick."""
    out = smoothing.moving_averages(clean_prices(spark, folder), window=None, span=5)
    return out.select("id", "base_currency", "timestamp", "price", "ema")


def moving_average_report(spark: SparkSession, folder: str) -> DataFrame:
    """The last ten ticks of every symbol with both averages over the full history."""
    last = smoothing.latest_moving_averages(clean_prices(spark, folder), 10)
    return last.select("base_currency", "id", "timestamp", "price", "sma", "ema", "recency")


def moving_average_chart(spark: SparkSession, folder: str, pixels: int = 1200) -> DataFrame:
    """Every symbol's price and moving averages, reduced to what a chart ``pixels`` wide shows."""
    prices = clean_prices(spark, folder)
    return series.chart_lines(smoothing.moving_averages(prices), ["price", "sma", "ema"], pixels, ticks=prices)


def last_n_ticks(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The most recent ``n`` prices of every symbol, recency 1 for the latest."""
    out = series.last_n_rows(clean_prices(spark, folder), n)
    return out.select("id", "base_currency", "timestamp", "price", "recency")


def first_n_ticks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored ticks of every symbol, amounts as stored."""
    rows = ticks(spark, folder).where(
        F.col("timestamp").isNotNull() & F.col("base_currency").isNotNull()
    )
    out = series.first_n_rows(rows, n)
    return out.select("id", "base_currency", "target_currency", "timestamp", "amount", "position")
