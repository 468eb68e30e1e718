"""Data-quality and feed-health report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import envelopes, quality
from quotecast.plans.series_jobs import clean_prices, ticks
from quotecast.sources.tables import read_table


def validate_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """Failing-row counts of the fixed checks over the whole tick table."""
    return quality.tick_table_checks(ticks(spark, folder))


def unlisted_symbol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Traded symbols missing from the configured universe."""
    return quality.unlisted_symbols(ticks(spark, folder), read_table(spark, folder, "coin_universe"))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outages: more than an hour between consecutive valid ticks of a symbol."""
    return quality.feed_gaps(clean_prices(spark, folder))


def approx_daily_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median and 95th percentile per symbol, exact counts."""
    return quality.daily_price_percentiles(clean_prices(spark, folder))


def approx_distinct_symbols_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct symbols quoted per hour."""
    return quality.distinct_symbols_per_hour(ticks(spark, folder))


def ingest_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages per day by validation outcome."""
    return quality.reject_counts(read_table(spark, folder, "topic_records"))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive copies and producer resends per day."""
    return quality.duplicate_messages(read_table(spark, folder, "topic_records"))


def poll_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every price-poll request that produced no envelope, with the reason."""
    out = envelopes.poll_outcomes(read_table(spark, folder, "spot_replies"))
    return out.where(out["reason"].isNotNull()).select(
        "reply_id", "round_no", "symbol", "requested_at", "status", "reason"
    )


def topic_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of message positions that the topic has lost."""
    return quality.missing_positions(read_table(spark, folder, "topic_records"))


def poll_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request spacing and failure streaks of the price poller per round and symbol."""
    return quality.poll_latency(envelopes.poll_outcomes(read_table(spark, folder, "spot_replies")))
