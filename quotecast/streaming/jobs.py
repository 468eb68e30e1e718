"""Structured Streaming jobs: ingest, raw archive, and live per-symbol tables.

Every job takes its source and output folders and a checkpoint folder, so a
restart resumes exactly where the last committed micro-batch ended.  The
``start_*`` functions start a query on any stream; the functions of
``(spark, folder)`` at the end run one over a folder of tables with
``availableNow`` and return the resulting table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from quotecast.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, micros, utc_day, utc_hour
from quotecast.operators import envelopes
from quotecast.operators.blocks import BLOCK, time_block
from quotecast.operators.series import clean_prices
from quotecast.operators.smoothing import chain_blocks
from quotecast.schemas import TOPIC_RECORD
from quotecast.sinks import changelog, tick_table
from quotecast.sources.streams import tick_stream, topic_stream
from quotecast.sources.tables import new_work_folder, table_path
from quotecast.streaming import state as st


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def distinct_stream_messages(records: DataFrame) -> DataFrame:
    """Drop repeated (topic, partition, offset) rows from a stream of topic records.

    The state store keeps runs of seen offsets, so a copy is dropped however late
    it arrives.  Each partition's offsets are cut into slices, which spreads a
    backlog over many tasks.
    """
    # Times travel as numbers, since pandas would read them in the session's time zone.
    rows = records.select([f.name for f in TOPIC_RECORD.fields]).withColumn("timestamp", micros("timestamp"))
    first = rows.withColumn(st.SLICE, F.shiftright("offset", st.SLICE_BITS)).groupBy("topic", "partition", st.SLICE)
    distinct = first.applyInPandasWithState(
        st.first_copies, rows.schema, st.POSITIONS_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return distinct.withColumn("timestamp", F.timestamp_micros("timestamp"))


def live_ticks(
    records: DataFrame,
    id_source: str = "random",
    time_source: str = "processing",
) -> DataFrame:
    """Decode a stream of topic records into tick rows, one per message.

    Rows repeated in full (same topic, partition and offset) count once
    (see :func:`distinct_stream_messages`).
    ``id_source="random"`` gives each message a new UUID; ``"position"`` derives
    it from (topic, partition, offset), so two sinks or a replay agree.
    ``time_source="processing"`` stamps the micro-batch's ingest time;
    ``"message"`` keeps the message's own timestamp.
    """
    decoded = envelopes.decode_messages(distinct_stream_messages(records))
    ids = {"random": F.expr("uuid()"), "position": envelopes.replay_ids()}[id_source]
    times = {"processing": F.current_timestamp(), "message": F.col("timestamp")}[time_source]
    return envelopes.messages_to_ticks(decoded, ids, times)


def print_batch(batch: DataFrame, _: int) -> None:
    """Show the first rows of a micro-batch, after computing all of it.

    A stream that keeps state must compute every partition of a micro-batch, and
    showing a few rows alone would stop early.
    """
    batch.persist()
    batch.count()
    batch.show(20, truncate=False)
    batch.unpersist()


def start_ingest(
    records: DataFrame,
    table: str,
    checkpoint: str,
    console: bool = True,
    available_now: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
    id_source: str = "random",
    time_source: str = "processing",
) -> list[StreamingQuery]:
    """Append decoded ticks to the tick table; optionally echo each micro-batch to the console.

    File formats are partitioned by UTC date; any other ``fmt`` (a connector
    such as a wide-column store) receives the five tick columns and
    ``options`` as given.
    """
    rows = live_ticks(records, id_source, time_source)
    queries = []
    if console:
        rows.printSchema()
        queries.append(
            _trigger(rows.writeStream.foreachBatch(print_batch), available_now)
            .option("checkpointLocation", os.path.join(checkpoint, "console"))
            .start()
        )
    if fmt in ("parquet", "orc", "csv", "json"):
        writer = tick_table.with_date(rows).writeStream.format(fmt).partitionBy(tick_table.DATE)
    else:
        writer = rows.writeStream.format(fmt)
    writer = _trigger(writer.outputMode("append").options(**(options or {})), available_now)
    writer = writer.option("checkpointLocation", os.path.join(checkpoint, "table"))
    queries.append(writer.start(table) if table else writer.start())
    return queries


def start_archive(
    records: DataFrame,
    archive: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Store every distinct raw message, byte for byte, partitioned by UTC day."""
    rows = distinct_stream_messages(records).select(
        "topic", "partition", "offset", "key", "value", "timestamp", utc_day("timestamp").alias("day")
    )
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("day")
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint).start(archive)


def start_latest_price(ticks: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Upsert each symbol's latest valid price; a late row never replaces a newer one."""
    latest = (
        clean_prices(ticks)
        .groupBy("base_currency")
        .agg(F.max(F.struct("timestamp", "id", F.col("price").alias("amount"))).alias("_l"))
        .select("base_currency", "_l.timestamp", "_l.id", "_l.amount")
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint).start()


def start_hourly_mean(ticks: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep clock-hour means of per-stamp means up to date, late rows included.

    State is kept per symbol and UTC day (the stamps of that day), and each
    micro-batch emits the hours it changed.
    """
    rows = clean_prices(ticks).select(
        "base_currency",
        (micros("timestamp") - F.pmod(micros("timestamp"), F.lit(MICROS_PER_DAY))).alias("_day_us"),
        micros("timestamp").alias("_us"),
        "price",
    )
    hours = rows.groupBy("base_currency", "_day_us").applyInPandasWithState(
        st.hourly_mean_state, st.HOURLY_OUTPUT, st.HOURLY_STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = hours.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint).start()


def start_moving_averages(
    ticks: DataFrame, table: str, checkpoint: str, window: int = 5, span: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Keep what the moving averages need, one row per symbol and UTC day; :func:`latest_averages` reads it.

    State is kept per symbol and day, so a backlog spreads over many tasks.
    """
    rows = clean_prices(ticks).select(
        "base_currency", time_block("timestamp").alias(BLOCK), micros("timestamp").alias("_us"), "id", "price"
    )
    out = rows.groupBy("base_currency", BLOCK).applyInPandasWithState(
        st.block_state_function(window, span),
        st.AVERAGES_OUTPUT,
        st.AVERAGES_STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    writer = out.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint).start()


def latest_averages(spark: SparkSession, table: str, window: int = 5, span: int = 5) -> DataFrame:
    """Each symbol's last stamp, last price, SMA and EMA from the table of :func:`start_moving_averages`."""
    days = chain_blocks(changelog.current(spark, table, ["base_currency", BLOCK]), span)
    newest_first = Window.partitionBy("base_currency").orderBy(F.col(BLOCK).desc())
    # Every day holds a price, so the last `window` prices lie in as many days at most.
    recent = days.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") <= window)
    per_symbol = recent.groupBy("base_currency").agg(
        F.max(F.struct(BLOCK, "_last_us", "ema")).alias("_last"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct(BLOCK, "newest"))), lambda d: d["newest"])).alias("_prices"),
    )
    last = F.slice("_prices", -window, window)
    total = F.aggregate(last, F.lit(0.0), lambda acc, x: acc + x)
    return per_symbol.select(
        "base_currency",
        F.timestamp_micros("_last._last_us").alias("last_timestamp"),
        F.element_at("_prices", -1).alias("last_price"),
        F.when(F.size("_prices") >= window, total / F.lit(window)).alias("sma"),
        F.col("_last.ema").alias("ema"),
    )


def _summaries(rows: DataFrame, *keys) -> DataFrame:
    """Latest tick, highest and lowest price and number of rows per symbol and ``keys``."""
    return rows.groupBy("base_currency", *keys).agg(
        F.max(F.struct("timestamp", "id", "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.count(F.lit(1)).alias("ticks"),
    )


def start_market_overview(ticks: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Refresh the market overview with every micro-batch; :func:`latest_overview` reads it.

    A batch stores its ticks and their summaries per symbol and hour under its
    own number, so a replayed batch replaces what it wrote, and late ticks just
    add to their hour.  The overview is then made from the summaries.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changelog.write_batch(batch, batch_id, os.path.join(table, "ticks"))
        stored = spark.read.schema(batch.schema).parquet(os.path.join(table, "ticks", f"{changelog.BATCH}={batch_id}"))
        changelog.write_batch(_summaries(stored, utc_hour("timestamp").alias("hour")), batch_id, os.path.join(table, "hours"))
        changelog.write_batch(market_overview(spark, table), batch_id, os.path.join(table, "overview"))

    writer = clean_prices(ticks).writeStream.foreachBatch(refresh)
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint).start()


def market_overview(spark: SparkSession, table: str) -> DataFrame:
    """Per symbol: latest price, and its change, high, low and ticks in the 24 hours up to the newest tick of all.

    Only the hour in which these 24 hours begin is read tick by tick.
    """
    hours = spark.read.parquet(os.path.join(table, "hours"))
    now = hours.agg(F.max(micros("last.timestamp"))).first()[0] or 0
    begin = now - MICROS_PER_DAY
    first_hour = begin - begin % MICROS_PER_HOUR
    at = F.timestamp_micros(F.lit(first_hour))
    edge = spark.read.parquet(os.path.join(table, "ticks")).where(
        (F.col("timestamp") >= at) & (F.col("timestamp") < F.timestamp_micros(F.lit(first_hour + MICROS_PER_HOUR)))
    )
    parts = hours.where(F.col("hour") != at).withColumn("recent", F.col("hour") > at).drop("hour", changelog.BATCH)
    parts = parts.unionByName(_summaries(edge, (micros("timestamp") > begin).alias("recent")))
    merged = parts.groupBy("base_currency").agg(
        F.max("last").alias("last"), F.max(F.when(~F.col("recent"), F.col("last"))).alias("before"),
        F.max(F.when(F.col("recent"), F.col("high"))).alias("high"), F.min(F.when(F.col("recent"), F.col("low"))).alias("low"),
        F.sum(F.when(F.col("recent"), F.col("ticks")).otherwise(0)).alias("ticks"),
    )
    change = F.when(F.col("before.price") != 0, F.col("last.price") / F.col("before.price") - 1)
    return merged.select(
        "base_currency", F.col("last.timestamp").alias("last_timestamp"), F.col("last.price").alias("last_price"),
        change.alias("change"), "high", "low", "ticks",
    )


def latest_overview(spark: SparkSession, table: str) -> DataFrame:
    """The overview as the last finished micro-batch left it."""
    # Every batch rewrites all symbols, so the newest row of each is in the last batch.
    return changelog.current(spark, os.path.join(table, "overview"), ["base_currency"])


# ---- jobs over a folder of tables ------------------------------------------


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def ingest_quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the quote topic into the tick table; returns the table."""
    out = new_work_folder(spark, "ingest_quote_stream")
    table = os.path.join(out, "ticks")
    records = topic_stream(spark, table_path(folder, "topic_records"))
    _run(start_ingest(records, table, os.path.join(out, "checkpoints"), available_now=True))
    return tick_table.read_ticks(spark, table)


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every raw topic message into the day-partitioned archive; returns it."""
    out = new_work_folder(spark, "archive_raw_messages")
    archive = os.path.join(out, "archive")
    records = topic_stream(spark, table_path(folder, "topic_records"))
    _run(start_archive(records, archive, os.path.join(out, "checkpoint"), available_now=True))
    return spark.read.parquet(archive).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "day"
    )


def streaming_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's latest valid price after streaming the whole tick table."""
    out = new_work_folder(spark, "streaming_latest_price")
    table = os.path.join(out, "latest")
    ticks = tick_stream(spark, table_path(folder, "price_ticks"))
    _run(start_latest_price(ticks, table, os.path.join(out, "checkpoint"), available_now=True))
    return changelog.current(spark, table, ["base_currency"]).select(
        "base_currency", "timestamp", "id", "amount"
    )


def streaming_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means kept up to date while the tick table streams in."""
    out = new_work_folder(spark, "streaming_hourly_mean")
    table = os.path.join(out, "hourly")
    ticks = tick_stream(spark, table_path(folder, "price_ticks"))
    _run(start_hourly_mean(ticks, table, os.path.join(out, "checkpoint"), available_now=True))
    cur = changelog.current(spark, table, ["base_currency", "_hour_us"])
    return cur.select("base_currency", F.timestamp_micros("_hour_us").alias("hour"), "price", "ticks")


def streaming_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's current five-tick SMA and EMA after streaming the tick table."""
    out = new_work_folder(spark, "streaming_moving_averages")
    table = os.path.join(out, "averages")
    ticks = tick_stream(spark, table_path(folder, "price_ticks"))
    _run(start_moving_averages(ticks, table, os.path.join(out, "checkpoint"), available_now=True))
    return latest_averages(spark, table)


def streaming_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The market overview after streaming the whole tick table."""
    out = new_work_folder(spark, "streaming_market_overview")
    ticks = tick_stream(spark, table_path(folder, "price_ticks"))
    _run(start_market_overview(ticks, out, os.path.join(out, "checkpoint"), available_now=True))
    return latest_overview(spark, out)
