"""From raw topic messages to a table of hourly price forecasts, in one streaming job.

Every micro-batch appends its ticks to the tick table and then renews the forecasts
of the symbols it brought ticks for.  It doesn't read their history tick by tick: of
each hour of a symbol's as-of grid only the latest price is kept (``cells``), which is
all that the forecast model sees.  A late tick changes the cell it falls in, from the
ticks of the days around it.  Only a tick older than all others of its symbol moves the
grid itself, and makes the cells of that symbol anew.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotecast.functions.columns import MICROS_PER_HOUR, from_micros, is_finite, micros
from quotecast.operators import envelopes
from quotecast.operators.series import KEY, TIME, clean_prices, collapse_stamps
from quotecast.plans.arima_jobs import asof_series, forecast_grid
from quotecast.schemas import TICK
from quotecast.sinks import changelog, tick_table
from quotecast.sources.streams import topic_stream
from quotecast.sources.tables import materialize, new_work_folder, table_path

STEPS = 5
CELL_KEYS = [KEY, "origin", "cell"]
CELLS = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("origin", T.LongType()),
        T.StructField("cell", T.LongType()),
        T.StructField("latest", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)
FORECAST_KEYS = [KEY, "step"]
FORECASTS = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField(TIME, T.TimestampType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)
_STORED = T.StructType(
    [*TICK.fields, T.StructField(changelog.BATCH, T.LongType()), T.StructField(tick_table.DATE, T.DateType())]
)


def _append_ticks(ticks: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, list[dt.date]]:
    """Store a batch's new ticks; returns the whole tick table and the UTC days of the new ticks.

    A copy of a message has its time, too, so only the same days are searched
    for ticks that are there already.
    """
    spark = ticks.sparkSession
    ticks = materialize(tick_table.with_date(ticks.dropDuplicates(["id"])), "topic-ticks")
    days = [r[0] for r in ticks.select(tick_table.DATE).distinct().collect()]
    if batch_id:
        stored = spark.read.schema(_STORED).parquet(path)
        known = stored.where((F.col(changelog.BATCH) < batch_id) & F.col(tick_table.DATE).isin(days)).select("id")
        ticks = ticks.join(known, "id", "left_anti")
    ticks.write.mode("overwrite").partitionBy(tick_table.DATE).parquet(os.path.join(path, f"{changelog.BATCH}={batch_id}"))
    return spark.read.schema(_STORED).parquet(path).where(F.col(changelog.BATCH) <= batch_id), days


def _changed_cells(stored: DataFrame, new: DataFrame, days: list[dt.date], origins: DataFrame) -> DataFrame:
    """The cells that the ``new`` prices fall in, from all stored prices; all cells of symbols whose grid moved.

    ``origins`` has each symbol's first stamp before (``old``) and now (``origin``).
    """
    cell = F.ceil((micros(TIME) - F.col("origin")) / F.lit(MICROS_PER_HOUR)).cast("long").alias("cell")
    moved = F.coalesce(F.col("origin") < F.col("old"), F.lit(False))
    if origins.where(moved).isEmpty():
        near = {day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)}
        stored = stored.where(F.col(tick_table.DATE).isin(sorted(near)))
    placed = clean_prices(stored).join(origins.select(KEY, "origin", moved.alias("moved")), KEY).select("*", cell)
    touched = new.join(origins, KEY).select(KEY, cell, F.lit(True).alias("touched")).distinct()
    wanted = placed.join(touched, [KEY, "cell"], "left").where("moved or touched").drop("moved", "touched")
    stamps = collapse_stamps(wanted, CELL_KEYS)
    latest = stamps.groupBy(*CELL_KEYS).agg(F.max(F.struct(micros(TIME).alias("us"), "price")).alias("_l"))
    return latest.select(*CELL_KEYS, F.col("_l.us").alias("latest"), F.col("_l.price").alias("price"))


def update_forecasts(ticks: DataFrame, batch_id: int, table: str, steps: int = STEPS) -> None:
    """Append the ticks of one micro-batch under ``table`` and renew the forecasts of their symbols."""
    spark = ticks.sparkSession
    cells_path, forecasts_path = os.path.join(table, "cells"), os.path.join(table, "forecasts")
    stored, days = _append_ticks(ticks, batch_id, os.path.join(table, "ticks"))
    new = clean_prices(stored.where(F.col(changelog.BATCH) == batch_id))

    known = changelog.read_state(spark, cells_path, CELL_KEYS, CELLS, batch_id)
    first = new.groupBy(KEY).agg(F.min(micros(TIME)).alias("new"))
    old = known.groupBy(KEY).agg(F.min("origin").alias("old"))
    origins = materialize(first.join(old, KEY, "left").select(KEY, "old", F.least("old", "new").alias("origin")), "origins")
    changelog.write_state(_changed_cells(stored, new, days, origins), batch_id, cells_path, CELL_KEYS)

    # Cells of an earlier origin have replaced those of a later one.
    now = changelog.read_state(spark, cells_path, CELL_KEYS, CELLS, batch_id + 1).join(origins, [KEY, "origin"], "left_semi")
    # The first stamp has a cell of its own, and the last one ends the last cell: the grid of these prices is that of all.
    prices = now.select(KEY, from_micros(F.col("latest")).alias(TIME), "price")
    rows = forecast_grid(asof_series(prices, MICROS_PER_HOUR), steps, MICROS_PER_HOUR)
    changelog.write_state(rows.select(FORECASTS.names), batch_id, forecasts_path, FORECAST_KEYS)


def start_topic_forecast(records: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the forecasts under ``table`` current while messages arrive; :func:`latest_forecasts` reads them.

    A message is one (topic, partition, offset).  Its own time is the tick's
    time.  Messages without a symbol or a finite price are left out.  After a
    stop, the last micro-batch is run again if it hadn't ended, and replaces
    what it wrote.
    """
    decoded = envelopes.decode_messages(records)
    ticks = envelopes.messages_to_ticks(decoded, envelopes.replay_ids(), F.col("timestamp"))
    usable = ticks.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & is_finite(F.col("amount")))
    writer = usable.writeStream.foreachBatch(lambda batch, batch_id: update_forecasts(batch, batch_id, table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start()


def latest_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """Every symbol's forecasts as the last micro-batch with ticks of it left them."""
    return changelog.read_state(spark, os.path.join(table, "forecasts"), FORECAST_KEYS, FORECASTS)


def streaming_topic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next five hourly prices of every symbol, after streaming the whole quote topic."""
    out = new_work_folder(spark, "streaming_topic_forecast")
    records = topic_stream(spark, table_path(folder, "topic_records"))
    start_topic_forecast(records, out, os.path.join(out, "checkpoint"), available_now=True).awaitTermination()
    return latest_forecasts(spark, out)
