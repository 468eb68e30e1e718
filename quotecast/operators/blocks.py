"""Ordered per-key windows that stay parallel when one key holds most rows.

A window ``partitionBy(symbol)`` sends every row of a symbol to one task, so
a symbol with a third of all ticks would serialise a third of the job.  Row
windows that only look back a fixed number of rows (moving averages, lags,
the previous stamp) do not need the whole series in one place:

1. every row belongs to the block of its time, a UTC day by default;
2. each block also receives the ``halo`` rows that precede it (in key order).
   They are taken from the last ``halo`` rows of earlier blocks, a table of at
   most ``halo`` rows per block.

A window ``partitionBy(*keys, BLOCK).orderBy(...)`` over the result then sees,
for every own row, the same ``halo`` predecessors it would see in one
key-wide window.  Callers compute over all rows and keep ``~HALO`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions.columns import MICROS_PER_DAY, micros
from quotecast.sources.tables import materialize

BLOCK = "_block"
HALO = "_halo"


def _order_cols(order: Sequence[str], descending: bool = False):
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def time_block(time_col: str, block_micros: int = MICROS_PER_DAY):
    """The number of the time block that a row belongs to; rows without a time go to block 0."""
    return F.coalesce(F.floor(micros(time_col) / F.lit(block_micros)), F.lit(0)).cast("long")


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    halo: int,
    block_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``BLOCK`` and ``HALO`` columns; see the module docstring.

    ``order[0]`` must be a timestamp column; the remaining order columns break
    ties.
    """
    keys = list(keys)
    order = list(order)
    cols = df.columns
    blocked = df.withColumn(BLOCK, time_block(order[0], block_micros))
    own = blocked.withColumn(HALO, F.lit(False))
    if halo <= 0:
        return own

    desc = Window.partitionBy(*keys, BLOCK).orderBy(*_order_cols(order, descending=True))
    tails = blocked.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= halo)

    # For every block, the `halo` tail rows that precede its first tail row.
    asc = Window.partitionBy(*keys).orderBy(F.col(BLOCK), *_order_cols(order))
    rows = F.struct(*[F.col(c) for c in cols])
    firsts = (
        tails.withColumn("_prev_block", F.lag(BLOCK).over(asc))
        .withColumn("_before", F.collect_list(rows).over(asc.rowsBetween(-halo, -1)))
        .where(F.col("_prev_block") != F.col(BLOCK))
    )
    halo_rows = firsts.select(BLOCK, F.explode("_before").alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in cols], BLOCK, F.lit(True).alias(HALO)
    )
    return own.unionByName(halo_rows)


def block_window(keys: Sequence[str], order: Sequence[str]):
    """The window to use over the output of :func:`with_blocks`."""
    return Window.partitionBy(*keys, BLOCK).orderBy(*_order_cols(order))


def with_rows_after(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, rows: Column | None = None, block_micros: int = MICROS_PER_DAY,
    partitions: int | None = None,
) -> DataFrame:
    """Add how many rows of its key follow each row: those of later blocks plus those in its own.

    A row counts as ``rows`` rows, by default as one.  The result keeps a block together,
    in one of ``partitions`` partitions if given.
    """
    keys = list(keys)
    blocked = df.withColumn(BLOCK, time_block(order[0], block_micros)).withColumn("_rows", F.lit(1) if rows is None else rows)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy(*keys, BLOCK).agg(F.sum("_rows").alias("_rows"))
    counts = counts.select(*keys, BLOCK, F.coalesce(F.sum("_rows").over(newest_first), F.lit(0)).alias("_later"))
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(*_order_cols(order, descending=True)).rowsBetween(Window.unboundedPreceding, -1)
    after = F.col("_later") + F.coalesce(F.sum("_rows").over(in_block), F.lit(0))
    # Written counts are known to be small, so the rows aren't shuffled again to meet them.
    counts = materialize(counts, "block_counts")
    spread = blocked if partitions is None else blocked.repartition(partitions, *keys, BLOCK)
    return spread.join(counts, [*keys, BLOCK]).withColumn(name, after).drop(BLOCK, "_later", "_rows")
