"""Symbol pairs: requested pairs, aligned panels, overlap checks and min-max scaling.

A pair is ordered: ``(a, b)`` and ``(b, a)`` are different requests.  Ticks are
tagged with their pair by joining them to the pairs table; Spark's adaptive execution broadcasts that table when its measured
size is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.columns import micros
from quotecast.operators.asof import asof_join
from quotecast.operators.resample import hourly_mean_bars
from quotecast.operators.series import KEY, TIME, collapse_stamps
from quotecast.sources.tables import materialize

PAIR = ["symbol_a", "symbol_b"]

# Fewest panel rows a VAR(5) with intercept can be fitted on.
MIN_VAR_ROWS = 16


def requested_pairs(requests: DataFrame, model: str = "VAR", allow_same: bool = False) -> DataFrame:
    """Distinct ordered ``(symbol_a, symbol_b)`` of requests for ``model`` (exact text)."""
    rows = requests.where(
        (F.col("model") == F.lit(model)) & F.col("symbol").isNotNull() & F.col("symbol_b").isNotNull()
    )
    if not allow_same:
        rows = rows.where(F.col("symbol") != F.col("symbol_b"))
    return rows.select(F.col("symbol").alias("symbol_a"), "symbol_b").distinct()


def rarer_first(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each pair its symbol with fewer rows as ``_rare`` and the other as ``_other``.

    ``counts`` has one row (symbol, n); equal counts go by binary text order, and
    pairs with an unlisted symbol are left out.
    """
    sized = pairs
    for side in PAIR:
        sized = sized.join(counts.select(F.col(KEY).alias(side), F.struct("n", F.col(KEY).alias("name")).alias(f"_{side}")), side)
    both = [f"_{side}" for side in PAIR]
    return sized.select(*PAIR, F.least(*both)["name"].alias("_rare"), F.greatest(*both)["name"].alias("_other"))


def shared_stamps(prices: DataFrame, pairs: DataFrame, value: Column) -> DataFrame:
    """One row per pair and stamp that both symbols have, with ``value`` of either symbol's ticks on it as ``a`` and ``b``.

    ``value`` is an aggregate.  Ticks are shuffled once, by stamp, and meet their partners
    there; nothing is shuffled again for every pair.  Only the rarer symbol's stamps look
    for a partner, so a busy symbol in many pairs costs no more than its partners.
    """
    names = pairs.select(F.explode(F.array(*PAIR)).alias(KEY)).distinct()
    ticks = prices.join(names, KEY, "left_semi")
    # Written pairs are known to be small, so the stamps aren't shuffled to meet them.
    sized = materialize(rarer_first(pairs, ticks.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))), "sized_pairs")
    # Both groupings keep the partitions by stamp.
    values = ticks.repartition(TIME).groupBy(TIME, KEY).agg(value.alias("_value"))
    stamps = values.groupBy(TIME).agg(F.map_from_entries(F.collect_list(F.struct(KEY, "_value"))).alias("_values")).where(F.size("_values") > 1)
    points = stamps.select(TIME, "_values", F.explode("_values").alias(KEY, "_own")).join(sized, F.col(KEY) == F.col("_rare"))
    found = points.select(*PAIR, TIME, (F.col("_rare") == F.col("symbol_a")).alias("_first"), "_own", F.element_at("_values", F.col("_other")).alias("_value"))
    return found.where("_value is not null").select(
        *PAIR, TIME,
        F.when(F.col("_first"), F.col("_own")).otherwise(F.col("_value")).alias("a"),
        F.when(F.col("_first"), F.col("_value")).otherwise(F.col("_own")).alias("b"),
    )


def _ticks_by_id() -> Column:
    return F.array_sort(F.collect_list(F.struct("id", "price")))


def stamp_panel(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """The panel of :func:`align_exact` with one row per stamp: the arrays ``amount_a`` and ``amount_b``, in order of id.

    A stamp stands for every combination of the two, in order of ``a`` and then ``b``.
    It needs m + n numbers instead of m x n rows.
    """
    return shared_stamps(prices, pairs, _ticks_by_id()["price"]).select(*PAIR, TIME, F.col("a").alias("amount_a"), F.col("b").alias("amount_b"))


def many_tasks(spark: SparkSession) -> int:
    """A number of tasks for stamps, each of which may stand for very many rows."""
    return 16 * spark.sparkContext.defaultParallelism


def spread_stamps(stamps: DataFrame) -> DataFrame:
    """Deal stamps over many small tasks."""
    return stamps.repartition(many_tasks(stamps.sparkSession), *PAIR, TIME)


def align_exact(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every combination of an ``a`` tick and a ``b`` tick on equal timestamps.

    m and n ticks on one stamp give m x n rows.  They are spelled out last, so that
    only the m + n ticks are shuffled.
    """
    shared = spread_stamps(shared_stamps(prices, pairs, _ticks_by_id()))
    one = shared.select(*PAIR, TIME, F.explode("a").alias("_a"), "b")
    return one.select(*PAIR, TIME, "_a", F.explode("b").alias("_b")).select(
        *PAIR, TIME, F.col("_a.id").alias("id_a"), F.col("_b.id").alias("id_b"),
        F.col("_a.price").alias("amount_a"), F.col("_b.price").alias("amount_b"),
    )


def exact_bounds(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """The bounds of :func:`minmax_bounds` over the panel of :func:`align_exact`, without building it."""
    ends = shared_stamps(prices, pairs, F.struct(F.min("price").alias("lo"), F.max("price").alias("hi")))
    return ends.groupBy(*PAIR).agg(
        F.min("a.lo").alias("min_a"), F.max("a.hi").alias("max_a"), F.min("b.lo").alias("min_b"), F.max("b.hi").alias("max_b")
    )


def align_hourly(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hours in which both symbols have ticks, with each symbol's hourly mean."""
    bars = hourly_mean_bars(prices).select(KEY, "hour", "price")
    a = bars.join(pairs, bars[KEY] == pairs["symbol_a"]).select(
        *PAIR, "hour", F.col("price").alias("price_a")
    )
    b = bars.join(pairs, bars[KEY] == pairs["symbol_b"]).select(
        *PAIR, "hour", F.col("price").alias("price_b")
    )
    return a.join(b, [*PAIR, "hour"]).select(*PAIR, "hour", "price_a", "price_b")


def overlap_check(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per requested pair with its exact-match row count and a status.

    ``same_symbol`` for equal symbols, ``no_overlap`` when no stamp is shared,
    ``too_short`` under 16 rows, else ``ok``.  Matches are counted per stamp as
    m x n from per-stamp counts, without building the panel.
    """
    pairs = requested_pairs(requests, allow_same=True)
    distinct = pairs.where(F.col("symbol_a") != F.col("symbol_b"))
    counts = shared_stamps(prices, distinct, F.count(F.lit(1)))
    matches = counts.groupBy(*PAIR).agg(F.sum(F.col("a") * F.col("b")).alias("_rows"))
    out = pairs.join(matches, PAIR, "left").withColumn(
        "rows",
        F.when(F.col("symbol_a") == F.col("symbol_b"), F.lit(0)).otherwise(
            F.coalesce(F.col("_rows"), F.lit(0))
        ).cast("long"),
    )
    status = (
        F.when(F.col("symbol_a") == F.col("symbol_b"), "same_symbol")
        .when(F.col("rows") == 0, "no_overlap")
        .when(F.col("rows") < MIN_VAR_ROWS, "too_short")
        .otherwise("ok")
    )
    return out.select(*PAIR, "rows", status.alias("status"))


def _is_array(panel: DataFrame, name: str) -> bool:
    return isinstance(panel.schema[name].dataType, T.ArrayType)


def minmax_bounds(panel: DataFrame, a: str = "amount_a", b: str = "amount_b") -> DataFrame:
    """Per pair: minimum and maximum of both columns over the panel rows; the columns may be arrays."""

    def ends(name: str) -> tuple[Column, Column]:
        return (F.min(F.array_min(name)), F.max(F.array_max(name))) if _is_array(panel, name) else (F.min(name), F.max(name))

    (min_a, max_a), (min_b, max_b) = ends(a), ends(b)
    return panel.groupBy(*PAIR).agg(min_a.alias("min_a"), max_a.alias("max_a"), min_b.alias("min_b"), max_b.alias("max_b"))


def _scaled(x: Column, lo: str, hi: str) -> Column:
    rng = F.col(hi) - F.col(lo)
    return F.when(rng == 0, x - F.col(lo)).otherwise((x - F.col(lo)) / rng)


def scale_panel(panel: DataFrame, a: str = "amount_a", b: str = "amount_b", bounds: DataFrame | None = None) -> DataFrame:
    """Min-max scale both columns with the pair's own bounds (``x - lo`` for a zero range); the columns may be arrays."""
    joined = panel.join(minmax_bounds(panel, a, b) if bounds is None else bounds, PAIR)

    def scaled(name: str, lo: str, hi: str) -> Column:
        return F.transform(name, lambda x: _scaled(x, lo, hi)) if _is_array(panel, name) else _scaled(F.col(name), lo, hi)

    return joined.withColumn("scaled_a", scaled(a, "min_a", "max_a")).withColumn("scaled_b", scaled(b, "min_b", "max_b")).drop(
        "min_a", "max_a", "min_b", "max_b"
    )


def scaled_stamps(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """The panel of :func:`stamp_panel`, written once and scaled with each pair's own bounds."""
    panel = materialize(stamp_panel(prices, pairs), "pair_panel")
    # Written bounds are known to be small, so the panel isn't shuffled to meet them.
    return scale_panel(panel, bounds=materialize(minmax_bounds(panel), "pair_bounds"))


def cross_rates(prices: DataFrame, pairs: DataFrame, within_micros: int) -> DataFrame:
    """Price of ``a`` in units of ``b`` at every stamp of the pair's rarer symbol.

    The other symbol's price is its latest one at or before the stamp; stamps
    without any in the last ``within_micros`` are left out.  The rarer symbol has
    fewer stamps, or comes first in binary text order.  ``rate`` is null where ``b``
    costs nothing; ``age_ms`` tells how old the other price is.
    """
    names = pairs.select(F.explode(F.array(*PAIR)).alias(KEY)).distinct()
    stamps = materialize(collapse_stamps(prices.join(names, KEY, "left_semi")).select(KEY, TIME, "price"), "stamps")
    counts = stamps.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    sized = rarer_first(pairs, counts)
    points = stamps.join(sized, F.col(KEY) == F.col("_rare")).select(*PAIR, "_rare", F.col("_other").alias(KEY), TIME, "price")
    joined = asof_join(points, stamps, within_micros=within_micros).where("latest is not null")
    own, other = F.col("price"), F.col("latest.price")
    first = F.col("_rare") == F.col("symbol_a")
    priced = joined.withColumns({"price_a": F.when(first, own).otherwise(other), "price_b": F.when(first, other).otherwise(own)})
    return priced.select(
        *PAIR, TIME, "price_a", "price_b", F.when(F.col("price_b") != 0, F.col("price_a") / F.col("price_b")).alias("rate"),
        F.floor((micros(TIME) - micros("latest.timestamp")) / 1000).cast("long").alias("age_ms"),
    )
