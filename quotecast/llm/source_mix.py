"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame operations only.

A source's target divided by its size is the number of copies that each of its
documents should get, mostly a fraction.  Whole copies are certain; the fractions
are rounded together, so that the words taken from a source stay near its target:
two documents at a time exchange words of their fractions, in a random direction,
until one of them is all in or all out.  The other one meets the next document.
This keeps each document's expected share and the source's total.

The exchange runs as a reduction tree.  Documents are dealt to blocks of about
``FAN_IN`` by a hash of their id, each block leaves one open document, and the open
ones are dealt to blocks again, until each source has one left, which is rounded
to the nearer side.  All chance comes from hashes of ids: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize, read_table

FAN_IN = 128
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Target of every source from ``source`` and ``size`` rows.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``MOST_COPIES`` times its
    source's size and the excess goes to the others by weight.  In order of
    that limit per weight, the sources that reach it come first; the level
    ``share`` is what one unit of weight gets once they are full.

    The windows see one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("rank", F.row_number().over(place) - 1).withColumn("weight", weight)
    ranked = ranked.withColumn("limit", MOST_COPIES * F.col("source_size").cast("double"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    total = F.sum("source_size").over(Window.partitionBy())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (total - full) / open_weight)
    reached = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    shared = levels.withColumn("share", F.max(reached).over(Window.partitionBy()))
    target = F.least("limit", F.col("weight") * F.coalesce("share", F.lit(0.0)))
    return shared.select("source", "rank", "source_size", "n_docs", target.alias("target"))


def _with_share(item: Column, share: Column) -> Column:
    return F.struct(item["id"].alias("id"), item["size"].alias("size"), share.alias("share"), item["chance"].alias("chance"))


def _exchange(state: Column, b: Column) -> Column:
    """Let the open document meet ``b``: one of the two is settled, the other stays open."""
    a = state["open"]
    a_out, b_out = a["share"] * a["size"], b["share"] * b["size"]
    a_in, b_in = a["size"] - a_out, b["size"] - b_out
    rise, fall = F.least(a_in, b_out), F.least(a_out, b_in)  # words that a can gain from b, or lose to it
    rises = b["chance"] * (rise + fall) < fall
    one, none = F.lit(1.0), F.lit(0.0)

    def settled(done: Column, other: Column) -> Column:
        return F.struct(done.alias("done"), other.alias("open"))

    pair = (
        F.when(rises & (a_in <= b_out), settled(_with_share(a, one), _with_share(b, b["share"] - rise / b["size"])))
        .when(rises, settled(_with_share(b, none), _with_share(a, a["share"] + rise / a["size"])))
        .when(a_out <= b_in, settled(_with_share(a, none), _with_share(b, b["share"] + fall / b["size"])))
        .otherwise(settled(_with_share(b, one), _with_share(a, a["share"] - fall / a["size"])))
    )
    return F.transform(
        F.array(pair),
        lambda p: F.struct(p["open"].alias("open"), F.concat(state["done"], F.array(p["done"])).alias("done")),
    )[0]


def _reduce_blocks(items: DataFrame, level: int) -> DataFrame:
    """Settle all documents of a block but one; ``blocks`` is how many its source has at this level."""
    chance = F.pmod(F.xxhash64("id.doc_id", F.lit(level)), F.lit(1 << 40)) / float(1 << 40)
    block = F.pmod(F.xxhash64("id.doc_id", F.lit(-level - 1)), F.col("blocks"))
    item = F.struct("id", "size", "share", chance.alias("chance"))
    # Large documents meet first, so that the one left open tends to be small.
    queue = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "id", item.alias("item"))))
    grouped = items.groupBy("rank", "blocks", block.alias("block")).agg(queue.alias("queue"))
    first = F.col("queue")[0]["item"]
    start = F.struct(first.alias("open"), F.filter(F.array(first), lambda _: F.lit(False)).alias("done"))
    end = F.aggregate(F.slice("queue", 2, F.size("queue")), start, lambda state, entry: _exchange(state, entry["item"]))
    rows = grouped.select("rank", "blocks", end.alias("end")).select(
        "rank", "blocks",
        F.explode(F.concat(
            F.transform(F.col("end.done"), lambda x: F.struct(x.alias("item"), F.lit(False).alias("open"))),
            F.array(F.struct(F.col("end.open").alias("item"), F.lit(True).alias("open"))),
        )).alias("row"),
    )
    return rows.select("rank", "blocks", "row.item.id", "row.item.size", "row.item.share", "row.open")


def mix_sources(docs: DataFrame, weights=WEIGHTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """How many words of every document of ``docs`` (``doc_id``, ``text``, ``source``) a weighted mix takes.

    Returns ``doc_id``, the ``carried`` columns, ``size`` (words), ``source_size``, ``target`` of its
    source, ``taken`` (words with repeats) and ``copies``, one row per input row.
    A null or blank text has size 0, takes nothing and has no copies.  A null
    source is a source of its own.  Rows that repeat a ``doc_id`` are rounded
    separately, null ids too.  An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.struct("doc_id", *carried).alias("id"), "source", size.alias("size")), "sizes")
    sources = materialize(source_targets(sized, weights), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = sources.select(
        F.col("source").alias("mixed_source"), "rank", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("share"),
        F.ceil(F.col("n_docs") / FAN_IN).alias("blocks"),
    )
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("mixed_source"))).select("id", "size", "rank", "share", "blocks")
    rounding = (F.col("size") > 0) & (F.col("share") > 0)
    settled = rows.where(~rounding).select("rank", "id", "size", F.lit(0.0).alias("share"))
    items = rows.where(rounding).withColumn("size", F.col("size").cast("double"))
    blocks = sources.agg(F.max(F.ceil(F.col("n_docs") / FAN_IN))).first()[0] or 0
    level = 0
    while blocks:
        done = materialize(_reduce_blocks(items, level), "rounded")
        settled = settled.unionByName(done.where("not open").select("rank", "id", F.col("size").cast("long").alias("size"), "share"))
        items = done.where("open").select("id", "size", "rank", "share", F.ceil(F.col("blocks") / FAN_IN).alias("blocks"))
        if blocks == 1:
            last = items.select("rank", "id", F.col("size").cast("long").alias("size"), F.round("share").alias("share"))
            settled = settled.unionByName(last)
            break
        blocks, level = -(-blocks // FAN_IN), level + 1
    counts = sources.select("rank", "source_size", "target", F.floor(rate).alias("whole"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("share").cast("long")).otherwise(0).cast("long")
    return settled.join(counts, "rank").select(
        "id.*", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )


def document_mix(spark, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(read_table(spark, folder, "documents"))
