"""Links within crowds: large groups of texts that are all variants of one another.

Most pairs of a crowd are a little less alike than the threshold, so comparing
them one by one takes the square of the crowd's size.  Here each set is described
by its difference from the crowd's centre, the shingles that most members hold.
With d shingles in the difference and n in the set, two sets reach a similarity of
T percent exactly if

    v(x) + v(y) <= 2 (100 + T) * (shingles in both differences),
    where v = (100 + T) d - (100 - T) n

- The member with the smallest v is the hub.  Every x with v(x) <= -v(hub) is
  linked with the hub, whatever the differences hold, and so with all others like it.
- Any other link takes shingles that both differences hold.  With shingles ordered
  from rare to common, the first one in both must have enough of each difference
  behind it, so only the rare start of each difference is looked up.

No link is lost, whatever the centre.  A good centre only makes the lookups few.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.components import components
from quotecast.llm.tables import id_list
from quotecast.llm.wordhash import shingle_sets
from quotecast.sources.tables import materialize

# A shingle's code sorts by how many differences hold it; the low bits tell shingles apart.
_CODE_BITS = 45
_MOST = (1 << (62 - _CODE_BITS)) - 1


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = shingle_sets([(t or b"").lower() for t in part.column(1).cast(pa.binary()).to_pylist()])
            lists = pa.array([s.view("int64") for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["rep", "shingles"])


def _differences(sets: DataFrame, percent: int) -> DataFrame:
    """``v`` of every set and the codes of its difference that other differences hold too, rare ones first."""
    held = sets.select("crowd", F.explode("shingles").alias("shingle")).groupBy("crowd", "shingle").agg(F.count("*").alias("holders"))
    known = held.where("holders > 1").join(sets.groupBy("crowd").agg(F.count("*").alias("members")), "crowd")
    known = known.withColumn("central", F.expr("2 * holders > members"))
    rarity = F.least(F.when(F.col("central"), F.col("members") - F.col("holders")).otherwise(F.col("holders")), F.lit(_MOST))
    code = F.shiftleft(rarity, _CODE_BITS).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << _CODE_BITS) - 1)))
    known = materialize(known.select("crowd", "shingle", "central", code.alias("code")), "crowd-shingles")
    centres = known.where("central").groupBy("crowd").agg(F.collect_list("code").alias("centre"))
    own = (
        sets.select("member", "crowd", F.explode("shingles").alias("shingle"))
        .join(known, ["crowd", "shingle"])
        .groupBy("member")
        .agg(
            F.collect_list(F.when(F.col("central"), F.col("code"))).alias("inner"),
            F.collect_list(F.when(~F.col("central"), F.col("code"))).alias("outer"),
        )
    )
    none = F.array().cast("array<long>")
    described = (
        sets.select("member", "rep", "crowd", "component", F.size("shingles").cast("long").alias("n"))
        .join(own, "member", "left")
        .join(centres, "crowd", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("inner", "outer", "centre")})
    )
    away = F.col("n") + F.size("centre") - 2 * F.size("inner")
    codes = F.sort_array(F.concat("outer", F.array_except("centre", "inner")))
    return described.select(
        "rep",
        "crowd",
        "component",
        "n",
        ((100 + percent) * away - (100 - percent) * F.col("n")).alias("v"),
        F.filter(codes, lambda c: c >= F.lit(2 << _CODE_BITS)).alias("codes"),
    )


def crowd_links(rows: DataFrame, docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links with the hubs of crowds, and the other pairs that can reach ``percent`` (both ``a``, ``b``).

    ``rows`` has one row per ``bucket`` and ``rep``, with the ``component`` that
    the links so far give ``rep``.  Buckets with common members form one crowd.
    Pairs within one component are left out.
    """
    leaders = rows.groupBy("bucket").agg(F.min("rep").alias("leader"))
    crowds = components(rows.join(leaders, "bucket").select(F.col("rep").alias("a"), F.col("leader").alias("b")))
    members = materialize(
        rows.select("rep", "component").distinct().join(crowds.select(F.col("node").alias("rep"), F.col("component").alias("crowd")), "rep"),
        "crowds",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
    sets = texts.join(id_list(members.select("rep")), "rep", "left_semi").mapInArrow(_shingles, "rep long, shingles array<long>")
    sets = materialize(sets.join(members, "rep").withColumn("member", F.monotonically_increasing_id()), "crowd-sets")

    found = materialize(_differences(sets, percent), "differences")
    found = found.join(found.groupBy("crowd").agg(F.min(F.struct("v", "rep")).alias("hub")), "crowd")
    found = found.withColumn("near", F.col("v") <= -F.col("hub.v"))
    stars = found.where("near and rep != hub.rep").select(F.col("rep").alias("a"), F.col("hub.rep").alias("b"))

    far = found.where("not near").groupBy("crowd").agg(F.min("v").alias("least_far"))
    codes = found.join(far, "crowd").select("*", F.posexplode("codes").alias("at", "code"))
    codes = codes.withColumn("reach", 2 * (100 + percent) * (F.size("codes") - F.col("at"))).drop("codes")
    a = codes.where("not near and reach >= v + hub.v").alias("a")
    b = codes.where("reach >= v + least_far").alias("b")
    pairs = a.join(
        b,
        (F.col("a.crowd") == F.col("b.crowd"))
        & (F.col("a.code") == F.col("b.code"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("b.near") | (F.col("a.rep") < F.col("b.rep")))
        & (F.least("a.reach", "b.reach") >= F.col("a.v") + F.col("b.v"))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")),
    )
    return stars, pairs.select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct()
