"""Connected components of a link table by alternating large and small stars.

Each pass hangs every node under the smallest node it sees, first looking at its
larger neighbours and then at its smaller ones.  Links keep the components they
had and become flatter until each node points at the smallest node of its
component, after a number of passes that grows with the logarithm of the size.
Every pass is written to the shared folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """One star pass over links ``(u, v)`` with ``u > v``."""
    both = pairs if not larger else pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has long columns ``a`` and ``b`` in any order; repeated links and
    links of a node with itself are harmless, and links with a null end are left
    out.  Returns ``node`` and ``component``, the smallest node reachable from
    it.  Nodes without links are not returned; no links give no rows.
    """
    pairs = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a != b")
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        pairs = materialize(_hang(_hang(pairs, larger=True), larger=False), "links")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
