"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.workspace import as_table


def _hang_on_least(links: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of every node, and the node itself, to the least of them.

    ``upward`` moves the greater neighbours only, else the smaller ones with the node.  Both keep
    what was connected connected; each costs one aggregation and one join on the node.
    """
    seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if upward else links
    least = seen.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
    near = seen.join(least, "high")
    if upward:
        moved = near.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = near.select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node and component (the least node that links lead to) for every node of ``links`` that has a neighbour.

    Links have no direction, may repeat, and a null end links nothing.  Chains halve with every
    turn, so a chain of n nodes takes about log n turns.  Each turn is written to the shared
    folder, so a lost executor repeats one turn at most.
    """
    links = as_table(links.where(F.col(a) != F.col(b))
                     .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        links = as_table(_hang_on_least(_hang_on_least(links, upward=True), upward=False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
