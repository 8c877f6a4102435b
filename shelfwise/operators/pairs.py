"""Which items occur together in groups, such as products in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a group that one join key may hold; a larger group is spread over several keys.
SLICE = 1000


def pairs_in_groups(members: DataFrame, group: str, item: str) -> DataFrame:
    """a, b and together: how many groups hold both items, for each pair with a before b in byte order.

    ``members`` must hold each (group, item) once.  Every pair counts, in groups of any size.  The
    left items of a group of n are dealt over n / SLICE keys, each of which meets the whole group,
    so no task gets all pairs of a very large group; pairs are summed before they are shuffled.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__size")).where("__size > 1")
    sized = members.join(sizes, group).withColumn("__slices", F.ceil(F.col("__size") / SLICE).cast("int"))
    left = sized.select(group, F.col(item).alias("a"), F.pmod(F.hash(item), "__slices").alias("__slice"))
    right = sized.select(group, F.col(item).alias("b"), F.explode(F.sequence(F.lit(0), F.col("__slices") - 1)).alias("__slice"))
    return left.join(right, [group, "__slice"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
