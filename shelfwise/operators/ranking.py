"""Global ranks and running sums without a single-partition window.

A window with an ORDER BY and no PARTITION BY sorts every row in one task.  Here
rows are range-partitioned on the order column, each range computes its own running
sum, and the per-range totals (one row per range) are turned into offsets.  The
ranged data are checkpointed so the sampled range bounds stay fixed between the two
passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.workspace import as_table, checkpointed

def exclusive_prefix_sum(df: DataFrame, order: Column, weight: str, name: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    Rows should be distinct in ``order`` (for example a histogram of values); equal
    rows are ordered arbitrarily.
    """
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    # Materialise the input so the range sample does not recompute it.
    ranged = checkpointed(checkpointed(df).repartitionByRange(n, order).withColumn("__p", F.spark_partition_id()))
    within = Window.partitionBy("__p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("__p").agg(F.sum(weight).alias("__t"))
    # One row per range partition: tiny and bounded, so it is broadcast.
    offsets = totals.select(
        "__p",
        F.coalesce(F.sum("__t").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
    )
    local = ranged.withColumn("__in", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    return local.join(F.broadcast(offsets), "__p").withColumn(name, F.col("__off") + F.col("__in")) \
        .drop("__p", "__in", "__off")


def competition_rank(df: DataFrame, col: str, descending: bool, name: str) -> DataFrame:
    """Rank every row of ``df`` by ``col`` (1 = first; equal values share the lowest rank).

    Computed from a histogram of distinct values, so the ordering step sees one row
    per distinct value rather than one per input row.
    """
    hist = df.groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    ranked = exclusive_prefix_sum(hist, order, "__c", "__before").select(
        col, (F.col("__before") + 1).alias(name))
    # One row per distinct value.  As a table, it has a size by which the optimizer chooses the join.
    ranked = as_table(ranked, "ranks")
    return df.join(ranked, df[col].eqNullSafe(ranked[col]), "left").drop(ranked[col])


def top_k_with_ties(df: DataFrame, group: str, order: str, k: int, key: str, name: str = "rank",
                    buckets: int = 64) -> DataFrame:
    """Rows whose rank by ``order`` (descending; ties share the lowest rank) within ``group`` is <= k.

    Ranking a whole group in one window task fails when one group holds most rows.
    Rows are first ranked inside (group, hash bucket of ``key``) and only those with a
    bucket rank <= k are kept: every row of the group's top k is among them, and so is
    every row above it.  The exact rank is then computed over these candidates, at most
    k (plus ties) per bucket.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "__b").orderBy(F.col(order).desc())
    candidates = df.withColumn("__b", bucket).withColumn("__lr", F.rank().over(local)) \
        .where(F.col("__lr") <= k).drop("__b", "__lr")
    final = Window.partitionBy(group).orderBy(F.col(order).desc())
    return candidates.withColumn(name, F.rank().over(final).cast("int")).where(F.col(name) <= k)
