"""Approximate analytics with bounded error and bounded memory.

* distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``); at
  lg_k = 14 the standard error is about 0.8%, and the sketch stays exact-mode for
  small cardinalities;
* quantiles use ``percentile_approx`` with a rank error of 1/accuracy;
* frequent pages use a mergeable Misra-Gries summary per partition, then exact
  counts for the few candidates it yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.parsing import utc_date
from shelfwise.plans.lake import Lake

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def daily_unique_visitors(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("occurred_at").isNotNull()).groupBy(utc_date("occurred_at").alias("day")).agg(
        _distinct_estimate("session_id").alias("sessions"), _distinct_estimate("user_id").alias("users"))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return daily_unique_visitors(Lake(spark, root).silver("clickstream"))


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = orders.where(F.col("total_amount").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return per.select("channel", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return order_value_quantiles(Lake(spark, root).silver("orders"))


_SUMMARY = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary keeping at most ``capacity`` counters.

    Each value's count is underestimated by at most (rows seen) / (capacity + 1).
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["value"].value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"value": counters.index.astype(object), "count": counters.values.astype("int64")})

    return summarise


def frequent_values(df: DataFrame, col: str, min_share: float, error_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their exact counts.

    A Misra-Gries summary with 1/error_share counters per partition finds every
    value above ``error_share``; the summaries are merged by summing (still a valid
    summary with error at most ``error_share`` of all rows) and the candidates, at
    most 1/error_share per partition, are then counted exactly by a semi-join.
    Values reported are those whose exact count reaches ``min_share`` - ``error_share``.
    """
    capacity = int(1 / error_share)
    values = df.select(F.col(col).alias("value"))
    summaries = values.mapInPandas(_misra_gries(capacity), _SUMMARY)
    total = df.agg(F.count(F.lit(1)).alias("__v"))
    merged = summaries.groupBy("value").agg(F.sum("count").alias("__est"))
    floor = (min_share - error_share)
    candidates = merged.join(F.broadcast(total), how="left_outer", on=F.lit(True)) \
        .where(F.col("__est") >= F.col("__v") * F.lit(floor - error_share)).select("value")
    # Each candidate's estimate is at least (floor - error_share) of all rows and the
    # estimates sum to at most all rows, so there are at most 1 / (floor - error_share)
    # candidates: a proven bound, so the semi-join broadcasts them.
    exact = values.join(F.broadcast(candidates), "value", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("views"))
    return exact.join(F.broadcast(total), how="left_outer", on=F.lit(True)) \
        .where(F.col("views") >= F.col("__v") * F.lit(floor)).select("value", "views")


def top_pages(clicks: DataFrame, min_share: float = 0.005, error_share: float = 0.0005) -> DataFrame:
    views = clicks.where(F.col("event_type") == "PAGE_VIEW")
    return frequent_values(views, "page_url", min_share, error_share).select(
        F.col("value").alias("page_url"), F.col("views").cast("bigint"))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return top_pages(Lake(spark, root).silver("clickstream"))
