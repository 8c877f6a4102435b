"""Operational monitoring of ingestion: SLA breaches, freshness and lateness, volume anomalies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS
from shelfwise.functions.parsing import parse_date, parse_timestamp, utc_date
from shelfwise.plans.lake import Lake

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Published limits per scheduled job: longest allowed run in minutes, and the
# deadline as minutes after the start of the covered interval.
SLA_LIMITS = {
    "batch_ingestion_dag": (30, 24 * 60 + 6 * 60 + 30),
    "api_ingestion_dag": (10, 60 + 15),
    "event_ingestion_dag": (5, 35),
}


def _case(col: str, values: dict[str, object]) -> Column:
    expr = None
    for k, v in values.items():
        expr = F.when(F.col(col) == k, F.lit(v)) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return expr


def sla_breaches(runs: DataFrame) -> DataFrame:
    """Tries that ran longer than their limit or ended after their deadline."""
    limit = _case("dag_id", {k: v[0] for k, v in SLA_LIMITS.items()})
    offset = _case("dag_id", {k: v[1] for k, v in SLA_LIMITS.items()})
    known = runs.where(F.col("dag_id").isin(*SLA_LIMITS))
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(float(_MICROS_PER_MINUTE))
    deadline = F.timestamp_micros(F.unix_micros("logical_date") + offset.cast("long") * _MICROS_PER_MINUTE)
    checked = known.select(
        "dag_id", "run_id", F.col("try_number").cast("int").alias("try_number"), "state",
        duration.alias("duration_minutes"), deadline.alias("deadline"),
        (duration > limit).alias("too_long"),
        F.when(F.col("ended_at").isNotNull(), F.col("ended_at") > deadline).alias("late"),
    )
    return checked.where(F.col("too_long") | F.col("late"))


def ingestion_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return sla_breaches(Lake(spark, root).table("ingestion_runs"))


def _timed(raw: DataFrame, feed: str) -> DataFrame:
    f = FEEDS[feed]
    if f.time_field == "snapshot_date":
        when = F.timestamp_seconds(F.unix_date(parse_date(f.time_field)).cast("long") * 86400)
    else:
        when = parse_timestamp(f.time_field)
    return raw.select(F.lit(feed).alias("feed"), F.col(f.arrival).alias("__arrival"), when.alias("__when"))


def freshness(timed: DataFrame) -> DataFrame:
    lag = (F.unix_micros("__arrival") - F.unix_micros("__when")) / F.lit(float(_MICROS_PER_HOUR))
    return timed.groupBy("feed", utc_date("__arrival").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__when").isNull()).alias("unparsable_time"),
        F.count_if(lag > 48).alias("late_rows"),
        F.max(lag).alias("max_lag_hours"),
    )


FRESHNESS_FEEDS = ("sales_transactions", "inventory_snapshot", "orders", "order_events", "clickstream",
                   "footfall")


def feed_freshness_lateness(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    timed = reduce(DataFrame.unionByName, [_timed(lake.raw(f), f) for f in FRESHNESS_FEEDS])
    return freshness(timed)


VOLUME_FEEDS = ("sales_transactions", "customer_master", "product_catalog", "inventory_snapshot", "campaigns",
                "order_events", "clickstream", "footfall")


def volume_anomalies(landings: DataFrame) -> DataFrame:
    """Daily row counts per feed against the mean of the seven preceding calendar days.

    ``landings`` holds (feed, landing_day) per raw row.  Days without rows inside a
    feed's span count 0.  The calendar grid has one row per feed and day.
    """
    counts = landings.groupBy("feed", "landing_day").agg(F.count(F.lit(1)).alias("row_count"))
    span = counts.groupBy("feed").agg(F.min("landing_day").alias("__a"), F.max("landing_day").alias("__b"))
    grid = span.select("feed", F.explode(F.sequence("__a", "__b")).alias("landing_day"))
    full = grid.join(counts, ["feed", "landing_day"], "left").fillna(0, ["row_count"])
    prev7 = Window.partitionBy("feed").orderBy("landing_day").rowsBetween(-7, -1)
    with_mean = full.withColumn(
        "trailing_mean",
        F.when(F.count(F.lit(1)).over(prev7) == 7, F.avg("row_count").over(prev7)),
    )
    m = F.col("trailing_mean")
    return with_mean.select(
        "feed", "landing_day", F.col("row_count").cast("bigint"), "trailing_mean",
        F.when(m.isNotNull(), (F.col("row_count") < 0.5 * m) | (F.col("row_count") > 2 * m)).alias("anomaly"),
    )


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    landings = reduce(DataFrame.unionByName, [
        lake.raw(f).select(F.lit(f).alias("feed"), utc_date(FEEDS[f].arrival).alias("landing_day"))
        for f in VOLUME_FEEDS
    ])
    return volume_anomalies(landings)
