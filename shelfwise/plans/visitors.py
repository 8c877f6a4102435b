"""Distinct visitors over any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch: it is small, repeated visitors don't change it, and the
sketches of several days merge into one that counts everyone once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import utc_date
from shelfwise.plans.approx import HLL_LG_K
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import as_table, has_rows, new_run_folder

SUMMARY = "sessions binary, users binary, day date"
WINDOWS = (7, 28)


def summarise_days(clicks: DataFrame) -> DataFrame:
    """day, and sketches of its sessions and known users."""
    return (clicks.where(F.col("occurred_at").isNotNull()).groupBy(utc_date("occurred_at").alias("day"))
            .agg(F.hll_sketch_agg("session_id", HLL_LG_K).alias("sessions"), F.hll_sketch_agg("user_id", HLL_LG_K).alias("users")))


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored under ``path``; none before the first load."""
    return spark.read.schema(SUMMARY).parquet(path) if has_rows(spark, path) else spark.createDataFrame([], SUMMARY)


def add_clicks(spark: SparkSession, clicks: DataFrame, path: str) -> None:
    """Merge newly landed clicks into the stored summaries of the days they happened on.

    Other days keep their files.  Loading the same clicks again changes no count.
    """
    new = as_table(summarise_days(clicks), "new_days")
    old = stored_days(spark, path).join(new.select("day"), "day", "left_semi")
    merged = new.unionByName(old).groupBy("day").agg(F.hll_union_agg("sessions").alias("sessions"), F.hll_union_agg("users").alias("users"))
    # Written before it replaces the days that it was read from.
    as_table(merged, "merged_days").repartition("day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def visitors_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """One row: distinct sessions and users from ``first`` to ``last``, both included."""
    return days.where(F.col("day").between(F.lit(first), F.lit(last))).agg(
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0).cast("long")).alias(c) for c in ("sessions", "users")))


def trailing_visitors(days: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per stored day, distinct sessions and users of the last ``windows`` days up to it."""
    reach = days.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))))
    counted = reach.groupBy(F.date_add("day", F.col("ahead")).alias("day")).agg(
        F.count_if(F.col("ahead") == 0).alias("own"),
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < w, F.col(c)))).alias(f"{c}_{w}d") for w in windows for c in ("sessions", "users")))
    return counted.where("own > 0").drop("own")


def trailing_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly visitors for every day with clicks.

    Clicks that landed within a day of the visit are loaded first; late ones then update their own days.
    """
    folder = new_run_folder(spark, "visitor_days")
    clicks = as_table(Lake(spark, root).silver("clickstream").select("occurred_at", "landed_at", "session_id", "user_id"), "clicks")
    late = F.coalesce(F.datediff(utc_date("landed_at"), utc_date("occurred_at")) > 1, F.lit(False))
    add_clicks(spark, clicks.where(~late), folder)
    add_clicks(spark, clicks.where(late), folder)
    return trailing_visitors(stored_days(spark, folder))
