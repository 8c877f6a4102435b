"""Unit sales to expect per product and day, for replenishment.

A product's daily level is an average of its past days whose weights fade with age.  How fast
they should fade depends on how noisy sales are, so several half-lives, and a discount on the
level, are tried on past periods and the best over all products is used.  All of that is one
aggregation over daily demand; no product's history is gathered in one place.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import utc_date
from shelfwise.operators.merge import with_scalars
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import as_table

START, HORIZON = date(2025, 6, 3), 28
HALF_LIVES = (7, 14, 28, 56, 112, 10_000)
DISCOUNTS = (1.0, 0.95, 0.9, 0.8, 0.7)
PAST_PERIODS = 3


def daily_demand(sales: DataFrame) -> DataFrame:
    """Units per product and UTC day, over all stores and channels; refunds lower them."""
    return (sales.where("quantity is not null and transaction_date is not null")
            .groupBy("product_id", utc_date("transaction_date").alias("day")).agg(F.sum("quantity").alias("units")))


def _between(first: date, days: int) -> Column:
    return (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(first + timedelta(days)))


def _level(start: date, half_life: int) -> Column:
    """Units a day expected from ``start`` on: earlier days count half as much every ``half_life`` days (null without any)."""
    fade = 0.5 ** (1 / half_life)
    before = F.col("day") < F.lit(start)
    age = F.datediff(F.lit(start), "day")
    days = F.max(F.when(before, age))
    weights = fade * (1 - F.pow(F.lit(fade), days)) / (1 - fade)  # of all days since the first sale, those without sales too
    return F.greatest(F.sum(F.when(before, F.col("units") * F.pow(F.lit(fade), age))) / weights, F.lit(0.0))


def forecast(demand: DataFrame, start: date = START, horizon: int = HORIZON) -> DataFrame:
    """product_id, forecast_date and forecast_units for every product sold before ``start``, from earlier days only.

    The weekday pattern is that of all products together, over whole weeks before ``start``.
    """
    past = demand.where(F.col("day") < F.lit(start))
    tried = [start - timedelta(horizon * k) for k in range(1, PAST_PERIODS + 1)]
    levels = past.groupBy("product_id").agg(
        *(_level(start, h).alias(f"now_{h}") for h in HALF_LIVES),
        *(_level(at, h).alias(f"past_{k}_{h}") for k, at in enumerate(tried) for h in HALF_LIVES),
        *(F.coalesce(F.sum(F.when(_between(at, horizon), F.col("units"))), F.lit(0)).alias(f"sold_{k}") for k, at in enumerate(tried)))
    levels = as_table(levels, "levels")
    miss = {(h, d): sum((F.coalesce(F.sum(F.abs(F.col(f"past_{k}_{h}") * (d * horizon) - F.col(f"sold_{k}"))), F.lit(0.0)) for k in range(len(tried))), F.lit(0.0))
            for h in HALF_LIVES for d in DISCOUNTS}
    errors = levels.agg(*miss.values()).first()
    half_life, discount = min(zip(errors, miss, strict=True), key=lambda x: x[0])[1]

    week = past.where(F.col("day") >= F.lit(start - timedelta(horizon * PAST_PERIODS))).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("sold"))
    week = with_scalars(week, week.agg(F.sum("sold").alias("whole"), F.min("sold").alias("least"), F.count(F.lit(1)).alias("days")))
    week = week.where("days = 7 and least > 0").select("weekday", (7 * F.col("sold") / F.col("whole")).alias("factor"))
    days = levels.select("product_id", F.col(f"now_{half_life}").alias("level"),
                         F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(horizon - 1)))).alias("forecast_date"))
    # Seven rows.
    return days.join(F.broadcast(week), F.weekday("forecast_date") == F.col("weekday"), "left").select(
        "product_id", "forecast_date", (F.col("level") * discount * F.coalesce("factor", F.lit(1.0))).alias("forecast_units"))


def forecast_error(predicted: DataFrame, demand: DataFrame, start: date = START, horizon: int = HORIZON) -> DataFrame:
    """One row: summed absolute misses of the products' totals, of the forecast and of repeating the last period."""
    totals = demand.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(_between(start, horizon), F.col("units"))), F.lit(0)).alias("sold"),
        F.greatest(F.coalesce(F.sum(F.when(_between(start - timedelta(horizon), horizon), F.col("units"))), F.lit(0)), F.lit(0)).alias("naive"))
    both = predicted.groupBy("product_id").agg(F.sum("forecast_units").alias("forecast")).join(totals, "product_id")
    return both.agg(F.sum(F.abs(F.col("forecast") - F.col("sold"))).alias("error"), F.sum(F.abs(F.col("naive") - F.col("sold"))).cast("double").alias("naive_error"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast as a table; what was sold since only serves the table of errors beside it."""
    demand = as_table(daily_demand(Lake(spark, root).silver("sales_transactions")), "daily_demand")
    predicted = as_table(forecast(demand), "demand_forecast")
    as_table(forecast_error(predicted, demand), "demand_forecast_error")
    return predicted
