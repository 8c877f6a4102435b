"""What leads to a purchase, and how likely the next one is."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import utc_date
from shelfwise.operators.merge import first_copy_per_event, with_scalars
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import as_table

CUTOFF = date(2025, 6, 1)
HORIZON = 30
#: Customers that a group needs before its own share counts as much as that of the group around it.
PRIOR_CUSTOMERS = 20
_DAY = 86_400_000_000


def journeys(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Every order of a known customer: its number, the order before it, and the store visits in between.

    Orders and visits of a customer share one timeline, where a running count of visits grows; a visit at
    the very time of an order led to it.  Refunds are no orders, and lines without an order are left out.
    """
    orders = sales.where("customer_id is not null and order_id is not null and transaction_date is not null and quantity > 0") \
        .groupBy("customer_id", "order_id").agg(F.min("transaction_date").alias("at"), F.min("channel").alias("channel"), F.lit(0).cast("bigint").alias("visits"))
    visits = entries.where("customer_id is not null").groupBy("customer_id", F.col("occurred_at").alias("at")).agg(F.count(F.lit(1)).alias("visits"))
    line = Window.partitionBy("customer_id").orderBy("at", F.col("order_id").asc_nulls_first())
    told = orders.unionByName(visits, allowMissingColumns=True).withColumn("visits", F.sum("visits").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    days = (F.unix_micros("at") - F.unix_micros(F.lag("at").over(line))) / _DAY
    return told.where("order_id is not null").select(
        "customer_id", "order_id", F.row_number().over(line).alias("purchase_no"), F.col("at").alias("purchased_at"), "channel",
        F.lag("channel").over(line).alias("previous_channel"), days.alias("days_since_previous"), (F.col("visits") - F.lag("visits", 1, 0).over(line)).alias("store_visits"))


def purchase_journeys(spark: SparkSession, root: str) -> DataFrame:
    """``journeys`` over all sales and store entries."""
    lake = Lake(spark, root)
    entries = first_copy_per_event(lake.silver("footfall")).where("event_type = 'STORE_ENTRY' and occurred_at is not null")
    return journeys(lake.silver("sales_transactions"), entries)


# Coming back -------------------------------------------------------------------------
def _habits(bought: DataFrame, day: date) -> DataFrame:
    """Per customer with a purchase before ``day``: how often and how lately they bought, on a doubling scale."""
    seen = bought.where(F.col("day") < F.lit(day)).groupBy("customer_id").agg(F.count_distinct("day").alias("days"), F.max("day").alias("latest"))
    return seen.select("customer_id", F.floor(F.log2("days")).alias("often"), F.floor(F.log2(F.datediff(F.lit(day), "latest"))).alias("lately"))


def returned(bought: DataFrame, day: date, horizon: int = HORIZON) -> DataFrame:
    """Customers who bought on one of the ``horizon`` days from ``day`` on."""
    return bought.where((F.col("day") >= F.lit(day)) & (F.col("day") < F.lit(day + timedelta(horizon)))).select("customer_id").distinct().withColumn("back", F.lit(1))


def repurchase(bought: DataFrame, day: date = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """customer_id and the probability that they buy within ``horizon`` days from ``day`` on.

    ``bought`` has a customer_id and day of each purchase; only those before ``day`` matter.  It is the
    share of customers with the same habits who came back in the ``horizon`` days before ``day``.  Small
    groups lean on all who buy as often, and those on everyone.  Without earlier customers it is one half.
    """
    bought = bought.where(F.col("day") < F.lit(day))
    before = day - timedelta(horizon)
    tried = _habits(bought, before).join(returned(bought, before, horizon), "customer_id", "left").fillna(0, ["back"])
    # A few dozen groups: both scales grow with a logarithm.
    cells = tried.groupBy("often", "lately").agg(F.sum("back").alias("back"), F.count(F.lit(1)).alias("n"))
    whole = cells.agg(F.coalesce(F.sum("back") / F.sum("n"), F.lit(0.5)).alias("share"))
    rows = cells.groupBy("often").agg(F.sum("back").alias("row_back"), F.sum("n").alias("row_n"))
    near = with_scalars(_habits(bought, day).join(F.broadcast(rows), "often", "left").join(F.broadcast(cells), ["often", "lately"], "left"), whole) \
        .fillna(0, ["back", "n", "row_back", "row_n"])
    around = (F.col("row_back") + PRIOR_CUSTOMERS * F.col("share")) / (F.col("row_n") + PRIOR_CUSTOMERS)
    return near.select("customer_id", ((F.col("back") + PRIOR_CUSTOMERS * around) / (F.col("n") + PRIOR_CUSTOMERS)).alias("probability"))


def repurchase_error(predicted: DataFrame, bought: DataFrame, day: date = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """One row: mean squared misses of the probabilities, and of the last period's share given to everyone."""
    before = day - timedelta(horizon)
    earlier = bought.where(F.col("day") < F.lit(before)).select("customer_id").distinct().join(returned(bought, before, horizon), "customer_id", "left")
    both = predicted.join(returned(bought, day, horizon), "customer_id", "left").fillna(0, ["back"])
    both = with_scalars(both, earlier.agg((F.count("back") / F.count(F.lit(1))).alias("share")))
    return both.agg(F.avg((F.col("probability") - F.col("back")) ** 2).alias("error"), F.avg((F.col("share") - F.col("back")) ** 2).alias("constant_error"))


def repurchase_probability(spark: SparkSession, root: str) -> DataFrame:
    """``repurchase`` as a table; what was bought since only serves the table of errors beside it."""
    sales = Lake(spark, root).silver("sales_transactions").where("customer_id is not null and transaction_date is not null and quantity > 0")
    bought = as_table(sales.select("customer_id", utc_date("transaction_date").alias("day")).distinct(), "purchase_days")
    predicted = as_table(repurchase(bought), "repurchase_probability")
    as_table(repurchase_error(predicted, bought), "repurchase_probability_error")
    return predicted
