"""Layer jobs over a folder of raw feed tables: each writes one table and returns it.

Every function takes ``(spark, root)`` where ``root`` holds the raw feed tables as
``<name>.parquet``.  The table goes to a fresh folder under the session's shared folder,
with its row counts in ``row_counts`` beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import sum_cents
from shelfwise.plans.build import publish, publish_bronze
from shelfwise.plans.gold import FACT_PARTITIONS, needs_reorder, stock_available
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import new_run_folder


def _bronze(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return publish_bronze(Lake(spark, root), feed, new_run_folder(spark, "layers"))


def _silver(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return publish(Lake(spark, root).silver(feed), new_run_folder(spark, "layers"), "silver", feed, ("_ingestion_date",))


def _gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    return publish(getattr(Lake(spark, root), name), new_run_folder(spark, "layers"), "gold", name, FACT_PARTITIONS.get(name, ()))


# Bronze: insert-only first loads --------------------------------------------------
def bronze_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "sales_transactions")


def bronze_customer_master(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "customer_master")


def bronze_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "product_catalog")


def bronze_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "inventory_snapshot")


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "orders")


def bronze_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "campaigns")


def bronze_order_events(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "order_events")


def bronze_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "clickstream")


def bronze_footfall(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "footfall")


# Silver: cleaned and typed --------------------------------------------------------
def silver_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "sales_transactions")


def silver_customer_master(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "customer_master")


def silver_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "product_catalog")


def silver_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "inventory_snapshot")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "orders")


def silver_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "campaigns")


def silver_order_events(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "order_events")


def silver_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "clickstream")


def silver_footfall(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root, "footfall")


# Gold: dimensions and facts -------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "dim_product")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "dim_store")


def dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "dim_campaign")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "fact_sales")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "fact_orders")


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "fact_inventory")


def fact_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "fact_clickstream")


def fact_footfall(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "fact_footfall")


# Reports over the facts -----------------------------------------------------------
def channel_totals(facts: DataFrame) -> DataFrame:
    """Transactions, revenue and gross profit per channel, largest revenue first."""
    return (
        facts.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             sum_cents("total_price").alias("total_revenue"),
             sum_cents("gross_profit").alias("total_gross_profit"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Totals need the products' prices and costs, but neither customers nor stores."""
    return channel_totals(Lake(spark, root).costed_sales())


def inventory_totals(facts: DataFrame) -> DataFrame:
    """One row of totals over every snapshot."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_snapshots"),
        F.sum("stock_on_hand").cast("bigint").alias("total_stock"),
        F.sum("stock_available").cast("bigint").alias("total_available"),
        F.count_if(F.col("needs_reorder")).alias("items_needing_reorder"),
    )


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals need no dimension, so they come straight from the cleaned snapshots."""
    return inventory_totals(Lake(spark, root).silver("inventory_snapshot").select(
        "stock_on_hand", stock_available().alias("stock_available"), needs_reorder().alias("needs_reorder")))
