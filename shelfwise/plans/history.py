"""History and current-state tables: type-2 dimensions, as-of facts, latest versions, stable keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.contracts import ORDERS, PRODUCTS, SALES
from shelfwise.functions.money import sum_cents
from shelfwise.functions.parsing import utc_date
from shelfwise.operators.history import lookup_as_of, scd2_versions
from shelfwise.operators.keys import dense_keys
from shelfwise.operators.merge import latest_per_key, with_scalars
from shelfwise.plans.gold import needs_reorder, stock_available
from shelfwise.plans.lake import Lake
from shelfwise.plans.layers import bronze, silver

CUSTOMER_TRACKED = ("first_name", "last_name", "email", "phone_number", "gender", "birth_date", "loyalty_tier",
                    "country")
PRODUCT_TRACKED = ("price", "cost", "is_active")


def customer_history(cleaned: DataFrame) -> DataFrame:
    return scd2_versions(cleaned, "customer_id", CUSTOMER_TRACKED)


def customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(Lake(spark, root).cleaned_all("customer_master"))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return scd2_versions(Lake(spark, root).cleaned_all("product_catalog"), "product_id", PRODUCT_TRACKED)


def sales_as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    facts = sales.select("transaction_id", "customer_id", "transaction_date",
                         utc_date("transaction_date").alias("__day"))
    joined = lookup_as_of(facts, versions, "customer_id", "__day", ("version", "loyalty_tier", "country"), "transaction_id")
    return joined.select("transaction_id", "customer_id", "transaction_date", "version", "loyalty_tier", "country")


def fact_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales_as_of(lake.silver("sales_transactions"), customer_history(lake.cleaned_all("customer_master")))


def tier_revenue(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly revenue and buying customers per loyalty tier held at the time of sale."""
    facts = sales.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "customer_id", "total_price", utc_date("transaction_date").alias("__day"))
    joined = lookup_as_of(facts, versions, "customer_id", "__day", ("loyalty_tier",), "transaction_id")
    return joined.groupBy(F.col("loyalty_tier").alias("tier"), F.trunc("__day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
        sum_cents("total_price").alias("revenue"))


def loyalty_tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return tier_revenue(lake.silver("sales_transactions"), customer_history(lake.cleaned_all("customer_master")))


def stable_key_assignment(cleaned: DataFrame, key: str = "customer_id", name: str = "customer_key") -> DataFrame:
    """Keys assigned load by load: ids first seen in an earlier landing day get lower keys.

    Replaying loads in day order, each numbering its new ids above the current
    maximum in byte order, gives exactly the numbering of ids ordered by (first
    landing day, id); so the whole replay is one dense numbering.
    """
    firsts = cleaned.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(utc_date("landed_at")).alias("first_load_day"))
    keyed = dense_keys(firsts, ["first_load_day", key], name)
    return keyed.select(key, F.col(name).cast("bigint").alias(name), "first_load_day")


def surrogate_key_stable_extension(spark: SparkSession, root: str) -> DataFrame:
    return stable_key_assignment(Lake(spark, root).cleaned_all("customer_master"))


def extend_keys(key_map: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Add keys for ids not in ``key_map``, numbered after its maximum in byte order of id.

    Existing keys never change; applying the same ids twice adds nothing.
    """
    new_ids = ids.select(key).where(F.col(key).isNotNull()).distinct().join(key_map.select(key), key, "left_anti")
    top = key_map.agg(F.coalesce(F.max(name), F.lit(0)).cast("long").alias("__max"))
    new_ids = with_scalars(new_ids, top)
    numbered = dense_keys(new_ids.withColumn("__start", F.col("__max") + 1), [key], name, start="__start")
    return key_map.select(key, name).unionByName(numbered.select(key, F.col(name).cast(key_map.schema[name]
                                                                                      .dataType)))


def latest_inventory(cleaned: DataFrame) -> DataFrame:
    latest = latest_per_key(cleaned, ["product_id", "store_id"], ["snapshot_date", "landed_at"])
    return latest.select("product_id", "store_id", "snapshot_date", "stock_on_hand", "stock_reserved",
                         stock_available().alias("stock_available"), "reorder_level",
                         needs_reorder().alias("needs_reorder"))


def inventory_latest_position(spark: SparkSession, root: str) -> DataFrame:
    return latest_inventory(Lake(spark, root).cleaned_all("inventory_snapshot"))


def days_of_cover(positions: DataFrame, sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Days current available stock lasts at the recent sales rate of each product and store.

    Sales are first summed per product, store and day; each position then meets only
    its own product-store pair's daily totals (an equi-join) filtered to the window.
    """
    daily = sales.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull()) \
        .groupBy("product_id", "store_id", utc_date("transaction_date").alias("__day")) \
        .agg(F.sum("quantity").alias("__units"))
    pos = positions.select("product_id", "store_id", "snapshot_date", "stock_available")
    cond = ((pos["product_id"] == daily["product_id"]) & (pos["store_id"] == daily["store_id"])
            & (daily["__day"] <= pos["snapshot_date"])
            & (daily["__day"] > F.date_sub(pos["snapshot_date"], window_days)))
    joined = pos.join(daily, cond, "left").groupBy(pos["product_id"], pos["store_id"], "snapshot_date",
                                                   "stock_available") \
        .agg(F.coalesce(F.sum("__units"), F.lit(0)).cast("bigint").alias("units_28d"))
    rate = F.col("units_28d") / F.lit(float(window_days))
    return joined.select(
        "product_id", "store_id", "snapshot_date", "stock_available", "units_28d", rate.alias("daily_rate"),
        F.when((rate > 0) & F.col("stock_available").isNotNull(), F.col("stock_available") / rate)
        .alias("days_of_cover"),
    )


def inventory_days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return days_of_cover(latest_inventory(lake.cleaned_all("inventory_snapshot")), lake.silver("sales_transactions"))


# Current-state tables ----------------------------------------------------------------
def latest_orders(records: DataFrame) -> DataFrame:
    """One row per order id: the record of the latest-fetched run."""
    cols = list(ORDERS.payload) + ["run_id", "fetched_at"]
    return latest_per_key(records.select(*cols), ["order_id"], ["fetched_at"], drop_null_keys=True)


def orders_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    return latest_orders(Lake(spark, root).raw("orders"))


def sales_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    raw = Lake(spark, root).raw("sales_transactions")
    return latest_per_key(raw.select(*SALES.raw_columns), ["transaction_id"], ["landed_at"], drop_null_keys=True)


def current_catalog(raw: DataFrame) -> DataFrame:
    cols = list(PRODUCTS.payload) + ["extract_date", "landed_at"]
    return latest_per_key(raw.select(*cols), ["product_id"], ["extract_date", "landed_at"])


def product_catalog_current(spark: SparkSession, root: str) -> DataFrame:
    return current_catalog(Lake(spark, root).raw("product_catalog"))


def status_reconciliation(api_orders: DataFrame, event_status: DataFrame) -> DataFrame:
    api = api_orders.select("order_id", F.upper(F.trim("order_status")).alias("api_status"),
                            F.lit(True).alias("in_api"))
    ev = event_status.select("order_id", F.col("status").alias("event_status"), F.lit(True).alias("in_events"))
    both = api.join(ev, "order_id", "full")
    in_api = F.coalesce("in_api", F.lit(False))
    in_events = F.coalesce("in_events", F.lit(False))
    outcome = (F.when(~in_api, "missing_in_api").when(~in_events, "missing_in_events")
               .when(F.col("api_status") == F.col("event_status"), "match").otherwise("mismatch"))
    return both.select("order_id", in_api.alias("in_api"), in_events.alias("in_events"), "api_status",
                       "event_status", outcome.alias("outcome"))


def order_status_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.plans.reports import current_status
    from shelfwise.operators.merge import first_copy_per_event

    lake = Lake(spark, root)
    return status_reconciliation(latest_orders(lake.raw("orders")),
                                 current_status(first_copy_per_event(lake.silver("order_events"))))


# Replays by landing day ----------------------------------------------------------------
def cumulative_channel_totals(raw_sales: DataFrame) -> DataFrame:
    """Channel totals after each landing day, as a day-by-day replay of the sales loads would give.

    Files load in order of first arrival, so the bronze table after day d is exactly
    the rows of the full insert-only load whose file landed on or before d.  Each
    silver row is therefore counted from its file's landing day on: totals are a
    running sum per channel over landing days.
    """
    days = raw_sales.select(utc_date("landed_at").alias("landing_day")).distinct()
    return cumulative_totals(silver(bronze(raw_sales, SALES), SALES), days)


def cumulative_totals(sales: DataFrame, days: DataFrame) -> DataFrame:
    """Running transactions and revenue per channel over ``days``, from silver rows with _ingestion_date."""
    # Every row of a file lands on the same day, so a row's _ingestion_date is its file's day.
    agg = sales.groupBy("channel", F.col("_ingestion_date").alias("__day")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.col("total_price").cast("decimal(18,2)")).alias("__s"))
    span = agg.groupBy("channel").agg(F.min("__day").alias("__first"))
    last = days.agg(F.max("landing_day").alias("__last"))
    # One row per channel and calendar day from its first sale on.
    grid = with_scalars(span, last).select(
        "channel", F.explode(F.sequence("__first", "__last")).alias("landing_day"))
    grid = grid.join(days, "landing_day", "left_semi")
    full = grid.join(agg.withColumnRenamed("__day", "landing_day"), ["channel", "landing_day"], "left")
    run = Window.partitionBy("channel").orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        "landing_day", "channel",
        F.coalesce(F.sum("__n").over(run), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.round(F.sum("__s").over(run), 2).cast("double").alias("total_revenue"),
    )


def backfill_by_landing_day(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_channel_totals(Lake(spark, root).raw("sales_transactions"))


def reorder_alerts(positions: DataFrame, sales: DataFrame) -> DataFrame:
    """Product-store pairs whose latest position needs reordering, with cover and last sale day."""
    due = positions.where(F.col("needs_reorder"))
    cover = days_of_cover(due, sales)
    last_sale = sales.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull()) \
        .groupBy("product_id", "store_id").agg(F.max(utc_date("transaction_date")).alias("last_sale_date"))
    out = due.select("product_id", "store_id", "stock_on_hand", "reorder_level") \
        .join(cover, ["product_id", "store_id"]).join(last_sale, ["product_id", "store_id"], "left")
    return out.select("product_id", "store_id", "snapshot_date", "stock_on_hand", "reorder_level", "stock_available",
                      "units_28d", "days_of_cover", "last_sale_date")


def inventory_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reorder_alerts(latest_inventory(lake.cleaned_all("inventory_snapshot")), lake.silver("sales_transactions"))
