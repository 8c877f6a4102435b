"""Gold star schema: four keyed dimensions, a date spine and five facts.

Dimensions keep one row per natural key (latest landed row wins) and number members
densely in byte order of the natural key.  Facts keep exactly one row per silver row
and look dimension keys up with left joins on the exact natural id, so an unknown or
null id keeps the row with a null key.  Join strategy is left to the optimizer:
adaptive execution broadcasts a dimension when its measured size is small and
otherwise sort-merge joins with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import exact, round_money
from shelfwise.functions.parsing import date_key, utc_date
from shelfwise.operators.keys import dense_keys
from shelfwise.operators.merge import latest_per_key, spread_null_key

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "first_name", "last_name", "full_name", "email",
                        "phone_number", "gender", "birth_date", "country", "loyalty_tier", "registration_date")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_name", "category", "subcategory", "brand", "price",
                       "cost", "margin", "launch_date", "is_active")
DIM_STORE_COLUMNS = ("store_key", "store_id", "store_name", "store_type")
DIM_CAMPAIGN_COLUMNS = ("campaign_key", "campaign_id", "campaign_name", "channel", "start_date", "end_date",
                        "budget", "target_audience", "status")

FACT_SALES_COLUMNS = ("transaction_id", "order_id", "customer_key", "product_key", "store_key", "date_key",
                      "quantity", "unit_price", "total_price", "gross_profit", "channel", "transaction_year",
                      "transaction_month")
FACT_ORDERS_COLUMNS = ("order_id", "customer_key", "date_key", "order_status", "channel", "total_amount",
                       "discount_amount", "shipping_cost", "net_revenue", "payment_method", "currency",
                       "order_year", "order_month")
FACT_INVENTORY_COLUMNS = ("product_key", "store_key", "date_key", "stock_on_hand", "stock_reserved",
                          "stock_available", "reorder_level", "needs_reorder", "warehouse_id", "snapshot_year",
                          "snapshot_month")
FACT_CLICKSTREAM_COLUMNS = ("event_id", "session_id", "product_key", "date_key", "event_type", "page_url",
                            "device_type", "geo_location", "event_year", "event_month")
FACT_FOOTFALL_COLUMNS = ("event_id", "store_key", "date_key", "event_type", "customer_type", "sensor_id",
                         "event_year", "event_month")

# Partition columns of each fact table.
FACT_PARTITIONS = {
    "fact_sales": ("transaction_year", "transaction_month"),
    "fact_orders": ("order_year", "order_month"),
    "fact_inventory": ("snapshot_year", "snapshot_month"),
    "fact_clickstream": ("event_year", "event_month"),
    "fact_footfall": ("event_year", "event_month"),
}


def current_members(silver_rows: DataFrame, key: str) -> DataFrame:
    """One row per natural key: the latest landed silver row."""
    return latest_per_key(silver_rows, [key], ["landed_at"])


def dim_customer(customers: DataFrame) -> DataFrame:
    members = current_members(customers, "customer_id").withColumn(
        "full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    )
    return dense_keys(members, ["customer_id"], "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def dim_product(products: DataFrame) -> DataFrame:
    members = current_members(products, "product_id").withColumn(
        "margin", round_money(exact("price") - exact("cost"))
    )
    return dense_keys(members, ["product_id"], "product_key").select(*DIM_PRODUCT_COLUMNS)


def dim_store(inventory: DataFrame) -> DataFrame:
    """Stores seen in inventory snapshots, keyed in store_id text order."""
    members = inventory.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    named = members.select(
        "store_id",
        F.concat(F.lit("Store "), F.replace(F.col("store_id"), F.lit("STORE_"), F.lit(""))).alias("store_name"),
        F.lit("Physical").alias("store_type"),
    )
    return dense_keys(named, ["store_id"], "store_key").select(*DIM_STORE_COLUMNS)


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    members = current_members(campaigns, "campaign_id")
    return dense_keys(members, ["campaign_id"], "campaign_key").select(*DIM_CAMPAIGN_COLUMNS)


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """Calendar spine, one row per day, inclusive of both ends; ISO weeks."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"), F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def _lookup(fact: DataFrame, dim: DataFrame, natural: str, *take: str, row_id: str | None = None) -> DataFrame:
    """Left join the columns ``take`` of a dimension on the exact natural id.

    Null ids can never match.  Where many rows have none (sales lines without a customer
    or store), ``row_id`` names the fact's own id, by which
    :func:`~shelfwise.operators.merge.spread_null_key` keeps them from piling into one
    shuffle partition; leave it out where the id is a required field.
    """
    right = dim.select(F.col(natural).alias("__id"), *take)
    probe = spread_null_key(natural, row_id) if row_id else F.col(natural)
    keyed = fact.withColumn("__probe", probe)
    return keyed.join(right, keyed["__probe"] == right["__id"], "left").drop("__id", "__probe")


def _date_parts(d, prefix: str):
    return [date_key(d).alias("date_key"), F.year(d).alias(f"{prefix}_year"),
            F.month(d).alias(f"{prefix}_month")]


def costed_sales(sales: DataFrame, products: DataFrame, *take: str) -> DataFrame:
    """Sales lines with ``gross_profit`` and the columns ``take`` of their product.

    ``products`` has one row per product_id.  Lines of unknown products stay, with nulls.
    """
    costs = products.select("product_id", *take, F.col("price").alias("__price"), F.col("cost").alias("__cost"))
    profit = round_money(F.col("quantity").cast("decimal(10,0)") * (exact("__price") - exact("__cost")))
    return _lookup(sales, costs, "product_id", *take, "__price", "__cost") \
        .withColumn("gross_profit", profit).drop("__price", "__cost")


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    joined = _lookup(sales, customers, "customer_id", "customer_key", row_id="transaction_id")
    joined = costed_sales(joined, products, "product_key")
    joined = _lookup(joined, stores, "store_id", "store_key", row_id="transaction_id")
    return joined.select("*", *_date_parts(utc_date("transaction_date"), "transaction")).select(*FACT_SALES_COLUMNS)


def net_revenue():
    """Total less discount and shipping (null parts count 0), exact to the cent."""
    net = exact("total_amount") - F.coalesce(exact("discount_amount"), F.lit(0)) \
        - F.coalesce(exact("shipping_cost"), F.lit(0))
    return round_money(net)


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _lookup(orders, customers, "customer_id", "customer_key")
    d = utc_date("order_date")
    out = joined.select(
        "order_id", "customer_key", "order_status", "channel", "total_amount", "discount_amount",
        "shipping_cost", net_revenue().alias("net_revenue"), "payment_method", "currency",
        *_date_parts(d, "order"),
    )
    return out.select(*FACT_ORDERS_COLUMNS)


def stock_available(on_hand="stock_on_hand", reserved="stock_reserved"):
    return (F.coalesce(F.col(on_hand), F.lit(0)) - F.coalesce(F.col(reserved), F.lit(0))).cast("int")


def needs_reorder(on_hand="stock_on_hand", level="reorder_level"):
    return F.coalesce(F.col(on_hand) <= F.col(level), F.lit(False))


def fact_inventory(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    joined = _lookup(inventory, products, "product_id", "product_key")
    joined = _lookup(joined, stores, "store_id", "store_key")
    d = F.col("snapshot_date")
    out = joined.select(
        "product_key", "store_key", "stock_on_hand", "stock_reserved",
        stock_available().alias("stock_available"), "reorder_level", needs_reorder().alias("needs_reorder"),
        "warehouse_id", *_date_parts(d, "snapshot"),
    )
    return out.select(*FACT_INVENTORY_COLUMNS)


def fact_clickstream(clicks: DataFrame, products: DataFrame) -> DataFrame:
    joined = _lookup(clicks, products, "product_id", "product_key", row_id="event_id")
    d = utc_date("occurred_at")
    out = joined.select("event_id", "session_id", "product_key", "event_type", "page_url", "device_type",
                        "geo_location", *_date_parts(d, "event"))
    return out.select(*FACT_CLICKSTREAM_COLUMNS)


def fact_footfall(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    joined = _lookup(footfall, stores, "store_id", "store_key")
    d = utc_date("occurred_at")
    out = joined.select("event_id", "store_key", "event_type", "customer_type", "sensor_id",
                        *_date_parts(d, "event"))
    return out.select(*FACT_FOOTFALL_COLUMNS)
