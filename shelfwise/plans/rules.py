"""Business rules beyond types and nulls: known codes, and values that agree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.build import publish
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import new_run_folder

SALES_CHANNELS = ("web", "mobile_app", "in_store", "marketplace")
#: Per rule: its feed, its column and the codes that the column may hold.
CODES = {
    "sales_channel": ("sales_transactions", "channel", SALES_CHANNELS),
    "order_channel": ("orders", "channel", SALES_CHANNELS),
    "order_status": ("orders", "order_status", ("PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")),
    "payment_method": ("orders", "payment_method", ("credit_card", "debit_card", "wallet", "cash_on_delivery")),
    "campaign_channel": ("campaigns", "channel", ("email", "sms", "social", "paid_ads")),
    "campaign_status": ("campaigns", "status", ("DRAFT", "ACTIVE", "PAUSED", "COMPLETED")),
    "loyalty_tier": ("customer_master", "loyalty_tier", ("bronze", "silver", "gold", "platinum")),
    "product_category": ("product_catalog", "category", ("electronics", "clothing", "food", "home", "sports")),
    "device_type": ("clickstream", "device_type", ("mobile", "desktop", "tablet")),
}
#: Per rule: its feed and a condition, in SQL, that is null where one of its columns is.
VALUES = {
    "sales_total": ("sales_transactions", "round(cast(total_price as decimal(28, 10)), 2) = round(quantity * cast(unit_price as decimal(20, 6)), 2)"),
    "stock_reserved": ("inventory_snapshot", "stock_reserved <= stock_on_hand"),
    "product_cost": ("product_catalog", "cost <= price"),
    "campaign_dates": ("campaigns", "start_date <= end_date"),
}


def broken_rules(lake: Lake) -> DataFrame:
    """rule, checked and failed: per rule, the cleaned rows with all its values, and those that break it.

    Each feed is read once for all its rules.
    """
    holds = {rule: (feed, F.col(column).isin(*codes)) for rule, (feed, column, codes) in CODES.items()}
    holds |= {rule: (feed, F.expr(condition)) for rule, (feed, condition) in VALUES.items()}
    parts = []
    for feed in sorted({feed for feed, _ in holds.values()}):
        own = {rule: holds_there for rule, (at, holds_there) in holds.items() if at == feed}
        counts = [F.struct(F.lit(rule).alias("rule"), F.count(ok).alias("checked"), F.count_if(~ok).alias("failed")) for rule, ok in own.items()]
        parts.append(lake.silver(feed).agg(F.array(*counts).alias("rules")).select(F.inline("rules")))
    return reduce(DataFrame.unionByName, parts)


def business_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """``broken_rules`` of all feeds, published as a table; failures stop nothing."""
    return publish(broken_rules(Lake(spark, root)), new_run_folder(spark, "rules"), "quality", "business_rule_report")
