"""Data-quality checks against the feed contracts: field report, quarantine, duplicates, orphans.

Each check reads the raw feeds once and is one aggregation per feed, so its cost is
a single scan whatever the number of fields checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS, Feed
from shelfwise.functions.parsing import fails_to_parse, is_blank
from shelfwise.plans.lake import Lake


def _checked_fields(f: Feed) -> list[str]:
    """Fields that are required by the contract or typed, in payload order."""
    return [c for c in f.payload if c in f.contract_required or c in f.types]


def field_report(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows, missing required values and failed casts per field of one feed."""
    fields = _checked_fields(feed)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in fields:
        missing = F.count_if(is_blank(c)) if c in feed.contract_required else F.lit(0).cast("bigint")
        failed = F.count_if(fails_to_parse(c, feed.types[c])) if c in feed.types else F.lit(0).cast("bigint")
        aggs += [missing.alias(f"__m_{c}"), failed.alias(f"__f_{c}")]
    totals = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("field"), F.col(f"__m_{c}").alias("missing"),
                     F.col(f"__f_{c}").alias("failed_cast")) for c in fields]
    return totals.select(F.lit(feed.name).alias("feed"), F.col("__rows").alias("rows"),
                         F.explode(F.array(*rows)).alias("__r")).select(
        "feed", "__r.field", "rows", F.col("__r.missing").cast("bigint").alias("missing"),
        F.col("__r.failed_cast").cast("bigint").alias("failed_cast"))


def all_field_reports(lake: Lake) -> DataFrame:
    return reduce(DataFrame.unionByName, [field_report(lake.raw(n), f) for n, f in FEEDS.items()])


def contract_field_report(spark: SparkSession, root: str) -> DataFrame:
    return all_field_reports(Lake(spark, root))


def _record_key(f: Feed) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in f.key])


def rejections(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows breaking the contract, each with its sorted list of reasons."""
    reasons = [F.when(is_blank(c), F.lit(f"missing:{c}")) for c in feed.payload if c in feed.contract_required]
    reasons += [F.when(fails_to_parse(c, feed.types[c]), F.lit(f"bad_type:{c}"))
                for c in feed.payload if c in feed.types]
    listed = raw.select(
        F.lit(feed.name).alias("feed"), _record_key(feed).alias("record_key"),
        F.col(feed.file).alias("source_file"), F.col(feed.arrival).alias("landed_at"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons)))).alias("reasons"),
    )
    return listed.where(F.size("reasons") > 0)


def all_rejections(lake: Lake) -> DataFrame:
    return reduce(DataFrame.unionByName, [rejections(lake.raw(n), f) for n, f in FEEDS.items()])


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return all_rejections(Lake(spark, root))


_NOT_PAYLOAD = ("landed_at", "source_file", "run_id", "fetched_at", "page")


def duplicate_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Key values held by two or more rows, with distinct payload versions and files."""
    key = F.col(feed.key[0]) if len(feed.key) == 1 else _record_key(feed)
    payload = [c for c in raw.columns if c not in _NOT_PAYLOAD]
    per_key = raw.groupBy(key.alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct(*payload)).alias("versions"),
        F.count_distinct(feed.file).alias("files"),
    )
    return per_key.where(F.col("occurrences") >= 2).select(F.lit(feed.name).alias("feed"), "key_value",
                                                           "occurrences", "versions", "files")


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reduce(DataFrame.unionByName, [duplicate_keys(lake.raw(n), f) for n, f in FEEDS.items()])


def orphans(name: str, refs: DataFrame, ref_col: str, masters: DataFrame, master_col: str) -> DataFrame:
    """Non-null references absent from the master ids, with how many rows hold each.

    References are counted first, so the anti-join sees one row per distinct id.
    """
    counted = refs.where(F.col(ref_col).isNotNull()).groupBy(F.col(ref_col).alias("missing_id")) \
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
    ids = masters.select(F.col(master_col).alias("missing_id")).where(F.col("missing_id").isNotNull()).distinct()
    return counted.join(ids, "missing_id", "left_anti").select(F.lit(name).alias("relation"), "missing_id",
                                                              "referencing_rows")


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    sales, orders = lake.silver("sales_transactions"), lake.silver("orders")
    customers, products = lake.silver("customer_master"), lake.silver("product_catalog")
    stores = lake.dim_store
    parts = [
        orphans("sales_customer", sales, "customer_id", customers, "customer_id"),
        orphans("sales_product", sales, "product_id", products, "product_id"),
        orphans("sales_store", sales, "store_id", stores, "store_id"),
        orphans("order_customer", orders, "customer_id", customers, "customer_id"),
        orphans("click_product", lake.silver("clickstream"), "product_id", products, "product_id"),
        orphans("footfall_store", lake.silver("footfall"), "store_id", stores, "store_id"),
        orphans("event_order", lake.silver("order_events"), "order_id", orders, "order_id"),
    ]
    return reduce(DataFrame.unionByName, parts)
