"""Day-by-day loads with commit markers, for backfills and restartable daily runs.

Each landing day is one committed step: the day's rows are loaded, then a marker
records the day.  A run restarts after the last committed day; re-running a day that
was loaded but not yet marked adds nothing, because bronze loads are insert-only and
key assignment skips ids already keyed.  The loop over days is a sequence of
distributed jobs; the days themselves (one row per calendar day) are the only values
brought to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS, ORDERS, PRODUCTS, SALES
from shelfwise.functions.parsing import on_days, utc_date
from shelfwise.operators.history import scd2_versions
from shelfwise.operators.merge import join_null_safe, latest_per_key
from shelfwise.plans.build import load_bronze
from shelfwise.plans.history import CUSTOMER_TRACKED, PRODUCT_TRACKED, cumulative_totals, extend_keys
from shelfwise.plans.lake import Lake
from shelfwise.plans.layers import silver
from shelfwise.sources.workspace import (has_rows, new_run_folder, new_version_path, path_exists, read_current, read_marker, read_stored,
                                         write_marker)


def landing_days(raw: DataFrame, arrival: str = "landed_at") -> list[date]:
    """Distinct UTC landing days, in order (bounded by the calendar)."""
    return [r[0] for r in raw.select(utc_date(arrival).alias("d")).distinct().orderBy("d").collect()]


def _pending(spark: SparkSession, days: list[date], marker: str, until: date | None) -> list[date]:
    done = read_marker(spark, marker)
    return [d for d in days if (done is None or str(d) > done) and (until is None or d <= until)]


def replay_sales_loads(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Load the sales feed into bronze one landing day at a time; return channel totals per day.

    ``until`` stops after that day (a later call resumes from the marker).
    """
    raw = Lake(spark, raw_root).raw("sales_transactions")
    bronze_path, marker = f"{warehouse}/bronze/sales_transactions", f"{warehouse}/_sales_committed_day"
    days = landing_days(raw)
    for d in _pending(spark, days, marker, until):
        load_bronze(spark, raw.where(on_days("landed_at", d - timedelta(days=1), d)), "sales_transactions", bronze_path, lookup=None)
        write_marker(spark, marker, str(d))
    done = read_marker(spark, marker)
    loaded_days = raw.select(utc_date("landed_at").alias("landing_day")).distinct() \
        .where(F.col("landing_day") <= F.lit(done).cast("date"))
    return cumulative_totals(silver(spark.read.parquet(bronze_path), SALES), loaded_days)


def assign_keys_by_day(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Key customers load by load: new ids of each landing day get keys above the current maximum.

    The key map is written as a new version after each load and a marker records the
    day, so a stopped run resumes after the last completed load.
    """
    feed = FEEDS["customer_master"]
    raw = Lake(spark, raw_root).raw("customer_master")
    for c in feed.required:
        raw = raw.where(F.col(c).isNotNull())
    path, marker = f"{warehouse}/customer_keys", f"{warehouse}/_keys_committed_day"
    for d in _pending(spark, landing_days(raw), marker, until):
        ids = raw.where(on_days("landed_at", d - timedelta(days=1), d)).select("customer_id")
        if path_exists(spark, path):
            current = read_current(spark, path)
        else:
            current = spark.createDataFrame([], "customer_id string, customer_key bigint, first_load_day date")
        extended = extend_keys(current.select("customer_id", "customer_key"), ids, "customer_id", "customer_key")
        out = extended.join(current.select("customer_id", "first_load_day"), "customer_id", "left") \
            .withColumn("first_load_day", F.coalesce("first_load_day", F.lit(d)))
        out.write.mode("errorifexists").parquet(new_version_path(path))
        write_marker(spark, marker, str(d))
    return read_current(spark, path)


def _landed_since(rows: DataFrame, arrival: str, marker: str, until: date | None) -> tuple[DataFrame, date | None]:
    """Rows that landed after the last committed day, and the last day among them (None: there are none)."""
    done = read_marker(rows.sparkSession, marker)
    new = rows.where(on_days(arrival, date.fromisoformat(done) if done else None, until))
    last = new.agg(F.max(utc_date(arrival))).first()[0]
    return (new if last is None else new.where(on_days(arrival, until=last))), last


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """Upsert a batch into a current-state table: per key, the row greatest in ``order`` wins.

    Because the winner depends only on ``order``, applying batches in any sequence, a
    late batch, or the same batch twice gives the same table.  The table is rewritten
    as a new version; the previous one stays readable.  Rows without a key are left out.
    """
    merged = batch
    if path_exists(spark, path):
        merged = read_current(spark, path, batch.schema).unionByName(batch)
    current = latest_per_key(merged, keys, order, drop_null_keys=True)
    current.write.mode("errorifexists").parquet(new_version_path(path))


def _upsert_landed(rows: DataFrame, arrival: str, path: str, keys: list[str], order: list[str], until: date | None) -> DataFrame:
    """Upsert what landed since the last committed day, commit the day, and return the table."""
    spark, marker = rows.sparkSession, f"{path}_committed_day"
    new, last = _landed_since(rows, arrival, marker, until)
    if last or not path_exists(spark, path):
        upsert_latest(spark, new, path, keys, order)
    if last:
        write_marker(spark, marker, str(last))
    return read_current(spark, path, rows.schema)


def upsert_orders(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Upsert the API runs fetched since the last committed day into the current orders table."""
    records = Lake(spark, raw_root).raw("orders").select(*ORDERS.payload, "run_id", "fetched_at")
    return _upsert_landed(records, "fetched_at", f"{warehouse}/orders_current", ["order_id"], ["fetched_at"], until)


def upsert_products(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Upsert the catalog extracts landed since the last committed day into the current catalog.

    The newest extract of a product wins, however late an older one lands.
    """
    rows = Lake(spark, raw_root).raw("product_catalog").select(*PRODUCTS.payload, "extract_date", "landed_at")
    return _upsert_landed(rows, "landed_at", f"{warehouse}/catalog_current", ["product_id"], ["extract_date", "landed_at"], until)


HISTORY_BUCKETS = 64


def merge_extracts(cleaned: DataFrame, key: str, tracked: Sequence[str], path: str, until: date | None = None) -> DataFrame:
    """Merge the extracts landed since the last committed day into a type-2 history, and return its current rows.

    Cleaned extract rows are kept, insert-only, in a table bucketed by a hash of the key.
    A merge recomputes the versions of the buckets that the new rows touch (a late extract
    takes its place by extract_date, and a new version closes the one before it) and appends
    them as a new version of those buckets (``bucket=<b>/v=<n>``); readers take each bucket's
    newest version, so nothing already written is removed.
    """
    spark = cleaned.sparkSession
    extracts, history, marker = f"{path}/extracts", f"{path}/history", f"{path}/_committed_day"
    bucket = F.pmod(F.xxhash64(key), F.lit(HISTORY_BUCKETS)).cast("int").alias("bucket")
    rows = cleaned.select(key, "extract_date", "landed_at", *tracked)
    new, last = _landed_since(rows, "landed_at", marker, until)
    new = new.distinct().select("*", bucket)
    if has_rows(spark, extracts):
        new = join_null_safe(new, read_stored(spark, extracts, new.schema), rows.columns, "left_anti")
    if last or not path_exists(spark, history):
        new.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(extracts)
        stored = read_stored(spark, extracts, new.schema)
        since = _landed_since(stored, "landed_at", marker, until)[0]
        touched = stored.join(F.broadcast(since.select("bucket").distinct()), "bucket", "left_semi")
        versions = scd2_versions(touched, key, tracked).select("*", bucket, F.lit(time.time_ns()).alias("v"))
        versions.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket", "v").parquet(history)
    if last:
        write_marker(spark, marker, str(last))
    schema = scd2_versions(rows, key, tracked).schema.add("bucket", "integer").add("v", "long")
    return current_buckets(read_stored(spark, history, schema))


def merge_customer_extracts(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Merge newly landed customer extracts into the customer history."""
    return merge_extracts(Lake(spark, raw_root).cleaned_all("customer_master"), "customer_id", CUSTOMER_TRACKED, f"{warehouse}/customer_history", until)


def merge_product_extracts(spark: SparkSession, raw_root: str, warehouse: str, until: date | None = None) -> DataFrame:
    """Merge newly landed catalog extracts into the history of prices, costs and active products."""
    return merge_extracts(Lake(spark, raw_root).cleaned_all("product_catalog"), "product_id", PRODUCT_TRACKED, f"{warehouse}/product_history", until)


def current_buckets(history: DataFrame) -> DataFrame:
    """Rows of each bucket's newest version (one row per bucket and version is tiny)."""
    newest = history.groupBy("bucket").agg(F.max("v").alias("v"))
    return history.join(F.broadcast(newest), ["bucket", "v"], "left_semi").drop("bucket", "v")


# Each job on tables of its own --------------------------------------------------
def orders_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current orders table after upserting every API run."""
    return upsert_orders(spark, root, new_run_folder(spark, "orders"))


def product_catalog_current(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog after upserting every extract."""
    return upsert_products(spark, root, new_run_folder(spark, "catalog"))


def customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The customer history after merging every extract."""
    return merge_customer_extracts(spark, root, new_run_folder(spark, "customer-history"))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The product history after merging every extract."""
    return merge_product_extracts(spark, root, new_run_folder(spark, "product-history"))
