"""Writing the layers as tables: the full daily build, reconciliation and incremental refresh.

Tables live under a warehouse folder as ``<layer>/<name>``.  Bronze tables are
appended insert-only (only keys not yet present); silver tables, dimensions and facts
are rebuilt: each rebuild is a new version folder and the newest complete one is
current, so a failed step leaves every earlier table readable and the build can
simply be rerun.
Row counts are collected with ``observe`` while writing, without a second scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS, ORDERS, SALES
from shelfwise.functions.parsing import on_days, utc_date
from shelfwise.operators.merge import first_landed_rows, new_keys_only, with_scalars
from shelfwise.plans import gold
from shelfwise.plans.lake import Lake
from shelfwise.plans.quality import all_field_reports, all_rejections
from shelfwise.plans.layers import add_audit_columns, silver, with_ingestion_date
from shelfwise.sources.workspace import (as_lookup, broadcast_if_small, checkpointed, current_version, has_rows,
                                         new_run_folder, new_version_path, read_current, read_stored)


def _write_counted(df: DataFrame, writer_fn) -> int:
    obs = Observation()
    writer_fn(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def load_bronze(spark: SparkSession, batch: DataFrame, feed: str, path: str,
                count_raw: bool = False, lookup: Callable[[DataFrame], DataFrame] | None = as_lookup) -> tuple[int | None, int]:
    """Append a batch of landed rows to a bronze table, insert-only on the feed key.

    Creates the table when missing.  Returns (raw rows or None, written rows).  The raw
    count costs a pass of its own, so it is taken only when ``count_raw`` is set.
    Appending is idempotent for one writer: a rerun finds every key present and
    writes nothing.  ``lookup`` is passed to
    :func:`~shelfwise.operators.merge.first_landed_rows`: storing its tables saves a large
    batch a shuffle, and costs a small one more time than it saves.
    """
    f = FEEDS[feed]
    kept = first_landed_rows(batch.select(*f.raw_columns), f.key, f.file, f.arrival, lookup)
    if has_rows(spark, path):
        kept = new_keys_only(kept, spark.read.parquet(path), f.key)
    rows = with_ingestion_date(kept, f).select(*f.bronze_columns)
    raw_count = batch.count() if count_raw else None
    # Group rows by ingestion day so each day's folder gets few files.
    written = _write_counted(rows.hint("rebalance", "_ingestion_date"),
                             lambda d: d.write.mode("append").option("compression", "zstd")
                             .partitionBy("_ingestion_date").parquet(path))
    return raw_count, written


def _rebuild(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> int:
    """Write a full rebuild as a new version of the table; the previous version stays readable."""
    version = new_version_path(path)
    return _write_counted(df, lambda d: d.write.mode("errorifexists").option("compression", "zstd")
                          .partitionBy(*partition_by).parquet(version))


def _record_counts(spark: SparkSession, warehouse: str, layer: str, name: str, raw: int | None, written: int) -> None:
    """Add a line to the warehouse's load log; tables written side by side have folders of their own there."""
    line = spark.range(1).select(F.lit(raw).cast("bigint").alias("raw_rows"), F.lit(written).cast("bigint").alias("written_rows"))
    line.write.mode("append").parquet(f"{warehouse}/row_counts/layer={layer}/table_name={name}")


def publish_bronze(lake: Lake, feed: str, warehouse: str) -> DataFrame:
    """Load a feed's raw rows into its bronze table, log raw and written rows, and return the table."""
    path = f"{warehouse}/bronze/{feed}"
    if feed == ORDERS.name:
        # Taking orders out of their pages shuffles the pages, and a load passes over its rows several times.
        lake.store_raw(feed)
    raw, written = load_bronze(lake.spark, lake.raw(feed), feed, path, count_raw=True)
    _record_counts(lake.spark, warehouse, "bronze", feed, raw, written)
    return read_stored(lake.spark, path, lake.bronze(feed).schema)


def publish(df: DataFrame, warehouse: str, layer: str, name: str, partition_by: Sequence[str] = (),
            grouped: bool = False) -> DataFrame:
    """Write a silver or gold table in full, log its rows, and return the table.

    Rows are shuffled by ``partition_by``, so that each of its folders gets few files.
    ``grouped`` rows are read from the files of a table partitioned alike and stay as they are.
    """
    spark, path = df.sparkSession, f"{warehouse}/{layer}/{name}"
    shuffled = partition_by and not grouped
    written = _rebuild(spark, df.hint("rebalance", *partition_by) if shuffled else df, path, partition_by)
    _record_counts(spark, warehouse, layer, name, None, written)
    return read_current(spark, path, df.schema)


def _in_parallel(tasks: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent table writes side by side; each is its own Spark job."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_medallion(spark: SparkSession, raw_root: str, warehouse: str, now: datetime | None = None) -> DataFrame:
    """Build all nine feeds through bronze and silver, then the five dimensions, then the five facts.

    Layers run in dependency order; the tables inside a layer are independent and are
    written concurrently; the contract field report and the quarantine of rejected raw
    rows are published under ``quality/`` with the silver layer.  ``now`` is the run's clock: rebuilt silver and gold tables
    carry it as ``_updated_at`` (bronze dates rows by their arrival).  Returns one row
    per written table: layer, table_name, row_count.
    """
    now = now or datetime.now(timezone.utc)
    lake = Lake(spark, raw_root)
    bronze_tables: dict[str, DataFrame] = {}
    silver_tables: dict[str, DataFrame] = {}

    def bronze_task(feed):
        def run():
            bronze_tables[feed] = publish_bronze(lake, feed, warehouse)
            return bronze_tables[feed].count()
        return run

    def silver_task(feed):
        def run():
            rows = add_audit_columns(silver(bronze_tables[feed], feed), now)
            silver_tables[feed] = publish(rows, warehouse, "silver", feed, ("_ingestion_date",), grouped=True)
            return silver_tables[feed].count()
        return run

    def quality_task(name, build):
        # Published per run next to the layers; validation never stops the load.
        return lambda: _rebuild(spark, build(lake), f"{warehouse}/quality/{name}")

    bronze_counts = _in_parallel({feed: bronze_task(feed) for feed in FEEDS})
    silver_jobs = {feed: silver_task(feed) for feed in FEEDS}
    quality_tasks = {"contract_field_report": quality_task("contract_field_report", all_field_reports),
                     "rejected_rows": quality_task("rejected_rows", all_rejections)}
    silver_counts = _in_parallel({**silver_jobs, **quality_tasks})
    for name in quality_tasks:
        silver_counts.pop(name)

    dim_builders = {
        "dim_customer": lambda: gold.dim_customer(silver_tables["customer_master"]),
        "dim_product": lambda: gold.dim_product(silver_tables["product_catalog"]),
        "dim_store": lambda: gold.dim_store(silver_tables["inventory_snapshot"]),
        "dim_campaign": lambda: gold.dim_campaign(silver_tables["campaigns"]),
        "dim_date": lambda: gold.dim_date(spark),
    }
    def stamped(name, df):
        # The calendar spine carries no audit column.
        return df if name == "dim_date" else add_audit_columns(df, now)

    dim_counts = _in_parallel({name: (lambda n=name, b=build: _rebuild(spark, stamped(n, b()), f"{warehouse}/gold/{n}"))
                               for name, build in dim_builders.items()})

    def dim(name: str) -> DataFrame:
        return broadcast_if_small(read_current(spark, f"{warehouse}/gold/{name}"), dim_counts[name])

    fact_builders = {
        "fact_sales": lambda: gold.fact_sales(silver_tables["sales_transactions"], dim("dim_customer"),
                                              dim("dim_product"), dim("dim_store")),
        "fact_orders": lambda: gold.fact_orders(silver_tables["orders"], dim("dim_customer")),
        "fact_inventory": lambda: gold.fact_inventory(silver_tables["inventory_snapshot"], dim("dim_product"),
                                                      dim("dim_store")),
        "fact_clickstream": lambda: gold.fact_clickstream(silver_tables["clickstream"], dim("dim_product")),
        "fact_footfall": lambda: gold.fact_footfall(silver_tables["footfall"], dim("dim_store")),
    }

    def fact_task(name, build):
        parts = gold.FACT_PARTITIONS[name]
        # Rebalance by the partition columns: few files per year-month, and adaptive
        # execution splits a large month over several tasks.
        return lambda: _rebuild(spark, add_audit_columns(build(), now).hint("rebalance", *parts),
                                f"{warehouse}/gold/{name}", parts)

    fact_counts = _in_parallel({name: fact_task(name, build) for name, build in fact_builders.items()})
    counts = ([("bronze", n, c) for n, c in bronze_counts.items()] + [("silver", n, c) for n, c in silver_counts.items()]
              + [("gold", n, c) for n, c in dim_counts.items()] + [("gold", n, c) for n, c in fact_counts.items()])
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def medallion_full_run(spark: SparkSession, root: str) -> DataFrame:
    return run_medallion(spark, root, new_run_folder(spark, "medallion"))


def reconciliation(lake: Lake) -> DataFrame:
    """Raw, bronze and silver row counts per feed and what the merge and filter dropped."""
    parts = []
    for feed in FEEDS:
        raw = lake.raw(feed).agg(F.count(F.lit(1)).alias("raw_rows"))
        br = lake.bronze(feed).agg(F.count(F.lit(1)).alias("bronze_rows"))
        sv = lake.silver(feed).agg(F.count(F.lit(1)).alias("silver_rows"))
        parts.append(with_scalars(with_scalars(raw, br), sv).select(F.lit(feed).alias("feed"), "*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("feed", "raw_rows", "bronze_rows", "silver_rows",
                      (F.col("raw_rows") - F.col("bronze_rows")).alias("dropped_by_merge"),
                      (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_by_filter"))


def ingestion_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation(Lake(spark, root))


# Incremental refresh ----------------------------------------------------------------
_SALES_INPUTS = ("sales_transactions", "customer_master", "product_catalog", "inventory_snapshot")


def _landed_by(df: DataFrame, arrival: str, cutoff: str, after: bool) -> DataFrame:
    day = date.fromisoformat(cutoff)
    return df.where(on_days(arrival, after=day) if after else on_days(arrival, until=day))


def _keyed_dimension(members: DataFrame, natural: str, key: str, previous: DataFrame | None) -> DataFrame:
    """Current members with keys: previous keys kept, new ids numbered above the maximum."""
    from shelfwise.plans.history import extend_keys

    if previous is None:
        return gold.dense_keys(members, [natural], key)
    key_map = extend_keys(previous.select(natural, key), members.select(natural), natural, key)
    return members.drop(key).join(key_map, natural, "left")


def _stored_bronze(lake: Lake, warehouse: str, feed: str) -> DataFrame:
    """A bronze table, which may have no rows yet."""
    return read_stored(lake.spark, f"{warehouse}/bronze/{feed}", lake.bronze(feed).schema)


def _dims(lake: Lake, warehouse: str, previous: bool) -> dict[str, DataFrame]:
    spark = lake.spark

    def sv(feed):
        return silver(_stored_bronze(lake, warehouse, feed), feed)

    def prev(name):
        return read_current(spark, f"{warehouse}/gold/{name}") if previous else None

    cust = gold.current_members(sv("customer_master"), "customer_id").withColumn(
        "full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    prod = gold.current_members(sv("product_catalog"), "product_id").withColumn(
        "margin", gold.round_money(gold.exact("price") - gold.exact("cost")))
    store = sv("inventory_snapshot").select("store_id").where(F.col("store_id").isNotNull()).distinct().select(
        "store_id", F.concat(F.lit("Store "), F.replace("store_id", F.lit("STORE_"), F.lit(""))).alias("store_name"),
        F.lit("Physical").alias("store_type"))
    return {
        "dim_customer": _keyed_dimension(cust, "customer_id", "customer_key", prev("dim_customer"))
        .select(*gold.DIM_CUSTOMER_COLUMNS),
        "dim_product": _keyed_dimension(prod, "product_id", "product_key", prev("dim_product"))
        .select(*gold.DIM_PRODUCT_COLUMNS),
        "dim_store": _keyed_dimension(store, "store_id", "store_key", prev("dim_store"))
        .select(*gold.DIM_STORE_COLUMNS),
    }


def refresh_sales(spark: SparkSession, raw_root: str, warehouse: str, cutoff: str | None,
                  initial: bool) -> DataFrame:
    """Load sales inputs landed up to (initial) or after ``cutoff`` and refresh fact_sales.

    The initial load builds everything.  A refresh appends new bronze rows, extends
    the dimensions with stable keys, and rewrites only the year-month partitions of
    fact_sales that need it: those gaining silver rows, and those holding lines whose
    dimension lookup changed (an id that became a member, or a product whose price
    or cost changed).  Other partitions keep their files.
    """
    lake = Lake(spark, raw_root)
    before_load = None if initial else checkpointed(
        _stored_bronze(lake, warehouse, "sales_transactions").select("transaction_id").distinct())
    for feed in _SALES_INPUTS:
        batch = lake.raw(feed) if cutoff is None else _landed_by(lake.raw(feed), "landed_at", cutoff, not initial)
        load_bronze(spark, batch, feed, f"{warehouse}/bronze/{feed}")
    dims = {n: checkpointed(df) for n, df in _dims(lake, warehouse, previous=not initial).items()}
    changed = None if initial else _changed_ids(spark, warehouse, dims)
    for name, df in dims.items():
        _rebuild(spark, df, f"{warehouse}/gold/{name}")
    dim = {n: read_current(spark, f"{warehouse}/gold/{n}") for n in dims}
    sales = silver(_stored_bronze(lake, warehouse, "sales_transactions"), SALES)
    fact = gold.fact_sales(sales, dim["dim_customer"], dim["dim_product"], dim["dim_store"])
    parts = gold.FACT_PARTITIONS["fact_sales"]
    path = f"{warehouse}/gold/fact_sales"
    if initial:
        _rebuild(spark, fact.hint("rebalance", *parts), path, parts)
        return read_current(spark, path, fact.schema)
    new_lines = new_keys_only(sales, before_load, SALES.key)
    touched = _partitions_of(new_lines)
    for id_col, ids in changed.items():
        touched = touched.unionByName(_partitions_of(sales.join(ids, id_col, "left_semi")))
    # One row per year-month: bounded by the calendar, so it is broadcast.
    touched = touched.distinct()
    redo = fact.join(F.broadcast(touched), [fact[p].eqNullSafe(touched[p]) for p in parts], "left_semi")
    # Rewrites the touched year-month folders of the current version in place; the
    # other folders keep their files.
    current = current_version(spark, path)
    redo.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*parts).parquet(current)
    return read_stored(spark, current, fact.schema)


def _partitions_of(sales: DataFrame) -> DataFrame:
    d = utc_date("transaction_date")
    return sales.select(F.year(d).alias("transaction_year"), F.month(d).alias("transaction_month")).distinct()


def _changed_ids(spark: SparkSession, warehouse: str, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Natural ids whose lookup result differs between the stored and the refreshed dimensions."""
    old = {n: read_current(spark, f"{warehouse}/gold/{n}") for n in dims}
    new_customers = dims["dim_customer"].select("customer_id").join(old["dim_customer"], "customer_id", "left_anti")
    new_stores = dims["dim_store"].select("store_id").join(old["dim_store"], "store_id", "left_anti")
    cur = dims["dim_product"].select("product_id", "price", "cost")
    prev = old["dim_product"].select("product_id", F.col("price").alias("__p"), F.col("cost").alias("__c"),
                                     F.lit(True).alias("__seen"))
    products = cur.join(prev, "product_id", "left").where(
        F.col("__seen").isNull() | ~F.col("price").eqNullSafe(F.col("__p")) | ~F.col("cost").eqNullSafe(F.col("__c"))
    ).select("product_id")
    # Materialised now, while the stored versions are the current ones.
    return {"customer_id": checkpointed(new_customers), "store_id": checkpointed(new_stores),
            "product_id": checkpointed(products)}


def fact_sales_incremental_refresh(spark: SparkSession, root: str, cutoff: str = "2025-04-30") -> DataFrame:
    warehouse = new_run_folder(spark, "incremental")
    refresh_sales(spark, root, warehouse, cutoff, initial=True)
    return refresh_sales(spark, root, warehouse, cutoff, initial=False)
