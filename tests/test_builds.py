"""Table-writing jobs: reruns, incremental refresh against a full build, landing round trip."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest
from shelfwise.plans import build, daily, history, medallion
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import new_run_folder, read_current


def _resolved(spark, fact, dims):
    out = fact
    for name, nat, key in (("dim_customer", "customer_id", "customer_key"), ("dim_product", "product_id", "product_key"),
                           ("dim_store", "store_id", "store_key")):
        out = out.join(dims[name].select(key, nat), key, "left").drop(key)
    return Counter(tuple(r) for r in out.select(sorted(out.columns)).collect())


def test_incremental_refresh_equals_full_build(spark, sf001):
    warehouse = new_run_folder(spark, "test-incremental")
    build.refresh_sales(spark, sf001, warehouse, "2025-04-30", initial=True)
    old_keys = {r.customer_id: r.customer_key for r in read_current(spark, f"{warehouse}/gold/dim_customer").collect()}
    refreshed = build.refresh_sales(spark, sf001, warehouse, "2025-04-30", initial=False)
    dims_inc = {n: read_current(spark, f"{warehouse}/gold/{n}") for n in ("dim_customer", "dim_product", "dim_store")}
    lake = Lake(spark, sf001)
    dims_full = {"dim_customer": lake.dim_customer, "dim_product": lake.dim_product, "dim_store": lake.dim_store}
    assert _resolved(spark, refreshed, dims_inc) == _resolved(spark, lake.fact_sales, dims_full)
    # Existing members keep their keys.
    new_keys = {r.customer_id: r.customer_key for r in dims_inc["dim_customer"].collect()}
    assert old_keys and old_keys.items() <= new_keys.items() and len(set(new_keys.values())) == len(new_keys)


def test_bronze_rerun_adds_nothing(spark, sf001):
    warehouse = new_run_folder(spark, "test-rerun")
    lake = Lake(spark, sf001)
    path = f"{warehouse}/bronze/orders"
    _, first = build.load_bronze(spark, lake.raw("orders"), "orders", path)
    raw, second = build.load_bronze(spark, lake.raw("orders"), "orders", path, count_raw=True)
    assert first == medallion.bronze_orders(spark, sf001).count() and second == 0 and raw > 0


def test_full_build_shuffles_rows_only_to_group_them_into_folders(spark, data_dir, monkeypatch):
    shuffles, write = {"bronze": [], "silver": [], "fact": []}, build._write_counted

    def noted(df, writer_fn):
        stamped = "_updated_at" in df.columns
        layer = ("silver" if stamped else "bronze") if "_ingestion_date" in df.columns else "fact" if stamped and "date_key" in df.columns else None
        if layer:
            shuffles[layer].append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write(df, writer_fn)

    monkeypatch.setattr(build, "_write_counted", noted)
    # As with large tables, the optimizer's own estimates call for no broadcast.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build.run_medallion(spark, os.path.join(data_dir, "sf0.001"), new_run_folder(spark, "test-shuffles"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shuffles == {"bronze": [1] * 9, "silver": [0] * 9, "fact": [1] * 5}


def test_layer_job_logs_its_rows(spark, sf001, tmp_path):
    lake = Lake(spark, sf001)
    table = build.publish_bronze(lake, "campaigns", str(tmp_path))
    assert build.publish_bronze(lake, "campaigns", str(tmp_path)).count() == table.count()
    log = spark.read.parquet(f"{tmp_path}/row_counts").where("layer = 'bronze' and table_name = 'campaigns'").collect()
    assert sorted((r.raw_rows, r.written_rows) for r in log) == [(lake.raw("campaigns").count(), n) for n in (0, table.count())]


def test_day_by_day_replay_with_restart_equals_closed_form(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = new_run_folder(spark, "test-replay")
    days = daily.landing_days(spark.read.parquet(f"{root}/sales_transactions.parquet"))
    # Stop part-way, then resume from the committed day.
    daily.replay_sales_loads(spark, root, warehouse, until=days[len(days) // 3])
    got = daily.replay_sales_loads(spark, root, warehouse)
    want = history.backfill_by_landing_day(spark, root)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_keys_by_day_with_restart_equal_closed_form(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = new_run_folder(spark, "test-keys")
    raw = spark.read.parquet(f"{root}/customer_master.parquet")
    days = daily.landing_days(raw)
    daily.assign_keys_by_day(spark, root, warehouse, until=days[len(days) // 2])
    got = daily.assign_keys_by_day(spark, root, warehouse)
    want = history.surrogate_key_stable_extension(spark, root)
    assert Counter(map(tuple, got.select("customer_id", "customer_key", "first_load_day").collect())) == \
        Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("name", ["upsert_orders", "upsert_products", "merge_customer_extracts", "merge_product_extracts"])
def test_tables_kept_load_by_load_equal_batch(spark, data_dir, name):
    feed, arrival, batch = {
        "upsert_orders": ("order_pages", "fetched_at", history.orders_latest_upsert),
        "upsert_products": ("product_catalog", "landed_at", history.product_catalog_current),
        "merge_customer_extracts": ("customer_master", "landed_at", history.customer_scd2),
        "merge_product_extracts": ("product_catalog", "landed_at", history.product_price_history)}[name]
    root = os.path.join(data_dir, "odd")
    warehouse, job = new_run_folder(spark, "test-loads"), getattr(daily, name)
    days = daily.landing_days(spark.read.parquet(f"{root}/{feed}.parquet"), arrival)
    assert job(spark, root, warehouse, until=days[0] - timedelta(days=1)).count() == 0
    first = job(spark, root, warehouse, until=days[len(days) // 2]).count()
    job(spark, root, warehouse, until=days[-2])
    want = batch(spark, root)
    for _ in range(2):  # the second run finds nothing new
        got = job(spark, root, warehouse).select(*want.columns)
        assert 0 < first <= got.count() and Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
