"""Plan shape: silver and gold stay in built-in expressions, and scans are pruned and filtered."""

from __future__ import annotations

import pytest

from shelfwise.plans import medallion
from shelfwise.plans.lake import Lake


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [
    lambda lake: lake.silver("sales_transactions"), lambda lake: lake.silver("orders"), lambda lake: lake.dim_customer,
    lambda lake: lake.fact_sales, lambda lake: lake.fact_inventory, lambda lake: medallion.sales_by_channel(lake.spark, lake.root)])
def test_no_python_in_silver_or_gold(spark, sf001, rows):
    plan = _plan(rows(Lake(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_silver_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(Lake(spark, sf001).silver("customer_master"))
    # The per-key ordering branch reads only the key, file and arrival columns.
    assert "ReadSchema: struct<customer_id:string,landed_at:timestamp,source_file:string>" in plan
    # The required-field filter reaches the scan of the row branch.
    assert "IsNotNull(first_name)" in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    plan = _plan(Lake(spark, sf001).fact_sales)
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan


def test_totals_read_only_the_feeds_they_need(spark, sf001):
    plan = _plan(medallion.sales_by_channel(spark, sf001))
    assert "product_catalog.parquet" in plan and "customer_master.parquet" not in plan and "inventory_snapshot.parquet" not in plan
    stock = _plan(medallion.inventory_summary(spark, sf001))
    assert "product_catalog.parquet" not in stock
