"""Layer jobs against the DuckDB reference SQL, on the sf0.01 tables and on the odd copy."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.plans import medallion, medallion_sql

CASES = {f"bronze_{n}": (getattr(medallion, f"bronze_{n}"), sql) for n, sql in medallion_sql.BRONZE_SQL.items()}
CASES.update({f"silver_{n}": (getattr(medallion, f"silver_{n}"), sql) for n, sql in medallion_sql.SILVER_SQL.items()})
CASES.update({
    "dim_customer": (medallion.dim_customer, medallion_sql.DIM_CUSTOMER_SQL),
    "dim_product": (medallion.dim_product, medallion_sql.DIM_PRODUCT_SQL),
    "dim_store": (medallion.dim_store, medallion_sql.DIM_STORE_SQL),
    "dim_campaign": (medallion.dim_campaign, medallion_sql.DIM_CAMPAIGN_SQL),
    "fact_sales": (medallion.fact_sales, medallion_sql.FACT_SALES_SQL),
    "fact_orders": (medallion.fact_orders, medallion_sql.FACT_ORDERS_SQL),
    "fact_inventory": (medallion.fact_inventory, medallion_sql.FACT_INVENTORY_SQL),
    "fact_clickstream": (medallion.fact_clickstream, medallion_sql.FACT_CLICKSTREAM_SQL),
    "fact_footfall": (medallion.fact_footfall, medallion_sql.FACT_FOOTFALL_SQL),
    "sales_by_channel": (medallion.sales_by_channel, medallion_sql.SALES_BY_CHANNEL_SQL),
    "inventory_summary": (medallion.inventory_summary, medallion_sql.INVENTORY_SUMMARY_SQL),
})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_layer_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got, want = rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql)
    assert got == want, diff(got, want)
