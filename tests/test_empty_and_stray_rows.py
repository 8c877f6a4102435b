"""Loads without rows, and campaigns or orders with stray dates."""

from __future__ import annotations

import datetime as dt
from shelfwise.plans.build import load_bronze, refresh_sales
from shelfwise.plans.reports import attribute_campaigns
from shelfwise.sources.workspace import new_run_folder


def test_campaign_without_start_covers_nothing_and_stray_order_dates_are_cheap(spark):
    orders = spark.createDataFrame([("a", dt.datetime(2025, 3, 1)), ("b", dt.datetime(9999, 1, 1)), ("c", None)], "order_id string, order_date timestamp")
    campaigns = spark.createDataFrame([("C1", None, None), ("C2", dt.date(2025, 2, 1), None), ("C3", dt.date(2025, 1, 1), dt.date(2025, 3, 1))],
                                      "campaign_id string, start_date date, end_date date")
    assert {r.order_id: r.campaign_id for r in attribute_campaigns(orders, campaigns).collect()} == {"a": "C2", "b": "C2", "c": None}


def test_sales_refresh_goes_on_after_a_first_load_without_rows(spark, sf001):
    warehouse = new_run_folder(spark, "test-refresh")
    assert refresh_sales(spark, sf001, warehouse, "2020-01-01", initial=True).count() == 0
    assert refresh_sales(spark, sf001, warehouse, "2020-01-01", initial=False).count() > 0
