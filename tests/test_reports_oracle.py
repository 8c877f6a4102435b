"""Report, history, quality and operations jobs against DuckDB reference SQL on the odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.plans import build, exchange, history, operations, quality, reports, reports_sql

CASES = {
    "order_current_status": (reports.order_current_status, reports_sql.ORDER_CURRENT_STATUS_SQL),
    "order_campaign_attribution": (reports.order_campaign_attribution, reports_sql.ORDER_CAMPAIGN_ATTRIBUTION_SQL),
    "session_behaviour": (reports.session_behaviour, reports_sql.SESSION_BEHAVIOUR_SQL),
    "store_flow": (reports.store_flow, reports_sql.STORE_FLOW_SQL),
    "customer_360": (reports.customer_360, reports_sql.CUSTOMER_360_SQL),
    "daily_store_revenue": (reports.daily_store_revenue, reports_sql.DAILY_STORE_REVENUE_SQL),
    "monthly_category_margin": (reports.monthly_category_margin, reports_sql.MONTHLY_CATEGORY_MARGIN_SQL),
    "top_products_by_category": (reports.top_products_by_category, reports_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "clickstream_funnel": (reports.clickstream_funnel, reports_sql.CLICKSTREAM_FUNNEL_SQL),
    "product_interest_vs_sales": (reports.product_interest_vs_sales, reports_sql.PRODUCT_INTEREST_VS_SALES_SQL),
    "order_fulfilment_times": (reports.order_fulfilment_times, reports_sql.ORDER_FULFILMENT_TIMES_SQL),
    "footfall_sales_conversion": (reports.footfall_sales_conversion, reports_sql.FOOTFALL_SALES_CONVERSION_SQL),
    "store_peak_occupancy": (reports.store_peak_occupancy, reports_sql.STORE_PEAK_OCCUPANCY_SQL),
    "customer_rfm_segments": (reports.customer_rfm_segments, reports_sql.CUSTOMER_RFM_SEGMENTS_SQL),
    "registration_cohort_retention": (reports.registration_cohort_retention,
                                      reports_sql.REGISTRATION_COHORT_RETENTION_SQL),
    "campaign_performance": (reports.campaign_performance, reports_sql.CAMPAIGN_PERFORMANCE_SQL),
    "customer_scd2": (history.customer_scd2, reports_sql.CUSTOMER_SCD2_SQL),
    "product_price_history": (history.product_price_history, reports_sql.PRODUCT_PRICE_HISTORY_SQL),
    "fact_sales_as_of": (history.fact_sales_as_of, reports_sql.FACT_SALES_AS_OF_SQL),
    "loyalty_tier_revenue": (history.loyalty_tier_revenue, reports_sql.LOYALTY_TIER_REVENUE_SQL),
    "surrogate_key_stable_extension": (history.surrogate_key_stable_extension,
                                       reports_sql.SURROGATE_KEY_STABLE_EXTENSION_SQL),
    "inventory_latest_position": (history.inventory_latest_position, reports_sql.INVENTORY_LATEST_POSITION_SQL),
    "inventory_days_of_cover": (history.inventory_days_of_cover, reports_sql.INVENTORY_DAYS_OF_COVER_SQL),
    "orders_latest_upsert": (history.orders_latest_upsert, reports_sql.ORDERS_LATEST_UPSERT_SQL),
    "sales_dedup_latest": (history.sales_dedup_latest, reports_sql.SALES_DEDUP_LATEST_SQL),
    "product_catalog_current": (history.product_catalog_current, reports_sql.PRODUCT_CATALOG_CURRENT_SQL),
    "order_status_reconciliation": (history.order_status_reconciliation,
                                    reports_sql.ORDER_STATUS_RECONCILIATION_SQL),
    "backfill_by_landing_day": (history.backfill_by_landing_day, reports_sql.BACKFILL_BY_LANDING_DAY_SQL),
    "ingestion_sla_breaches": (operations.ingestion_sla_breaches, reports_sql.INGESTION_SLA_BREACHES_SQL),
    "duplicate_key_report": (quality.duplicate_key_report, reports_sql.DUPLICATE_KEY_REPORT_SQL),
    "contract_field_report": (quality.contract_field_report, reports_sql.CONTRACT_FIELD_REPORT_SQL),
    "orphan_reference_report": (quality.orphan_reference_report, reports_sql.ORPHAN_REFERENCE_REPORT_SQL),
    "ingestion_reconciliation": (build.ingestion_reconciliation, reports_sql.INGESTION_RECONCILIATION_SQL),
    "rejected_rows": (quality.rejected_rows, reports_sql.REJECTED_ROWS_SQL),
    "feed_freshness_lateness": (operations.feed_freshness_lateness, reports_sql.FEED_FRESHNESS_LATENESS_SQL),
    "daily_volume_anomalies": (operations.daily_volume_anomalies, reports_sql.DAILY_VOLUME_ANOMALIES_SQL),
    "land_feed_files": (exchange.land_feed_files, reports_sql.LAND_FEED_FILES_SQL),
    "medallion_full_run": (build.medallion_full_run, reports_sql.MEDALLION_FULL_RUN_SQL),
    "order_pages_flatten": (exchange.order_pages_flatten, reports_sql.ORDER_PAGES_FLATTEN_SQL),
    "inventory_reorder_alerts": (history.inventory_reorder_alerts, reports_sql.INVENTORY_REORDER_ALERTS_SQL),
    "feed_for_landing_day": (exchange.sales_for_landing_day, reports_sql.FEED_FOR_LANDING_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    job, sql = CASES[name]
    got, want = rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql)
    assert got == want, diff(got, want)
