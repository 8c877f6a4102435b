"""Reference SQL (DuckDB) over the raw tables for stock movements, transfers, journeys, subtotals and business rules."""

from shelfwise.plans.medallion_sql import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL, SILVER_SQL
from shelfwise.plans.reports_sql import ALL_INVENTORY_SQL, INVENTORY_LATEST_POSITION_SQL

STOCK_MOVEMENTS_SQL = f"""
WITH counts AS (
  SELECT product_id, store_id, snapshot_date, stock_on_hand FROM {ALL_INVENTORY_SQL} WHERE snapshot_date IS NOT NULL AND stock_on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, store_id, snapshot_date ORDER BY landed_at DESC, stock_on_hand DESC) = 1),
pairs AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(stock_on_hand) OVER w AS previous_stock
  FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY snapshot_date)),
sold AS (SELECT DISTINCT * FROM ({SILVER_SQL["sales_transactions"]})),
summed AS (
  SELECT p.*, coalesce(sum(s.quantity), 0)::BIGINT AS units_sold
  FROM pairs p LEFT JOIN sold s ON s.product_id = p.product_id AND s.store_id = p.store_id
       AND s.transaction_date::DATE > p.previous_date AND s.transaction_date::DATE <= p.snapshot_date
  WHERE previous_date IS NOT NULL GROUP BY ALL)
SELECT product_id, store_id, snapshot_date, stock_on_hand, previous_date, previous_stock, units_sold, stock_on_hand - previous_stock + units_sold AS unexplained FROM summed
"""

STOCK_TRANSFERS_SQL = f"""
WITH gaps AS (
  SELECT product_id, store_id, needs_reorder, CASE WHEN needs_reorder THEN 1 ELSE -1 END * (greatest(reorder_level, 0) - stock_available) AS gap
  FROM ({INVENTORY_LATEST_POSITION_SQL}) WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL),
line AS (
  SELECT *, sum(gap) OVER (PARTITION BY product_id, needs_reorder ORDER BY gap DESC, store_id ROWS UNBOUNDED PRECEDING) AS until FROM gaps WHERE gap > 0),
moved AS (
  SELECT g.product_id, g.store_id AS from_store, t.store_id AS to_store, (least(g.until, t.until) - greatest(g.until - g.gap, t.until - t.gap))::BIGINT AS units
  FROM line g JOIN line t ON g.product_id = t.product_id AND NOT g.needs_reorder AND t.needs_reorder)
SELECT * FROM moved WHERE units > 0
"""

PURCHASE_JOURNEYS_SQL = f"""
WITH orders AS (
  SELECT customer_id, order_id, min(transaction_date) AS purchased_at, min(channel) AS channel FROM ({SILVER_SQL["sales_transactions"]})
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0 GROUP BY ALL),
entries AS (
  SELECT * FROM ({SILVER_SQL["footfall"]}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at) = 1),
told AS (
  SELECT *, row_number() OVER w AS purchase_no, lag(channel) OVER w AS previous_channel, lag(purchased_at) OVER w AS before
  FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY purchased_at, order_id))
SELECT t.customer_id, t.order_id, purchase_no::INTEGER AS purchase_no, purchased_at, channel, previous_channel,
       date_diff('microsecond', before, purchased_at) / 86400000000 AS days_since_previous, count(e.event_id) AS store_visits
FROM told t LEFT JOIN entries e ON e.customer_id = t.customer_id AND e.event_type = 'STORE_ENTRY' AND e.occurred_at <= purchased_at AND (before IS NULL OR e.occurred_at > before)
GROUP BY ALL
"""

SALES_CUBE_SQL = f"""
WITH lines AS (
  SELECT make_date(transaction_year, transaction_month, 1) AS month, f.channel, p.category, c.country, order_id, customer_key, quantity, total_price, gross_profit
  FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_key) LEFT JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_key))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS split_by,
       month, channel, category, country, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers, sum(quantity)::BIGINT AS units,
       sum(total_price::DECIMAL(18, 2))::DOUBLE AS revenue, sum(gross_profit::DECIMAL(18, 2))::DOUBLE AS gross_profit
FROM lines GROUP BY CUBE (month, channel, category, country)
"""


def _rule(rule: str, feed: str, holds: str) -> str:
    return f"SELECT '{rule}' AS rule, count({holds}) AS checked, count(*) FILTER (NOT ({holds})) AS failed FROM ({SILVER_SQL[feed]})"


BUSINESS_RULES_SQL = " UNION ALL ".join((
    _rule("sales_channel", "sales_transactions", "channel IN ('web', 'mobile_app', 'in_store', 'marketplace')"),
    _rule("order_channel", "orders", "channel IN ('web', 'mobile_app', 'in_store', 'marketplace')"),
    _rule("order_status", "orders", "order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')"),
    _rule("payment_method", "orders", "payment_method IN ('credit_card', 'debit_card', 'wallet', 'cash_on_delivery')"),
    _rule("campaign_channel", "campaigns", "channel IN ('email', 'sms', 'social', 'paid_ads')"),
    _rule("campaign_status", "campaigns", "status IN ('DRAFT', 'ACTIVE', 'PAUSED', 'COMPLETED')"),
    _rule("loyalty_tier", "customer_master", "loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')"),
    _rule("product_category", "product_catalog", "category IN ('electronics', 'clothing', 'food', 'home', 'sports')"),
    _rule("device_type", "clickstream", "device_type IN ('mobile', 'desktop', 'tablet')"),
    _rule("sales_total", "sales_transactions", "round(total_price::DECIMAL(28, 10), 2) = round(quantity * unit_price::DECIMAL(20, 6), 2)"),
    _rule("stock_reserved", "inventory_snapshot", "stock_reserved <= stock_on_hand"),
    _rule("product_cost", "product_catalog", "cost <= price"),
    _rule("campaign_dates", "campaigns", "start_date <= end_date"),
))
