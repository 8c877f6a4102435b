"""DuckDB reference SQL for the report, history, quality and operations jobs (used by the tests)."""

from __future__ import annotations

from shelfwise.contracts import FEEDS
from shelfwise.plans.medallion_sql import (
    BRONZE_SQL,
    DIM_CAMPAIGN_SQL,
    DIM_CUSTOMER_SQL,
    DIM_PRODUCT_SQL,
    DIM_STORE_SQL,
    FACT_SALES_SQL,
    SILVER_SQL,
    _parse,
    _raw,
)


def _first_copy(feed: str) -> str:
    cols = [c for c in FEEDS[feed].silver_columns if c not in ("event_id", "landed_at")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (f"(SELECT * FROM ({SILVER_SQL[feed]}) s QUALIFY row_number() OVER (PARTITION BY event_id "
            f"ORDER BY landed_at ASC NULLS FIRST, {order}) = 1)")


def _cents(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"


ORDER_CURRENT_STATUS_SQL = (
    "SELECT order_id, status, event_type, last_event_at, events,"
    " CASE WHEN status IS NULL OR implied IS NULL THEN NULL ELSE status <> implied END AS contradicts FROM ("
    " SELECT *, CASE event_type WHEN 'ORDER_PLACED' THEN 'PENDING' WHEN 'ORDER_CONFIRMED' THEN 'CONFIRMED'"
    " WHEN 'ORDER_SHIPPED' THEN 'SHIPPED' WHEN 'ORDER_DELIVERED' THEN 'DELIVERED'"
    " WHEN 'ORDER_CANCELLED' THEN 'CANCELLED' END AS implied FROM ("
    " SELECT order_id, status, event_type, occurred_at AS last_event_at,"
    " count(*) OVER (PARTITION BY order_id) AS events FROM "
    f"{_first_copy('order_events')} e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY"
    " occurred_at DESC NULLS LAST, event_id DESC) = 1) a) b"
)

ORDER_CAMPAIGN_ATTRIBUTION_SQL = (
    "SELECT o.order_id, o.order_date, c.campaign_id, c.start_date AS campaign_start FROM ("
    + SILVER_SQL["orders"] + ") o LEFT JOIN LATERAL (SELECT campaign_id, start_date FROM (" + DIM_CAMPAIGN_SQL
    + ") d WHERE d.start_date <= CAST(o.order_date AS DATE) AND (d.end_date IS NULL OR CAST(o.order_date AS DATE)"
    " <= d.end_date) ORDER BY d.start_date DESC, d.campaign_id LIMIT 1) c ON true"
)

SESSION_BEHAVIOUR_SQL = (
    "SELECT session_id, min(user_id) AS user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,"
    " CAST(date_diff('second', min(occurred_at), max(occurred_at)) AS BIGINT) AS duration_seconds,"
    " count(DISTINCT event_id) AS events, count(*) FILTER (WHERE event_type = 'PAGE_VIEW') AS page_views,"
    " count(*) FILTER (WHERE event_type = 'PRODUCT_CLICK') AS product_clicks,"
    " count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS add_to_carts,"
    " count(*) FILTER (WHERE event_type = 'SEARCH') AS searches,"
    f" count(DISTINCT product_id) AS distinct_products FROM {_first_copy('clickstream')} c GROUP BY session_id"
)

STORE_FLOW_SQL = (
    "SELECT store_id, window_start, entries, exits, net, CAST(sum(net) OVER (PARTITION BY store_id,"
    " CAST(window_start AS DATE) ORDER BY window_start) AS BIGINT) AS running_net FROM ("
    " SELECT store_id, date_trunc('hour', occurred_at) AS window_start,"
    " count(*) FILTER (WHERE event_type = 'STORE_ENTRY') AS entries,"
    " count(*) FILTER (WHERE event_type = 'STORE_EXIT') AS exits,"
    " count(*) FILTER (WHERE event_type = 'STORE_ENTRY') - count(*) FILTER (WHERE event_type = 'STORE_EXIT') AS net"
    f" FROM {_first_copy('footfall')} f WHERE event_type IN ('STORE_ENTRY', 'STORE_EXIT')"
    " AND occurred_at IS NOT NULL GROUP BY 1, 2) h"
)

DAILY_STORE_REVENUE_SQL = (
    "SELECT store_id, sale_date, lines, units, revenue,"
    " CAST(rank() OVER (PARTITION BY sale_date ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS day_rank FROM ("
    " SELECT store_id, CAST(transaction_date AS DATE) AS sale_date, count(*) AS lines,"
    f" CAST(sum(quantity) AS BIGINT) AS units, {_cents('total_price')} AS revenue"
    " FROM (" + SILVER_SQL["sales_transactions"] + ") s WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL"
    " GROUP BY 1, 2) d"
)

_SALES_CAT = ("(SELECT f.*, p.product_id, p.product_name, p.category FROM (" + FACT_SALES_SQL + ") f LEFT JOIN ("
              + DIM_PRODUCT_SQL + ") p ON f.product_key = p.product_key)")

MONTHLY_CATEGORY_MARGIN_SQL = (
    "SELECT category, transaction_year, transaction_month, revenue, gross_profit, costed_revenue,"
    " CASE WHEN costed_revenue <> 0 THEN 100.0 * gross_profit / costed_revenue END AS margin_pct FROM ("
    f" SELECT category, transaction_year, transaction_month, {_cents('total_price')} AS revenue,"
    f" {_cents('gross_profit')} AS gross_profit,"
    f" {_cents('CASE WHEN gross_profit IS NOT NULL THEN total_price END')} AS costed_revenue"
    f" FROM {_SALES_CAT} x GROUP BY 1, 2, 3) m"
)

TOP_PRODUCTS_BY_CATEGORY_SQL = (
    "SELECT category, product_id, product_name, revenue, units, rank FROM ("
    " SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM ("
    f" SELECT category, product_id, product_name, {_cents('total_price')} AS revenue,"
    f" CAST(sum(quantity) AS BIGINT) AS units FROM {_SALES_CAT} x WHERE product_key IS NOT NULL"
    " GROUP BY 1, 2, 3) p WHERE revenue IS NOT NULL) r WHERE rank <= 10"
)

CLICKSTREAM_FUNNEL_SQL = (
    "SELECT day, device_type, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS viewed, CAST(sum(c) AS BIGINT) AS clicked,"
    " CAST(sum(a) AS BIGINT) AS carted, sum(a) / count(*) AS cart_rate FROM ("
    " SELECT session_id, CAST(arg_min(occurred_at, (occurred_at, event_id)) AS DATE) AS day,"
    " coalesce(arg_min({'v': device_type}, (occurred_at, event_id)).v, 'unknown') AS device_type,"
    " max(CASE WHEN event_type = 'PAGE_VIEW' THEN 1 ELSE 0 END) AS v,"
    " max(CASE WHEN event_type = 'PRODUCT_CLICK' THEN 1 ELSE 0 END) AS c,"
    " max(CASE WHEN event_type = 'ADD_TO_CART' THEN 1 ELSE 0 END) AS a"
    f" FROM {_first_copy('clickstream')} e WHERE occurred_at IS NOT NULL GROUP BY session_id) s GROUP BY 1, 2"
)

PRODUCT_INTEREST_VS_SALES_SQL = (
    "SELECT p.product_id, p.category, coalesce(i.clicks, 0) AS clicks, coalesce(i.carts, 0) AS add_to_carts,"
    " CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,"
    " CASE WHEN coalesce(u.units, 0) > 0 THEN coalesce(i.clicks, 0) / u.units END AS clicks_per_unit"
    " FROM (" + DIM_PRODUCT_SQL + ") p LEFT JOIN (SELECT product_id,"
    " count(*) FILTER (WHERE event_type = 'PRODUCT_CLICK') AS clicks,"
    " count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS carts"
    f" FROM {_first_copy('clickstream')} c GROUP BY 1) i ON p.product_id = i.product_id"
    " LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM (" + SILVER_SQL["sales_transactions"]
    + ") s GROUP BY 1) u ON p.product_id = u.product_id"
)

ORDER_FULFILMENT_TIMES_SQL = (
    "SELECT order_id, placed_at, shipped_at, delivered_at, cancelled_at,"
    " date_diff('microsecond', placed_at, shipped_at) / 3600000000.0 AS hours_to_ship,"
    " date_diff('microsecond', placed_at, delivered_at) / 3600000000.0 AS hours_to_deliver, carrier FROM ("
    " SELECT order_id, min(occurred_at) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed_at,"
    " min(occurred_at) FILTER (WHERE event_type = 'ORDER_SHIPPED') AS shipped_at,"
    " min(occurred_at) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_at,"
    " min(occurred_at) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_at,"
    " trim((arg_min({'v': carrier}, (occurred_at, event_id)) FILTER (WHERE event_type = 'ORDER_SHIPPED')).v) AS carrier"
    f" FROM {_first_copy('order_events')} e WHERE occurred_at IS NOT NULL GROUP BY order_id) o"
)

FOOTFALL_SALES_CONVERSION_SQL = (
    "SELECT coalesce(e.store_id, p.store_id) AS store_id, coalesce(e.day, p.day) AS day,"
    " coalesce(e.entries, 0) AS entries, coalesce(p.purchases, 0) AS purchases,"
    " CASE WHEN coalesce(e.entries, 0) > 0 THEN coalesce(p.purchases, 0) / e.entries END AS conversion FROM ("
    " SELECT store_id, CAST(occurred_at AS DATE) AS day, count(*) AS entries FROM " + _first_copy("footfall")
    + " f WHERE event_type = 'STORE_ENTRY' AND occurred_at IS NOT NULL GROUP BY 1, 2) e FULL JOIN ("
    " SELECT store_id, CAST(transaction_date AS DATE) AS day, count(DISTINCT order_id) AS purchases FROM ("
    + SILVER_SQL["sales_transactions"] + ") s WHERE channel = 'in_store' AND store_id IS NOT NULL"
    " AND transaction_date IS NOT NULL GROUP BY 1, 2) p ON e.store_id = p.store_id AND e.day = p.day"
)

STORE_PEAK_OCCUPANCY_SQL = (
    "SELECT store_id, day, CAST(greatest(max(occ), 0) AS BIGINT) AS peak,"
    " CASE WHEN max(occ) > 0 THEN arg_min(occurred_at, (-occ, occurred_at)) END AS peak_at FROM ("
    " SELECT store_id, CAST(occurred_at AS DATE) AS day, occurred_at, sum(d) OVER (PARTITION BY store_id,"
    " CAST(occurred_at AS DATE) ORDER BY occurred_at, d, event_id ROWS UNBOUNDED PRECEDING) AS occ FROM ("
    " SELECT *, CASE WHEN event_type = 'STORE_ENTRY' THEN 1 ELSE -1 END AS d FROM " + _first_copy("footfall")
    + " f WHERE event_type IN ('STORE_ENTRY', 'STORE_EXIT') AND occurred_at IS NOT NULL) x) y GROUP BY 1, 2"
)

CUSTOMER_RFM_SEGMENTS_SQL = (
    "SELECT customer_id, recency_days, frequency, monetary,"
    " CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,"
    " CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,"
    " CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score FROM ("
    " SELECT customer_id, CAST(DATE '2025-07-01' - max(CAST(transaction_date AS DATE)) AS INTEGER) AS recency_days,"
    f" count(DISTINCT order_id) AS frequency, coalesce({_cents('total_price')}, 0.0) AS monetary FROM ("
    + SILVER_SQL["sales_transactions"] + ") s WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    " GROUP BY 1) c"
)

REGISTRATION_COHORT_RETENTION_SQL = (
    "SELECT CAST(g.cohort AS DATE) AS cohort, CAST(g.k AS INTEGER) AS month_offset, g.cohort_size, coalesce(a.active, 0) AS active,"
    " coalesce(a.active, 0) / g.cohort_size AS retention FROM ("
    " SELECT cohort, cohort_size, unnest(range(0, CAST(datediff('month', cohort, DATE '2025-06-01') AS BIGINT) + 1))"
    " AS k FROM (SELECT date_trunc('month', registration_date) AS cohort, count(*) AS cohort_size FROM ("
    + DIM_CUSTOMER_SQL + ") d WHERE registration_date IS NOT NULL GROUP BY 1) s) g LEFT JOIN ("
    " SELECT CAST(c.cohort AS DATE) AS cohort, datediff('month', c.cohort, m) AS k, count(DISTINCT c.customer_id)"
    " AS active FROM (SELECT customer_id, date_trunc('month', registration_date) AS cohort FROM ("
    + DIM_CUSTOMER_SQL + ") d WHERE registration_date IS NOT NULL) c JOIN (SELECT DISTINCT customer_id,"
    " date_trunc('month', CAST(transaction_date AS DATE)) AS m FROM (" + SILVER_SQL["sales_transactions"]
    + ") s WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL) b ON c.customer_id = b.customer_id"
    " WHERE m >= c.cohort GROUP BY 1, 2) a ON CAST(g.cohort AS DATE) = a.cohort AND g.k = a.k"
)

CUSTOMER_360_SQL = (
    "SELECT d.customer_id, d.full_name, d.loyalty_tier, coalesce(s.lines, 0) AS sales_lines, s.spend AS sales_spend,"
    " coalesce(o.n, 0) AS api_orders, o.net AS order_net_revenue, coalesce(v.visits, 0) AS store_visits,"
    " greatest(s.last_sale, o.last_order) AS last_purchase_at FROM (" + DIM_CUSTOMER_SQL + ") d"
    f" LEFT JOIN (SELECT customer_id, count(*) AS lines, {_cents('total_price')} AS spend,"
    " max(transaction_date) AS last_sale FROM (" + SILVER_SQL["sales_transactions"] + ") x GROUP BY 1) s"
    " ON d.customer_id = s.customer_id"
    " LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS n,"
    " CAST(sum(CAST(round(CAST(total_amount AS DECIMAL(38,10)) - coalesce(CAST(discount_amount AS DECIMAL(38,10)), 0)"
    " - coalesce(CAST(shipping_cost AS DECIMAL(38,10)), 0), 2) AS DECIMAL(18,2))) AS DOUBLE) AS net,"
    " max(order_date) AS last_order FROM (" + SILVER_SQL["orders"] + ") y GROUP BY 1) o"
    " ON d.customer_id = o.customer_id"
    " LEFT JOIN (SELECT customer_id, count(DISTINCT event_id) AS visits FROM " + _first_copy("footfall")
    + " z WHERE event_type = 'STORE_ENTRY' GROUP BY 1) v ON d.customer_id = v.customer_id"
)

CAMPAIGN_PERFORMANCE_SQL = (
    "SELECT d.campaign_id, d.channel, d.budget, coalesce(a.n, 0) AS orders, a.net AS net_revenue,"
    " CASE WHEN d.budget <> 0 THEN a.net / d.budget END AS revenue_per_budget FROM (" + DIM_CAMPAIGN_SQL + ") d"
    " LEFT JOIN (SELECT campaign_id, count(*) AS n, CAST(sum(CAST(round(CAST(total_amount AS DECIMAL(38,10))"
    " - coalesce(CAST(discount_amount AS DECIMAL(38,10)), 0) - coalesce(CAST(shipping_cost AS DECIMAL(38,10)), 0), 2)"
    " AS DECIMAL(18,2))) AS DOUBLE) AS net FROM (SELECT o.*, c.campaign_id FROM (" + SILVER_SQL["orders"]
    + ") o LEFT JOIN LATERAL (SELECT campaign_id FROM (" + DIM_CAMPAIGN_SQL + ") dc WHERE dc.start_date <="
    " CAST(o.order_date AS DATE) AND (dc.end_date IS NULL OR CAST(o.order_date AS DATE) <= dc.end_date)"
    " ORDER BY dc.start_date DESC, dc.campaign_id LIMIT 1) c ON true) t WHERE campaign_id IS NOT NULL GROUP BY 1) a"
    " ON d.campaign_id = a.campaign_id"
)

# History -------------------------------------------------------------------------------
_CUST_ALL = ("(SELECT * FROM (SELECT " + ", ".join(
    f"{_parse(f'lower(trim({c}))' if c in ('country', 'loyalty_tier') else c, t) if t else (f'lower(trim({c}))' if c in ('country', 'loyalty_tier') else c)} AS {c}"
    for c, t in [("customer_id", None), ("first_name", None), ("last_name", None), ("email", None),
                 ("phone_number", None), ("gender", None), ("birth_date", "date"), ("loyalty_tier", None),
                 ("country", None), ("registration_date", "date"), ("extract_date", None), ("landed_at", None)])
    + " FROM customer_master WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL"
    " AND registration_date IS NOT NULL) q)")


def _scd2(src: str, key: str, tracked: list[str]) -> str:
    t = ", ".join(tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    return (
        f"SELECT {key}, CAST(row_number() OVER (PARTITION BY {key} ORDER BY valid_from, landed_at, {t}) AS INTEGER)"
        f" AS version, valid_from, valid_to, valid_to IS NULL AS is_current, {t} FROM ("
        f" SELECT *, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from, landed_at, {t}) AS valid_to FROM ("
        f" SELECT {key}, extract_date AS valid_from, landed_at, {t} FROM ("
        f" SELECT *, (row_number() OVER w = 1) OR ({changed}) AS opens FROM (SELECT DISTINCT {key}, extract_date,"
        f" landed_at, {t} FROM {src} s) d WINDOW w AS (PARTITION BY {key} ORDER BY extract_date, landed_at, "
        + ", ".join(f"{c} ASC NULLS FIRST" for c in tracked)
        + f")) o WHERE opens) v) x WHERE valid_to IS NULL OR valid_to <> valid_from"
    )


CUSTOMER_SCD2_SQL = _scd2(_CUST_ALL, "customer_id", ["first_name", "last_name", "email", "phone_number", "gender",
                                                      "birth_date", "loyalty_tier", "country"])

_PROD_ALL = ("(SELECT product_id, " + _parse("price", "double") + " AS price, " + _parse("cost", "double")
             + " AS cost, " + _parse("is_active", "boolean") + " AS is_active, extract_date, landed_at FROM"
             " product_catalog WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL"
             " AND price IS NOT NULL AND is_active IS NOT NULL)")
PRODUCT_PRICE_HISTORY_SQL = _scd2(_PROD_ALL, "product_id", ["price", "cost", "is_active"])

FACT_SALES_AS_OF_SQL = (
    "SELECT s.transaction_id, s.customer_id, s.transaction_date, v.version, v.loyalty_tier, v.country FROM ("
    + SILVER_SQL["sales_transactions"] + ") s LEFT JOIN (" + CUSTOMER_SCD2_SQL + ") v ON s.customer_id ="
    " v.customer_id AND v.valid_from <= CAST(s.transaction_date AS DATE) AND (v.valid_to IS NULL OR"
    " CAST(s.transaction_date AS DATE) < v.valid_to)"
)

LOYALTY_TIER_REVENUE_SQL = (
    "SELECT tier, month, count(*) AS lines, count(DISTINCT customer_id) AS customers,"
    f" {_cents('total_price')} AS revenue FROM (SELECT v.loyalty_tier AS tier,"
    " CAST(date_trunc('month', CAST(s.transaction_date AS DATE)) AS DATE) AS month, s.customer_id, s.total_price FROM ("
    + SILVER_SQL["sales_transactions"] + ") s LEFT JOIN (" + CUSTOMER_SCD2_SQL + ") v ON s.customer_id ="
    " v.customer_id AND v.valid_from <= CAST(s.transaction_date AS DATE) AND (v.valid_to IS NULL OR"
    " CAST(s.transaction_date AS DATE) < v.valid_to) WHERE s.transaction_date IS NOT NULL) t GROUP BY 1, 2"
)

SURROGATE_KEY_STABLE_EXTENSION_SQL = (
    "SELECT customer_id, row_number() OVER (ORDER BY first_load_day, customer_id) AS customer_key, first_load_day"
    " FROM (SELECT customer_id, min(CAST(timezone('UTC', landed_at) AS DATE)) AS first_load_day FROM"
    " customer_master WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL"
    " AND registration_date IS NOT NULL GROUP BY 1) f"
)

_INV = FEEDS["inventory_snapshot"]
ALL_INVENTORY_SQL = ("(SELECT " + ", ".join(f"{_parse(c, _INV.types[c]) if c in _INV.types else c} AS {c}"
                                   for c in ("snapshot_date", "product_id", "store_id", "warehouse_id",
                                             "stock_on_hand", "stock_reserved", "reorder_level", "landed_at"))
            + " FROM inventory_snapshot WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS"
              " NOT NULL AND stock_on_hand IS NOT NULL)")
INVENTORY_LATEST_POSITION_SQL = (
    "SELECT product_id, store_id, snapshot_date, stock_on_hand, stock_reserved,"
    " CAST(coalesce(stock_on_hand, 0) - coalesce(stock_reserved, 0) AS INTEGER) AS stock_available, reorder_level,"
    " coalesce(stock_on_hand <= reorder_level, false) AS needs_reorder FROM " + ALL_INVENTORY_SQL + " i"
    " QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date DESC NULLS LAST,"
    " landed_at DESC NULLS LAST, warehouse_id DESC NULLS LAST, stock_on_hand DESC NULLS LAST,"
    " stock_reserved DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1"
)

INVENTORY_DAYS_OF_COVER_SQL = (
    "SELECT p.product_id, p.store_id, p.snapshot_date, p.stock_available, CAST(coalesce(sum(s.quantity), 0) AS BIGINT)"
    " AS units_28d, coalesce(sum(s.quantity), 0) / 28.0 AS daily_rate, CASE WHEN coalesce(sum(s.quantity), 0) > 0"
    " THEN p.stock_available / (coalesce(sum(s.quantity), 0) / 28.0) END AS days_of_cover FROM ("
    + INVENTORY_LATEST_POSITION_SQL + ") p LEFT JOIN (" + SILVER_SQL["sales_transactions"] + ") s ON"
    " s.product_id = p.product_id AND s.store_id = p.store_id AND CAST(s.transaction_date AS DATE) <= p.snapshot_date"
    " AND CAST(s.transaction_date AS DATE) > p.snapshot_date - INTERVAL 28 DAY GROUP BY 1, 2, 3, 4"
)


def _latest_raw(src: str, key: str, order: list[str], cols: list[str]) -> str:
    rest = [c for c in cols if c != key and c not in order]
    ob = ", ".join(f"{c} DESC NULLS LAST" for c in order + rest)
    return (f"SELECT {', '.join(cols)} FROM ({src}) r WHERE {key} IS NOT NULL QUALIFY row_number() OVER"
            f" (PARTITION BY {key} ORDER BY {ob}) = 1")


_ORD = FEEDS["orders"]
ORDERS_LATEST_UPSERT_SQL = _latest_raw(_raw(_ORD), "order_id", ["fetched_at"],
                                       list(_ORD.payload) + ["run_id", "fetched_at"])
_SAL = FEEDS["sales_transactions"]
SALES_DEDUP_LATEST_SQL = _latest_raw("SELECT * FROM sales_transactions", "transaction_id", ["landed_at"],
                                     list(_SAL.raw_columns))
_PRD = FEEDS["product_catalog"]
PRODUCT_CATALOG_CURRENT_SQL = _latest_raw("SELECT * FROM product_catalog", "product_id", ["extract_date", "landed_at"],
                                          list(_PRD.payload) + ["extract_date", "landed_at"])

ORDER_STATUS_RECONCILIATION_SQL = (
    "SELECT coalesce(a.order_id, e.order_id) AS order_id, a.order_id IS NOT NULL AS in_api,"
    " e.order_id IS NOT NULL AS in_events, upper(trim(a.order_status)) AS api_status, e.status AS event_status,"
    " CASE WHEN a.order_id IS NULL THEN 'missing_in_api' WHEN e.order_id IS NULL THEN 'missing_in_events'"
    " WHEN upper(trim(a.order_status)) = e.status THEN 'match' ELSE 'mismatch' END AS outcome FROM ("
    + ORDERS_LATEST_UPSERT_SQL + ") a FULL JOIN (" + ORDER_CURRENT_STATUS_SQL + ") e ON a.order_id = e.order_id"
)

BACKFILL_BY_LANDING_DAY_SQL = (
    "SELECT d.landing_day, c.channel, CAST(sum(x.n) AS BIGINT) AS total_transactions,"
    " CAST(round(sum(x.s), 2) AS DOUBLE) AS total_revenue FROM"
    " (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day FROM sales_transactions) d"
    " JOIN (SELECT channel, min(_ingestion_date) AS first_day FROM (" + SILVER_SQL["sales_transactions"]
    + ") s GROUP BY 1) c ON c.first_day <= d.landing_day"
    " JOIN (SELECT channel, _ingestion_date AS day, count(*) AS n, sum(CAST(total_price AS DECIMAL(18,2))) AS s FROM ("
    + SILVER_SQL["sales_transactions"] + ") s GROUP BY 1, 2) x ON x.channel = c.channel AND x.day <= d.landing_day"
    " GROUP BY 1, 2"
)

# Quality and operations ----------------------------------------------------------------

INGESTION_SLA_BREACHES_SQL = (
    "SELECT dag_id, run_id, try_number, state, duration_minutes, deadline, too_long, late FROM ("
    " SELECT dag_id, run_id, CAST(try_number AS INTEGER) AS try_number, state,"
    " date_diff('microsecond', started_at, ended_at) / 60000000.0 AS duration_minutes,"
    " timezone('UTC', logical_date + CASE dag_id WHEN 'batch_ingestion_dag' THEN INTERVAL 1830 MINUTE"
    " WHEN 'api_ingestion_dag' THEN INTERVAL 75 MINUTE ELSE INTERVAL 35 MINUTE END) AS deadline,"
    " date_diff('microsecond', started_at, ended_at) / 60000000.0 > CASE dag_id WHEN 'batch_ingestion_dag' THEN 30"
    " WHEN 'api_ingestion_dag' THEN 10 ELSE 5 END AS too_long,"
    " CASE WHEN ended_at IS NOT NULL THEN ended_at > logical_date + CASE dag_id WHEN 'batch_ingestion_dag' THEN"
    " INTERVAL 1830 MINUTE WHEN 'api_ingestion_dag' THEN INTERVAL 75 MINUTE ELSE INTERVAL 35 MINUTE END END AS late"
    " FROM ingestion_runs WHERE dag_id IN ('batch_ingestion_dag', 'api_ingestion_dag', 'event_ingestion_dag')) r"
    " WHERE too_long OR late"
)


def _dup(feed: str) -> str:
    f = FEEDS[feed]
    src = f"({_raw(f)})"
    key = f.key[0] if len(f.key) == 1 else " || '|' || ".join(f"coalesce({k}, '')" for k in f.key)
    payload = [c for c in (list(f.payload) + list(f.passthrough))]
    return (f"SELECT '{feed}' AS feed, {key} AS key_value, count(*) AS occurrences,"
            f" count(DISTINCT ({', '.join(payload)})) AS versions, count(DISTINCT {f.file}) AS files"
            f" FROM {src} r GROUP BY 2 HAVING count(*) >= 2")


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup(f) for f in FEEDS)


def _field_rows(feed: str) -> str:
    f = FEEDS[feed]
    parts = []
    for c in f.payload:
        if c not in f.contract_required and c not in f.types:
            continue
        missing = f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '')" if c in f.contract_required else "0"
        failed = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '' AND {_parse(c, f.types[c])} IS NULL)"
                  if c in f.types else "0")
        parts.append(f"SELECT '{feed}' AS feed, '{c}' AS field, count(*) AS rows, CAST({missing} AS BIGINT) AS missing,"
                     f" CAST({failed} AS BIGINT) AS failed_cast FROM ({_raw(f)}) r")
    return " UNION ALL ".join(parts)


CONTRACT_FIELD_REPORT_SQL = " UNION ALL ".join(_field_rows(f) for f in FEEDS)


def _orphans(name: str, refs: str, ref_col: str, masters: str, master_col: str) -> str:
    return (f"SELECT '{name}' AS relation, {ref_col} AS missing_id, count(*) AS referencing_rows FROM ({refs}) r"
            f" WHERE {ref_col} IS NOT NULL AND {ref_col} NOT IN (SELECT {master_col} FROM ({masters}) m"
            f" WHERE {master_col} IS NOT NULL) GROUP BY 2")


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join([
    _orphans("sales_customer", SILVER_SQL["sales_transactions"], "customer_id", SILVER_SQL["customer_master"],
             "customer_id"),
    _orphans("sales_product", SILVER_SQL["sales_transactions"], "product_id", SILVER_SQL["product_catalog"],
             "product_id"),
    _orphans("sales_store", SILVER_SQL["sales_transactions"], "store_id", DIM_STORE_SQL, "store_id"),
    _orphans("order_customer", SILVER_SQL["orders"], "customer_id", SILVER_SQL["customer_master"], "customer_id"),
    _orphans("click_product", SILVER_SQL["clickstream"], "product_id", SILVER_SQL["product_catalog"], "product_id"),
    _orphans("footfall_store", SILVER_SQL["footfall"], "store_id", DIM_STORE_SQL, "store_id"),
    _orphans("event_order", SILVER_SQL["order_events"], "order_id", SILVER_SQL["orders"], "order_id"),
])

INGESTION_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, r.c AS raw_rows, b.c AS bronze_rows, s.c AS silver_rows, r.c - b.c AS dropped_by_merge,"
    f" b.c - s.c AS dropped_by_filter FROM (SELECT count(*) AS c FROM ({_raw(f)}) x) r,"
    f" (SELECT count(*) AS c FROM ({BRONZE_SQL[n]}) y) b, (SELECT count(*) AS c FROM ({SILVER_SQL[n]}) z) s"
    for n, f in FEEDS.items()
)


def _rejections(feed: str) -> str:
    f = FEEDS[feed]
    reasons = [f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing:{c}' END"
               for c in f.payload if c in f.contract_required]
    reasons += [f"CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' AND {_parse(c, f.types[c])} IS NULL"
                f" THEN 'bad_type:{c}' END" for c in f.payload if c in f.types]
    key = " || '|' || ".join(f"coalesce({k}, '')" for k in f.key)
    return (f"SELECT '{feed}' AS feed, {key} AS record_key, {f.file} AS source_file, {f.arrival} AS landed_at,"
            f" list_sort(list_distinct(list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL))) AS reasons"
            f" FROM ({_raw(f)}) r")


REJECTED_ROWS_SQL = ("SELECT * FROM (" + " UNION ALL ".join(_rejections(f) for f in FEEDS)
                     + ") q WHERE len(reasons) > 0")


def _timed(feed: str) -> str:
    f = FEEDS[feed]
    when = (f"CAST({_parse(f.time_field, 'date')} AS TIMESTAMP)" if f.time_field == "snapshot_date"
            else _parse(f.time_field, "timestamp"))
    return f"SELECT '{feed}' AS feed, timezone('UTC', {f.arrival}) AS arrival, {when} AS t FROM ({_raw(f)}) r"


FEED_FRESHNESS_LATENESS_SQL = (
    "SELECT feed, CAST(arrival AS DATE) AS landing_day, count(*) AS rows, count(*) FILTER (WHERE t IS NULL)"
    " AS unparsable_time, count(*) FILTER (WHERE date_diff('microsecond', t, arrival) > 48 * 3600000000)"
    " AS late_rows, max(date_diff('microsecond', t, arrival) / 3600000000.0) AS max_lag_hours FROM ("
    + " UNION ALL ".join(_timed(f) for f in ("sales_transactions", "inventory_snapshot", "orders", "order_events",
                                              "clickstream", "footfall"))
    + ") x GROUP BY 1, 2"
)

DAILY_VOLUME_ANOMALIES_SQL = (
    "SELECT feed, landing_day, row_count, trailing_mean, CASE WHEN trailing_mean IS NOT NULL THEN"
    " row_count < 0.5 * trailing_mean OR row_count > 2 * trailing_mean END AS anomaly FROM ("
    " SELECT feed, landing_day, row_count, CASE WHEN count(*) OVER w = 7 THEN avg(row_count) OVER w END"
    " AS trailing_mean FROM (SELECT g.feed, CAST(g.d AS DATE) AS landing_day, coalesce(c.n, 0) AS row_count FROM"
    " (SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feed, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM {f}"
                         for f in ("sales_transactions", "customer_master", "product_catalog", "inventory_snapshot",
                                   "campaigns", "order_events", "clickstream", "footfall"))
    + ") a GROUP BY feed) g LEFT JOIN (SELECT feed, day, count(*) AS n FROM ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feed, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM {f}"
                         for f in ("sales_transactions", "customer_master", "product_catalog", "inventory_snapshot",
                                   "campaigns", "order_events", "clickstream", "footfall"))
    + ") b GROUP BY 1, 2) c ON g.feed = c.feed AND CAST(g.d AS DATE) = c.day) full_days"
    " WINDOW w AS (PARTITION BY feed ORDER BY landing_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) m"
)

LAND_FEED_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{f.zone}' AS zone, '{n}' AS feed, CAST(timezone('UTC', {f.arrival}) AS DATE) AS landing_day,"
    f" count(*) AS rows_written FROM ({_raw(f)}) r GROUP BY 3" for n, f in FEEDS.items()
)

MEDALLION_FULL_RUN_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{n}' AS table_name, count(*) AS row_count FROM ({BRONZE_SQL[n]}) b" for n in FEEDS]
    + [f"SELECT 'silver' AS layer, '{n}' AS table_name, count(*) AS row_count FROM ({SILVER_SQL[n]}) s" for n in FEEDS]
    + [f"SELECT 'gold' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({sql}) g" for name, sql in (
        ("dim_customer", DIM_CUSTOMER_SQL), ("dim_product", DIM_PRODUCT_SQL), ("dim_store", DIM_STORE_SQL),
        ("dim_campaign", DIM_CAMPAIGN_SQL),
        ("dim_date", "SELECT * FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)"),
        ("fact_sales", FACT_SALES_SQL),
        ("fact_orders", f"SELECT * FROM ({SILVER_SQL['orders']}) o"),
        ("fact_inventory", f"SELECT * FROM ({SILVER_SQL['inventory_snapshot']}) i"),
        ("fact_clickstream", f"SELECT * FROM ({SILVER_SQL['clickstream']}) c"),
        ("fact_footfall", f"SELECT * FROM ({SILVER_SQL['footfall']}) f"))]
)


ORDER_PAGES_FLATTEN_SQL = _raw(FEEDS["orders"])

FEED_FOR_LANDING_DAY_SQL = (
    "SELECT * FROM sales_transactions WHERE starts_with(source_file, 'batch/sales_transactions/2025-03-04/')"
)

# Streams: the final result after all files have arrived.
STREAM_EVENT_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, event_id, occurred_at, landed_at, source_file, _ingestion_date FROM ({BRONZE_SQL[n]}) b"
    for n in ("order_events", "clickstream", "footfall")
)

STREAM_ORDER_EVENTS_TO_TABLE_SQL = (
    "SELECT event_id, event_type, occurred_at, order_id, customer_id, status, warehouse_id, carrier, landed_at"
    " FROM order_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY"
    " landed_at, event_type NULLS FIRST, occurred_at NULLS FIRST, order_id NULLS FIRST, customer_id NULLS FIRST,"
    " status NULLS FIRST, warehouse_id NULLS FIRST, carrier NULLS FIRST) = 1"
)

STREAM_STORE_OCCUPANCY_SQL = (
    "SELECT store_id, count(*) FILTER (WHERE t = 'STORE_ENTRY') AS entries,"
    " count(*) FILTER (WHERE t = 'STORE_EXIT') AS exits,"
    " count(*) FILTER (WHERE t = 'STORE_ENTRY') - count(*) FILTER (WHERE t = 'STORE_EXIT') AS occupancy,"
    " max(ts) AS last_event_at FROM (SELECT store_id, upper(trim(event_type)) AS t, "
    + _parse("occurred_at", "timestamp") + " AS ts FROM footfall QUALIFY row_number() OVER (PARTITION BY event_id"
    " ORDER BY landed_at) = 1) f WHERE store_id IS NOT NULL AND t IN ('STORE_ENTRY', 'STORE_EXIT') GROUP BY 1"
)

LIVE_EVENT_COUNTS_SQL = (
    "SELECT feed, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,"
    " time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, t AS event_type, count(*) AS events FROM ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS feed, upper(trim(event_type)) AS t, {_parse('occurred_at', 'timestamp')} AS ts FROM {n}"
        " QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at) = 1"
        for n in ("order_events", "clickstream", "footfall"))
    + ") e WHERE t IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3, 4"
)

INVENTORY_REORDER_ALERTS_SQL = (
    "SELECT p.product_id, p.store_id, p.snapshot_date, p.stock_on_hand, p.reorder_level, c.stock_available,"
    " c.units_28d, c.days_of_cover, l.last_sale_date FROM (" + INVENTORY_LATEST_POSITION_SQL + ") p JOIN ("
    + INVENTORY_DAYS_OF_COVER_SQL + ") c ON p.product_id = c.product_id AND p.store_id = c.store_id"
    " LEFT JOIN (SELECT product_id, store_id, max(CAST(transaction_date AS DATE)) AS last_sale_date FROM ("
    + SILVER_SQL["sales_transactions"] + ") s WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL"
    " GROUP BY 1, 2) l ON p.product_id = l.product_id AND p.store_id = l.store_id WHERE p.needs_reorder"
)
