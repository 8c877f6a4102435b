"""DuckDB reference SQL for the layer jobs, used by the tests as an independent statement of results.

The raw feed tables are registered as views under their own names.  Each constant is a
single SELECT.  Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

from shelfwise.contracts import FEEDS, Feed

# Text-parsing rules, written in DuckDB.
_DEC = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _ts(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN timezone('UTC', TRY_CAST(CASE WHEN "
            f"regexp_matches({x}, '{_ZONE}') THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ)) "
            f"WHEN regexp_full_match({x}, '{_DATE}') THEN TRY_CAST({x} AS TIMESTAMP) END)")


def _parse(x: str, t: str) -> str:
    if t == "double":
        return f"(CASE WHEN regexp_full_match({x}, '{_DEC}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    if t == "int":
        return (f"(CASE WHEN regexp_full_match({x}, '{_DEC}') THEN "
                f"TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,9))) AS INTEGER) END)")
    if t == "timestamp":
        return _ts(x)
    if t == "date":
        return (f"(CASE WHEN regexp_full_match({x}, '{_DATE}') THEN TRY_CAST({x} AS DATE) "
                f"ELSE CAST({_ts(x)} AS DATE) END)")
    if t == "boolean":
        return (f"(CASE WHEN lower(trim({x})) IN ('true','yes','1') THEN true "
                f"WHEN lower(trim({x})) IN ('false','no','0') THEN false END)")
    raise ValueError(t)


def _raw(f: Feed) -> str:
    if f.name != "orders":
        return f"SELECT {', '.join(f.raw_columns)} FROM {f.name}"
    fields = ", ".join(f"r.{c} AS {c}" for c in f.payload)
    return (
        "SELECT " + fields + ", run_id, fetched_at, page FROM ("
        " SELECT run_id, fetched_at, page, unnest(data) AS r FROM ("
        "  SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY page) AS seq,"
        "   max(CASE WHEN coalesce(len(data), 0) = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY page"
        "   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS empty_seen"
        "  FROM order_pages WHERE page >= 1) p WHERE page = seq AND empty_seen = 0) x WHERE r IS NOT NULL"
    )


def bronze_sql(f: Feed) -> str:
    keys = ", ".join(f.key)
    return (
        f"SELECT {', '.join(f.raw_columns)}, CAST(timezone('UTC', {f.arrival}) AS DATE) AS _ingestion_date FROM ("
        f" SELECT *, min(file_rank) OVER (PARTITION BY {keys}) AS first_rank FROM ("
        f"  SELECT *, dense_rank() OVER (ORDER BY file_first, {f.file}) AS file_rank FROM ("
        f"   SELECT *, min({f.arrival}) OVER (PARTITION BY {f.file}) AS file_first FROM ({_raw(f)}) raw) a) b) c"
        f" WHERE file_rank = first_rank"
    )


def silver_sql(f: Feed) -> str:
    cols = []
    for c in f.silver_columns:
        x = c
        if c in f.lower:
            x = f"lower(trim({c}))"
        elif c in f.upper:
            x = f"upper(trim({c}))"
        if c in f.types:
            x = _parse(x, f.types[c])
        cols.append(f"{x} AS {c}")
    where = " AND ".join(f"{c} IS NOT NULL" for c in f.required)
    return f"SELECT {', '.join(cols)} FROM ({bronze_sql(f)}) bronze WHERE {where}"


BRONZE_SQL = {name: bronze_sql(f) for name, f in FEEDS.items()}
SILVER_SQL = {name: silver_sql(f) for name, f in FEEDS.items()}


def _latest(src: str, key: str, order_rest: list[str]) -> str:
    rest = ", ".join(f"{c} DESC NULLS LAST" for c in order_rest)
    return (f"SELECT * FROM ({src}) s QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY landed_at DESC NULLS LAST, {rest}) = 1")


_CUST = FEEDS["customer_master"]
_PROD = FEEDS["product_catalog"]
_CAMP = FEEDS["campaigns"]

DIM_CUSTOMER_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, first_name,"
    " last_name, first_name || ' ' || last_name AS full_name, email, phone_number, gender, birth_date, country,"
    " loyalty_tier, registration_date FROM ("
    + _latest(SILVER_SQL["customer_master"], "customer_id",
              [c for c in _CUST.silver_columns if c not in ("customer_id", "landed_at")]) + ") m"
)

DIM_PRODUCT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key, product_id, product_name,"
    " category, subcategory, brand, price, cost,"
    " CAST(round(CAST(price AS DECIMAL(38,10)) - CAST(cost AS DECIMAL(38,10)), 2) AS DOUBLE) AS margin,"
    " launch_date, is_active FROM ("
    + _latest(SILVER_SQL["product_catalog"], "product_id",
              [c for c in _PROD.silver_columns if c not in ("product_id", "landed_at")]) + ") m"
)

DIM_STORE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY store_id) AS INTEGER) AS store_key, store_id,"
    " 'Store ' || replace(store_id, 'STORE_', '') AS store_name, 'Physical' AS store_type FROM ("
    " SELECT DISTINCT store_id FROM (" + SILVER_SQL["inventory_snapshot"] + ") s WHERE store_id IS NOT NULL) d"
)

DIM_CAMPAIGN_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY campaign_id) AS INTEGER) AS campaign_key, campaign_id, campaign_name,"
    " channel, start_date, end_date, budget, target_audience, status FROM ("
    + _latest(SILVER_SQL["campaigns"], "campaign_id",
              [c for c in _CAMP.silver_columns if c not in ("campaign_id", "landed_at")]) + ") m"
)


def _dparts(d: str, prefix: str) -> str:
    return (f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER) AS date_key, "
            f"CAST(year({d}) AS INTEGER) AS {prefix}_year, CAST(month({d}) AS INTEGER) AS {prefix}_month")


FACT_SALES_SQL = (
    "SELECT s.transaction_id, s.order_id, c.customer_key, p.product_key, st.store_key, "
    + _dparts("CAST(s.transaction_date AS DATE)", "transaction").split(", CAST(year")[0]
    + ", s.quantity, s.unit_price, s.total_price,"
    " CAST(round(CAST(s.quantity AS DECIMAL(10,0)) * (CAST(p.price AS DECIMAL(38,10))"
    " - CAST(p.cost AS DECIMAL(38,10))), 2) AS DOUBLE) AS gross_profit, s.channel,"
    " CAST(year(CAST(s.transaction_date AS DATE)) AS INTEGER) AS transaction_year,"
    " CAST(month(CAST(s.transaction_date AS DATE)) AS INTEGER) AS transaction_month"
    " FROM (" + SILVER_SQL["sales_transactions"] + ") s"
    " LEFT JOIN (" + DIM_CUSTOMER_SQL + ") c ON s.customer_id = c.customer_id"
    " LEFT JOIN (" + DIM_PRODUCT_SQL + ") p ON s.product_id = p.product_id"
    " LEFT JOIN (" + DIM_STORE_SQL + ") st ON s.store_id = st.store_id"
)

SALES_BY_CHANNEL_SQL = (
    "SELECT channel, count(*) AS total_transactions,"
    " CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,"
    " CAST(sum(CAST(gross_profit AS DECIMAL(18,2))) AS DOUBLE) AS total_gross_profit"
    " FROM (" + FACT_SALES_SQL + ") f GROUP BY channel ORDER BY total_revenue DESC NULLS LAST, channel"
)

FACT_ORDERS_SQL = (
    "SELECT o.order_id, c.customer_key, " + _dparts("CAST(o.order_date AS DATE)", "order").split(", CAST(year")[0]
    + ", o.order_status, o.channel, o.total_amount, o.discount_amount, o.shipping_cost,"
    " CAST(round(CAST(o.total_amount AS DECIMAL(38,10)) - coalesce(CAST(o.discount_amount AS DECIMAL(38,10)), 0)"
    " - coalesce(CAST(o.shipping_cost AS DECIMAL(38,10)), 0), 2) AS DOUBLE) AS net_revenue,"
    " o.payment_method, o.currency, CAST(year(CAST(o.order_date AS DATE)) AS INTEGER) AS order_year,"
    " CAST(month(CAST(o.order_date AS DATE)) AS INTEGER) AS order_month"
    " FROM (" + SILVER_SQL["orders"] + ") o LEFT JOIN (" + DIM_CUSTOMER_SQL + ") c ON o.customer_id = c.customer_id"
)

FACT_INVENTORY_SQL = (
    "SELECT p.product_key, st.store_key, " + _dparts("i.snapshot_date", "snapshot").split(", CAST(year")[0]
    + ", i.stock_on_hand, i.stock_reserved,"
    " CAST(coalesce(i.stock_on_hand, 0) - coalesce(i.stock_reserved, 0) AS INTEGER) AS stock_available,"
    " i.reorder_level, coalesce(i.stock_on_hand <= i.reorder_level, false) AS needs_reorder, i.warehouse_id,"
    " CAST(year(i.snapshot_date) AS INTEGER) AS snapshot_year, CAST(month(i.snapshot_date) AS INTEGER)"
    " AS snapshot_month FROM (" + SILVER_SQL["inventory_snapshot"] + ") i"
    " LEFT JOIN (" + DIM_PRODUCT_SQL + ") p ON i.product_id = p.product_id"
    " LEFT JOIN (" + DIM_STORE_SQL + ") st ON i.store_id = st.store_id"
)

INVENTORY_SUMMARY_SQL = (
    "SELECT count(*) AS total_snapshots, CAST(sum(stock_on_hand) AS BIGINT) AS total_stock,"
    " CAST(sum(stock_available) AS BIGINT) AS total_available,"
    " count(*) FILTER (WHERE needs_reorder) AS items_needing_reorder FROM (" + FACT_INVENTORY_SQL + ") f"
)

FACT_CLICKSTREAM_SQL = (
    "SELECT c.event_id, c.session_id, p.product_key, "
    + _dparts("CAST(c.occurred_at AS DATE)", "event").split(", CAST(year")[0]
    + ", c.event_type, c.page_url, c.device_type, c.geo_location,"
    " CAST(year(CAST(c.occurred_at AS DATE)) AS INTEGER) AS event_year,"
    " CAST(month(CAST(c.occurred_at AS DATE)) AS INTEGER) AS event_month"
    " FROM (" + SILVER_SQL["clickstream"] + ") c LEFT JOIN (" + DIM_PRODUCT_SQL + ") p ON c.product_id = p.product_id"
)

FACT_FOOTFALL_SQL = (
    "SELECT f.event_id, st.store_key, " + _dparts("CAST(f.occurred_at AS DATE)", "event").split(", CAST(year")[0]
    + ", f.event_type, f.customer_type, f.sensor_id,"
    " CAST(year(CAST(f.occurred_at AS DATE)) AS INTEGER) AS event_year,"
    " CAST(month(CAST(f.occurred_at AS DATE)) AS INTEGER) AS event_month"
    " FROM (" + SILVER_SQL["footfall"] + ") f LEFT JOIN (" + DIM_STORE_SQL + ") st ON f.store_id = st.store_id"
)
