"""Reference SQL (DuckDB) over the raw tables for the jobs on customers, baskets and landed fields."""

from shelfwise.contracts import FEEDS
from shelfwise.plans.medallion_sql import SILVER_SQL

CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, contact FROM (
    SELECT customer_id, '@' || nullif(lower(trim(email)), '') AS contact FROM customer_master
    UNION ALL SELECT customer_id, '#' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') FROM customer_master)
  WHERE contact IS NOT NULL),
reach AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM customer_master
  UNION
  SELECT reach.customer_id, b.customer_id FROM reach JOIN contacts a ON a.customer_id = reach.other JOIN contacts b USING (contact)),
persons AS (SELECT customer_id, min(other) AS person_id FROM reach GROUP BY customer_id)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM persons
"""

PRODUCT_AFFINITY_SQL = f"""
WITH silver AS ({SILVER_SQL["sales_transactions"]}),
baskets AS (SELECT DISTINCT order_id, product_id FROM silver WHERE order_id IS NOT NULL AND quantity > 0),
whole AS (SELECT count(DISTINCT order_id) AS baskets FROM baskets),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT a AS product_a, b AS product_b, together AS orders_together, together / baskets AS support, together / x.n AS confidence_ab,
       together / y.n AS confidence_ba, (together / baskets) / ((x.n / baskets) * (y.n / baskets)) AS lift
FROM pairs JOIN holding x ON x.product_id = a JOIN holding y ON y.product_id = b, whole
"""


def _fails(type_name: str) -> str:
    """Whether the text ``value`` does not parse as a type."""
    decimal = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
    time = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
    zoneless = r"regexp_replace(value, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '')"
    return {
        "int": f"NOT regexp_matches(value, '{decimal}') OR try_cast(trim(value) AS DECIMAL(38, 9)) IS NULL",
        "double": f"NOT regexp_matches(value, '{decimal}')",
        "boolean": "lower(trim(value)) NOT IN ('true', 'yes', '1', 'false', 'no', '0')",
    }.get(type_name, f"NOT regexp_matches(value, '{time}') OR try_cast(CASE WHEN length(value) > 10 THEN {zoneless} ELSE value END AS TIMESTAMP) IS NULL")


_FIELDS = ", ".join(f"('{f.name}', '{c}', '{f.types.get(c, 'string')}')" for f in FEEDS.values() for c in f.payload)
_WRONG = " ".join(f"WHEN '{t}' THEN {_fails(t)}" for t in ("int", "double", "boolean", "date", "timestamp"))

FEED_SCHEMA_DRIFT_SQL = f"""
WITH contract (feed, field, contract_type) AS (VALUES {_FIELDS}),
files AS (SELECT DISTINCT feed, landed_at::TIMESTAMP::DATE AS landing_day, source_file FROM landed_records SEMI JOIN contract USING (feed)),
fields AS (
  SELECT feed, landing_day, source_file, nullif(lower(trim(f.name)), '') AS field, f.value AS value
  FROM (SELECT feed, landed_at::TIMESTAMP::DATE AS landing_day, source_file, unnest(fields) AS f FROM landed_records) SEMI JOIN contract USING (feed)),
seen AS (
  SELECT feed, landing_day, source_file, field, contract_type, count(*) FILTER (trim(value) <> '') AS filled,
         count(*) FILTER (trim(value) <> '' AND CASE contract_type {_WRONG} ELSE false END) AS wrong
  FROM fields LEFT JOIN contract USING (feed, field) WHERE field IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT feed, landing_day, source_file, field, 'added' AS change, contract_type FROM seen WHERE contract_type IS NULL
  UNION ALL SELECT feed, landing_day, source_file, field, 'type_changed', contract_type FROM seen WHERE 2 * wrong > filled
  UNION ALL SELECT feed, landing_day, source_file, field, 'missing', contract_type
            FROM files JOIN contract USING (feed) ANTI JOIN seen USING (feed, landing_day, source_file, field))
SELECT feed, landing_day, field, change, contract_type, count(*) AS files FROM changes GROUP BY ALL
"""

STALLED_ORDERS_SQL = r"""
WITH events AS (SELECT order_id, upper(trim(event_type)) AS kind, landed_at FROM order_events WHERE order_id IS NOT NULL),
orders AS (
  SELECT order_id, min(landed_at) FILTER (kind = 'ORDER_PLACED') AS placed_at,
         min(landed_at) FILTER (kind IN ('ORDER_SHIPPED', 'ORDER_DELIVERED', 'ORDER_CANCELLED')) AS moved_at
  FROM events GROUP BY order_id)
SELECT order_id, placed_at, placed_at + INTERVAL 72 HOURS AS raised_at, moved_at AS resolved_at
FROM orders, (SELECT max(landed_at) AS latest FROM order_events)
WHERE placed_at + INTERVAL 72 HOURS < latest AND (moved_at IS NULL OR moved_at > placed_at + INTERVAL 72 HOURS)
"""
