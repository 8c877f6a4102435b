"""Approximate jobs stay inside their stated error bounds against exact answers on sf0.01."""

from __future__ import annotations

from oracle import duck
from shelfwise.plans import approx, medallion_sql

_CLICKS = medallion_sql.SILVER_SQL["clickstream"]
_ORDERS = medallion_sql.SILVER_SQL["orders"]


def test_daily_unique_visitors_within_bounds(spark, sf001):
    got = {r.day: (r.sessions, r.users) for r in approx.approx_daily_unique_visitors(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).sql(
        f"SELECT CAST(occurred_at AS DATE), count(DISTINCT session_id), count(DISTINCT user_id) FROM ({_CLICKS}) c"
        " WHERE occurred_at IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for day, (s, u) in exact.items():
        for est, true in ((got[day][0], s), (got[day][1], u)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_order_value_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    values = {}
    for ch, v in con.sql(f"SELECT channel, total_amount FROM ({_ORDERS}) o WHERE total_amount IS NOT NULL").fetchall():
        values.setdefault(ch, []).append(v)
    for r in approx.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(values[r.channel])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # Some position of v among the sorted values lies within 1% of n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_pages_bounds(spark, sf001):
    got = {r.page_url: r.views for r in approx.approx_top_pages(spark, sf001).collect()}
    rows = duck(sf001).sql(f"SELECT page_url, count(*) FROM ({_CLICKS}) c WHERE event_type = 'PAGE_VIEW'"
                           " GROUP BY 1").fetchall()
    total = sum(n for _, n in rows)
    for page, n in rows:
        if n >= 0.005 * total:
            assert page in got and abs(got[page] - n) <= 0.001 * total
        if n < 0.004 * total:
            assert page not in got
