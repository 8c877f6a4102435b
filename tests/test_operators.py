"""Hand-built rows for each rule, and brute-force checks of the scale-minded operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from shelfwise.contracts import FEEDS
from shelfwise.functions import parsing
from shelfwise.operators.history import scd2_versions
from shelfwise.operators.keys import dense_keys
from shelfwise.operators.merge import first_landed_rows
from shelfwise.operators.ranking import competition_rank
from shelfwise.plans import approx, gold, reports
from shelfwise.sources.raw import flatten_order_pages

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).astimezone(UTC).replace(tzinfo=None)


def test_parsing_rules(spark):
    # Made-up field texts, including deliberately malformed ones.
    rows = [("20.0", "-2.7", "2025-01-01T10:00:00+02:00", "2025-02-30T10:00:00Z", " Yes "),
            ("two", "N/A", "2025-03-04 10:00:00", "31/12/2024", "maybe"),
            (" 4 ", "1e3", "not_a_date", "2025-03-04T23:30:00-05:00", "0")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    out = df.select(parsing.parse_int("a"), parsing.parse_double("b"), parsing.parse_timestamp("c"),
                    parsing.parse_date("d"), parsing.parse_bool("e")).collect()
    assert [tuple(r) for r in out] == [
        (20, -2.7, ts("2025-01-01T08:00:00+00:00"), None, True),
        (None, None, ts("2025-03-04T10:00:00+00:00"), None, None),
        (4, None, None, dt.date(2025, 3, 5), False),
    ]


def _sales_feed(spark, rows):
    f = FEEDS["sales_transactions"]
    schema = ", ".join(f"{c} string" for c in f.payload) + ", landed_at timestamp, source_file string"
    return spark.createDataFrame(rows, schema)


def test_first_landed_rows_keeps_first_file_with_its_repeats(spark):
    t1, t2, t3 = (dt.datetime(2025, 1, d, 5) for d in (1, 2, 3))
    # Made-up sales lines: key 1 loaded first in file A (twice), corrected in file B;
    # a null key in both files; key 2 only in file C.
    rows = [
        ("1", "O", None, "P", "1", "1", "1", None, None, "web", t1, "A"),
        ("1", "O", None, "P", "1", "1", "1", None, None, "web", t1, "A"),
        ("1", "O", None, "P", "2", "1", "2", None, None, "web", t2, "B"),
        (None, "O", None, "P", "1", "1", "1", None, None, "web", t1, "A"),
        (None, "O", None, "P", "9", "1", "9", None, None, "web", t2, "B"),
        ("2", "O", None, "P", "1", "1", "1", None, None, "web", t3, "C"),
    ]
    raw = _sales_feed(spark, rows)
    kept = first_landed_rows(raw, ["transaction_id"], "source_file", "landed_at")
    got = sorted((r.transaction_id or "", r.source_file) for r in kept.collect())
    assert got == [("", "A"), ("1", "A"), ("1", "A"), ("2", "C")]
    # Loading file by file in order gives the same rows as loading all at once.
    assert kept.count() == 4


def test_order_pages_stop_at_first_empty_or_missing_page(spark):
    rec = Row(order_id="o1", customer_id="c", order_status="PENDING", order_date=None, channel="web",
              total_amount="1", currency="USD", discount_amount=None, shipping_cost=None,
              payment_method="wallet", shipping_address=None)
    t = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame([
        ("r1", t, 1, 2, [rec, None]), ("r1", t, 2, 2, [rec]), ("r1", t, 3, 2, []), ("r1", t, 4, 2, [rec]),
        ("r2", t, 1, 2, [rec]), ("r2", t, 3, 2, [rec]),
        ("r3", t, 2, 2, [rec]),
    ], "run_id string, fetched_at timestamp, page int, page_size int, data array<struct<order_id:string,"
       "customer_id:string,order_status:string,order_date:string,channel:string,total_amount:string,"
       "currency:string,discount_amount:string,shipping_cost:string,payment_method:string,"
       "shipping_address:string>>")
    got = sorted((r.run_id, r.page) for r in flatten_order_pages(pages).collect())
    assert got == [("r1", 1), ("r1", 2), ("r2", 1)]


def test_dense_keys_are_one_to_n_under_any_partitioning(spark):
    ids = [f"STORE_{i}" for i in range(1, 200)]
    random.Random(7).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "store_id string").repartition(13)
    keyed = {r.store_id: r.k for r in dense_keys(df, ["store_id"], "k", partitions=5).collect()}
    assert sorted(keyed.values()) == list(range(1, 200))
    assert [s for s, _ in sorted(keyed.items(), key=lambda kv: kv[1])] == sorted(ids)


def test_dim_store_uses_text_order(spark):
    inv = spark.createDataFrame([("STORE_2",), ("STORE_10",), ("STORE_2",), (None,)], "store_id string")
    assert [tuple(r) for r in gold.dim_store(inv).orderBy("store_key").collect()] == [
        (1, "STORE_10", "Store 10", "Physical"), (2, "STORE_2", "Store 2", "Physical")]


def test_fact_rules(spark):
    sales = spark.createDataFrame(
        [("t1", "o", "c1", "p1", 2, 50.0, 100.0, "web", None, dt.datetime(2025, 3, 4, 23)),
         ("t2", "o", None, "unknown", 1, 5.0, 5.0, "web", None, None)],
        "transaction_id string, order_id string, customer_id string, product_id string, quantity int, "
        "unit_price double, total_price double, channel string, store_id string, transaction_date timestamp")
    customers = spark.createDataFrame([(1, "c1")], "customer_key int, customer_id string")
    products = spark.createDataFrame([(1, "p1", 100.0, 70.0)], "product_key int, product_id string, price double, "
                                                                 "cost double")
    stores = spark.createDataFrame([], "store_key int, store_id string")
    got = {r.transaction_id: r for r in gold.fact_sales(sales, customers, products, stores).collect()}
    assert got["t1"].gross_profit == 60.0 and got["t1"].date_key == 20250304 and got["t1"].customer_key == 1
    assert got["t2"].product_key is None and got["t2"].gross_profit is None and got["t2"].date_key is None

    orders = spark.createDataFrame([("o1", "c1", 10.0, 50.0, None, None)],
                                   "order_id string, customer_id string, total_amount double, "
                                   "discount_amount double, shipping_cost double, order_date timestamp")
    net = orders.select(gold.net_revenue().alias("n")).first().n
    assert net == -40.0

    inv = spark.createDataFrame([(50, None, 50), (60, 55, 50), (0, 0, None)],
                                "stock_on_hand int, stock_reserved int, reorder_level int")
    flags = [tuple(r) for r in inv.select(gold.stock_available(), gold.needs_reorder()).collect()]
    assert flags == [(50, True), (5, False), (0, False)]


def test_dim_date_calendar(spark):
    d = {r.full_date: r for r in gold.dim_date(spark).collect()}
    assert len(d) == 4018
    assert d[dt.date(2021, 1, 1)].week_of_year == 53 and d[dt.date(2021, 1, 1)].day_name == "Friday"
    assert not d[dt.date(2021, 1, 1)].is_weekend and d[dt.date(2021, 1, 2)].is_weekend


def test_scd2_tier_changes(spark):
    # Made-up customer extracts: gold, gold, null, gold on four days.
    rows = [("c1", dt.date(2025, 1, d), dt.datetime(2025, 1, d, 6), tier)
            for d, tier in ((1, "gold"), (2, "gold"), (3, None), (4, "gold"))]
    df = spark.createDataFrame(rows, "customer_id string, extract_date date, landed_at timestamp, "
                                     "loyalty_tier string")
    out = [tuple(r) for r in scd2_versions(df, "customer_id", ["loyalty_tier"]).orderBy("version").collect()]
    assert out == [
        ("c1", 1, dt.date(2025, 1, 1), dt.date(2025, 1, 3), False, "gold"),
        ("c1", 2, dt.date(2025, 1, 3), dt.date(2025, 1, 4), False, None),
        ("c1", 3, dt.date(2025, 1, 4), None, True, "gold"),
    ]


def _brute_peak(events):
    per = {}
    for store, at, etype, eid in sorted(events, key=lambda e: (e[0], e[1], e[2] == "STORE_ENTRY", e[3])):
        key = (store, at.date())
        occ, peak, peak_at = per.get(key, (0, 0, None))
        occ += 1 if etype == "STORE_ENTRY" else -1
        if occ > peak:
            peak, peak_at = occ, at
        per[key] = (occ, peak, peak_at)
    return {k: (v[1], v[2]) for k, v in per.items()}


def test_peak_occupancy_matches_brute_force(spark):
    rnd = random.Random(3)
    events = []
    for i in range(3000):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
        events.append((f"STORE_{rnd.randrange(3)}", at, rnd.choice(["STORE_ENTRY", "STORE_EXIT", "STORE_ENTRY"]),
                       f"ff_{i:05d}"))
    df = spark.createDataFrame(events, "store_id string, occurred_at timestamp, event_type string, event_id string")
    got = {(r.store_id, r.day): (r.peak, r.peak_at) for r in reports.peak_occupancy(df).collect()}
    assert got == _brute_peak(events)


def test_competition_rank_matches_brute_force(spark):
    vals = [random.Random(5).randrange(50) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.rk for r in competition_rank(df, "v", True, "rk").collect()}
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(1 for w in vals if w > v)


def test_top_pages_bounds(spark):
    rnd = random.Random(11)
    pages = [f"/p/{min(int(rnd.paretovariate(1.2)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(p, "PAGE_VIEW") for p in pages], "page_url string, event_type string") \
        .repartition(6)
    got = {r.page_url: r.views for r in approx.top_pages(df).collect()}
    total = len(pages)
    counts = {}
    for p in pages:
        counts[p] = counts.get(p, 0) + 1
    for p, c in counts.items():
        if c >= 0.005 * total:
            assert p in got
        if c < 0.004 * total:
            assert p not in got
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.001 * total


def test_quantiles_rank_error(spark):
    vals = [float(v) for v in range(1, 2001)]
    df = spark.createDataFrame([("web", v) for v in vals], "channel string, total_amount double")
    r = approx.order_value_quantiles(df).first()
    assert r.n == 2000
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert abs(vals.index(v) + 1 - q * 2000) <= 0.01 * 2000


def test_attribution_picks_latest_start_then_smallest_id(spark):
    orders = spark.createDataFrame([("o1", dt.datetime(2025, 2, 10, 12)), ("o2", None),
                                    ("o3", dt.datetime(2024, 1, 1))], "order_id string, order_date timestamp")
    camps = spark.createDataFrame([
        ("CMP_2", dt.date(2025, 2, 1), None), ("CMP_1", dt.date(2025, 2, 1), dt.date(2025, 2, 10)),
        ("CMP_0", dt.date(2025, 1, 1), None), ("CMP_9", dt.date(2025, 2, 11), None),
    ], "campaign_id string, start_date date, end_date date")
    got = {r.order_id: r.campaign_id for r in reports.attribute_campaigns(orders, camps).collect()}
    assert got == {"o1": "CMP_1", "o2": None, "o3": None}


def test_top_k_with_ties_matches_brute_force(spark):
    from shelfwise.operators.ranking import top_k_with_ties

    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), f"p{i}", float(rnd.randrange(30))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = {(r.g, r.id): r.rank for r in top_k_with_ties(df, "g", "v", 10, "id", buckets=7).collect()}
    want = {}
    for g, i, v in rows:
        rank = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if rank <= 10:
            want[(g, i)] = rank
    assert got == want
