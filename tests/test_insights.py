"""Jobs on people, baskets, forecasts, visitors, landed fields and stalled orders."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import diff, rows_of_spark
from shelfwise.operators import pairs
from shelfwise.operators.components import connected_components
from shelfwise.plans import forecast, visitors
from shelfwise.plans.lake import Lake


# People ------------------------------------------------------------------------------
def test_components_of_chains_stars_and_rings_equal_union_find(spark):
    chain = [(f"c{k:03d}", f"c{k + 1:03d}") for k in range(70)]
    star = [("s999", f"s{k:03d}") for k in range(40)]
    ring = [(f"r{k}", f"r{(k + 1) % 5}") for k in range(5)]
    links = [*chain[::-1], *star, *ring, ring[0], ("alone", "alone"), (None, "x"), ("y", None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a and b and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()
    assert Counter((r.node, r.component) for r in got) == Counter((x, find(x)) for x in parent)


# Baskets -----------------------------------------------------------------------------
def test_every_pair_of_a_large_group_counts(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SLICE", 4)  # the large group is spread over many keys
    groups = {"big": range(30), "small": (1, 2), "one": (5,), "none": ()}
    members = spark.createDataFrame([(g, f"p{k}") for g, items in groups.items() for k in items], "g string, item string")
    want = Counter(p for items in groups.values() for p in itertools.combinations(sorted(f"p{k}" for k in items), 2))
    assert {(r.a, r.b): r.together for r in pairs.pairs_in_groups(members, "g", "item").collect()} == want


# Forecast ----------------------------------------------------------------------------
def test_forecast_beats_the_naive_one_and_knows_no_future(spark, sf001):
    demand = forecast.daily_demand(Lake(spark, sf001).silver("sales_transactions"))
    predicted = forecast.forecast(demand)
    error = forecast.forecast_error(predicted, demand).first()
    assert error.error <= error.naive_error
    past = demand.where(F.col("day") < F.lit(forecast.START))
    other = past.unionByName(demand.where(F.col("day") >= F.lit(forecast.START)).withColumn("units", F.col("units") * 100))
    assert rows_of_spark(forecast.forecast(other)) == rows_of_spark(predicted)
    assert predicted.count() == past.select("product_id").distinct().count() * forecast.HORIZON
    assert predicted.where("forecast_units is null or forecast_units < 0").count() == 0


# Visitors ----------------------------------------------------------------------------
def test_trailing_visitors_are_near_exact(spark, sf001):
    got = {r.day: r for r in visitors.trailing_unique_visitors(spark, sf001).collect()}
    clicks = Lake(spark, sf001).silver("clickstream").where("occurred_at is not null").select("occurred_at", "session_id", "user_id").collect()
    by_day = {}
    for r in clicks:
        by_day.setdefault(r.occurred_at.date(), []).append(r)
    assert set(got) == set(by_day)
    for day, row in got.items():
        for days in visitors.WINDOWS:
            seen = [r for k in range(days) for r in by_day.get(day - dt.timedelta(k), [])]
            for name, exact in (("sessions", len({r.session_id for r in seen})), ("users", len({r.user_id for r in seen} - {None}))):
                assert abs(row[f"{name}_{days}d"] - exact) <= (0 if exact < 100 else 0.05 * exact)


def test_late_clicks_change_only_their_own_days(spark, tmp_path):
    def clicks(*rows):
        return spark.createDataFrame([(dt.datetime(2025, 1, d, 12), s, u) for d, s, u in rows], "occurred_at timestamp, session_id string, user_id string")

    path = f"{tmp_path}/days"
    assert visitors.stored_days(spark, path).count() == 0
    visitors.add_clicks(spark, clicks((1, "a", None), (2, "b", "u"), (3, "a", "u")), path)
    files = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("day=")}
    for _ in range(2):  # loading again changes no count
        visitors.add_clicks(spark, clicks((2, "c", "v"), (2, "b", "u")), path)
    assert sorted(os.listdir(f"{path}/day=2025-01-01")) == files["day=2025-01-01"] and sorted(os.listdir(f"{path}/day=2025-01-02")) != files["day=2025-01-02"]
    days = visitors.stored_days(spark, path)
    assert tuple(visitors.visitors_between(days, dt.date(2025, 1, 1), dt.date(2025, 1, 3)).first()) == (3, 2)
    assert tuple(visitors.visitors_between(days, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).first()) == (1, 0)
    assert tuple(visitors.visitors_between(days, dt.date(2024, 1, 1), dt.date(2024, 1, 1)).first()) == (0, 0)
