"""Stock movements, transfers, purchase journeys, subtotals, business rules and repurchase probabilities."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from oracle import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.functions.parsing import utc_date
from shelfwise.plans import cube, journeys, planning_sql, rules, stock
from shelfwise.plans.lake import Lake

CASES = {
    "stock_movements": (stock.stock_movement_audit, planning_sql.STOCK_MOVEMENTS_SQL),
    "stock_transfers": (stock.stock_transfer_plan, planning_sql.STOCK_TRANSFERS_SQL),
    "purchase_journeys": (journeys.purchase_journeys, planning_sql.PURCHASE_JOURNEYS_SQL),
    "sales_cube": (cube.sales_cube, planning_sql.SALES_CUBE_SQL),
    "business_rules": (rules.business_rule_report, planning_sql.BUSINESS_RULES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    got, want = rows_of_spark(CASES[name][0](spark, root)), rows_of_duck(duck(root), CASES[name][1])
    assert got == want and got, diff(got, want)


def test_transfers_equal_filling_store_by_store(spark):
    rng = random.Random(8)
    rows = [(f"p{p}", f"s{s}", rng.choice([None, *range(9)]), rng.choice([None, *range(-2, 9)])) for p in range(60) for s in range(rng.randrange(1, 9))]
    want = []
    for product in {r[0] for r in rows}:
        own = [(s, n, max(level, 0), n <= level) for p, s, n, level in rows if p == product and n is not None and level is not None]
        lack = sorted([-(level - n), s] for s, n, level, needs in own if needs and level > n)
        spare = sorted([-(n - level), s] for s, n, level, needs in own if not needs and n > level)
        while lack and spare:
            units = min(-lack[0][0], -spare[0][0])
            want.append((product, spare[0][1], lack[0][1], units))
            for side in (lack, spare):
                side[0][0] += units
                if side[0][0] == 0:
                    side.pop(0)
    table = spark.createDataFrame(rows, "product_id string, store_id string, stock_on_hand int, reorder_level int") \
        .select("*", F.coalesce("stock_on_hand", F.lit(0)).alias("stock_available"), F.coalesce(F.expr("stock_on_hand <= reorder_level"), F.lit(False)).alias("needs_reorder"))
    assert Counter(map(tuple, stock.transfers(table).collect())) == Counter(want) and want


def test_probabilities_beat_a_constant_and_ignore_the_future(spark, sf001):
    sales = Lake(spark, sf001).silver("sales_transactions").where("customer_id is not null and transaction_date is not null and quantity > 0")
    bought = spark.createDataFrame(sales.select("customer_id", utc_date("transaction_date").alias("day")).distinct().collect(), "customer_id string, day date")
    predicted = journeys.repurchase(bought)
    error = journeys.repurchase_error(predicted, bought).first()
    assert error.error < error.constant_error
    later = bought.where(F.col("day") < F.lit(journeys.CUTOFF)).unionByName(spark.createDataFrame([("new", journeys.CUTOFF + timedelta(1))], bought.schema))
    assert Counter(map(tuple, journeys.repurchase(later).collect())) == Counter(map(tuple, predicted.collect()))
    assert predicted.where("probability is null or probability < 0 or probability > 1").count() == 0
    one = spark.createDataFrame([("a", date(2025, 5, 20))], bought.schema)
    assert journeys.repurchase(one).first().probability == 0.5 and journeys.repurchase(one.limit(0)).count() == 0


def test_sales_cube_counts_orders_without_shuffling_every_level(spark):
    lines = spark.createDataFrame(
        [(None, "web", "toys", "NL", "o1", "c1", 1, 2.0, 1.0), (None, "web", "books", "NL", "o1", "c1", 1, 2.0, 1.0), (None, None, "toys", None, "o2", None, 1, 2.0, 1.0)],
        "month date, channel string, category string, country string, order_id string, customer string, quantity int, total_price double, gross_profit double")
    cubed = cube.subtotals(lines)
    got = {(r.split_by, r.channel, r.category): (r.orders, r.customers) for r in cubed.collect() if r.split_by in ("", "channel", "category")}
    assert got == {("", None, None): (2, 1), ("channel", "web", None): (1, 1), ("channel", None, None): (1, 0),
                   ("category", None, "toys"): (2, 1), ("category", None, "books"): (1, 1)}
    # Only the sums, which are few rows, are expanded to all levels before a shuffle.
    assert cubed._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
