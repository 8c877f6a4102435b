"""Sales totals at every level of subtotals, stored for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import CENTS, exact
from shelfwise.functions.parsing import utc_date
from shelfwise.operators.merge import spread_null_key
from shelfwise.plans.build import publish
from shelfwise.plans.gold import current_members
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import as_table, new_run_folder

SPLITS = ("month", "channel", "category", "country")


def _at_level(level: int) -> Column:
    """``SPLITS`` at a level numbered as by ``grouping_id``: a set bit, the first column's highest, makes a column null."""
    kept = (F.when(F.lit(not level >> (len(SPLITS) - 1 - k) & 1), F.col(c)).alias(c) for k, c in enumerate(SPLITS))
    return F.struct(F.lit(level).cast("bigint").alias("level"), *kept)


def subtotals(lines: DataFrame) -> DataFrame:
    """All measures for each subset of ``SPLITS`` and each combination of their values (null is one).

    ``lines`` has the four columns, order_id, customer, quantity, total_price and gross_profit.  Sums are built
    up from the finest level.  For distinct orders and customers, all rows of one are brought together once; there
    they are multiplied by the 16 levels and made distinct, and only counts are shuffled again.
    """
    sums = ("lines", "units", "revenue", "gross_profit")
    finest = lines.groupBy(*SPLITS).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                                        F.sum(F.col("total_price").cast(CENTS)).alias("revenue"), F.sum(exact("gross_profit").cast(CENTS)).alias("gross_profit"))
    parts = [finest.cube(*SPLITS).agg(F.grouping_id().alias("level"), *(F.sum(c).alias(c) for c in sums))]
    for of, name in (("order_id", "orders"), ("customer", "customers")):
        members = lines.where(F.col(of).isNotNull()).select(*SPLITS, of).repartition(of).distinct()
        at_levels = members.select(of, F.explode(F.array(*(_at_level(k) for k in range(1 << len(SPLITS))))).alias("at")).select(of, "at.*")
        parts.append(at_levels.distinct().groupBy("level", *SPLITS).agg(F.count(F.lit(1)).alias(name)))
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    total = every.groupBy("level", *SPLITS).agg(*(F.max(c).alias(c) for c in (*sums, "orders", "customers"))).where("lines is not null")
    names = [F.when(F.col("level").bitwiseAND(F.lit(1 << (len(SPLITS) - 1 - k))) == 0, F.lit(c)) for k, c in enumerate(SPLITS)]
    none = F.lit(0).cast("bigint")
    return total.select(F.concat_ws(",", *names).alias("split_by"), *SPLITS, "lines", F.coalesce("orders", none).alias("orders"),
                        F.coalesce("customers", none).alias("customers"), "units", F.col("revenue").cast("double"), F.col("gross_profit").cast("double"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """``subtotals`` of all sales lines, with the category of their product and the country of their customer."""
    lake = Lake(spark, root)
    people = current_members(lake.silver("customer_master"), "customer_id").select(F.col("customer_id").alias("customer"), "country")
    sales = lake.costed_sales("category").withColumn("probe", spread_null_key("customer_id", "transaction_id"))
    lines = sales.join(people, F.col("probe") == F.col("customer"), "left").select(
        F.trunc(utc_date("transaction_date"), "month").alias("month"), "channel", "category", "country", "order_id", "customer", "quantity", "total_price", "gross_profit")
    return publish(subtotals(as_table(lines, "cube_lines")), new_run_folder(spark, "cube"), "gold", "sales_cube")
