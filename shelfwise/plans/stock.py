"""What happened to the stock between two counts, and which stores can refill each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import utc_date
from shelfwise.operators.merge import latest_per_key
from shelfwise.plans.history import latest_inventory
from shelfwise.plans.lake import Lake

PLACE = ("product_id", "store_id")


def stock_movements(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock count beside the one before it, the units sold in between and the rest that sales don't explain.

    A positive rest came in, a negative one went missing.  Sales lines equal in all columns count once.
    Counts and each day's sales are put on one timeline per product and store, where running totals give
    the units between any two counts; a place has at most two rows a day there, however much it sells.
    """
    counts = latest_per_key(inventory.where("snapshot_date is not null and stock_on_hand is not null").select(*PLACE, "snapshot_date", "stock_on_hand", "landed_at"),
                            [*PLACE, "snapshot_date"], ["landed_at", "stock_on_hand"])
    sold = sales.distinct().where("store_id is not null and transaction_date is not null").groupBy(*PLACE, utc_date("transaction_date").alias("snapshot_date")) \
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    line = counts.drop("landed_at").unionByName(sold, allowMissingColumns=True)
    here = Window.partitionBy(*PLACE).orderBy("snapshot_date")
    until = line.withColumn("units", F.coalesce(F.sum("units").over(here.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
    pairs = until.where("stock_on_hand is not null").select(
        "*", F.lag("snapshot_date").over(here).alias("previous_date"), F.lag("stock_on_hand").over(here).alias("previous_stock"),
        (F.col("units") - F.lag("units").over(here)).alias("units_sold"))
    return pairs.where("previous_date is not null").select(
        *PLACE, "snapshot_date", "stock_on_hand", "previous_date", "previous_stock", "units_sold",
        (F.col("stock_on_hand").cast("bigint") - F.col("previous_stock") + F.col("units_sold")).alias("unexplained"))


def stock_movement_audit(spark: SparkSession, root: str) -> DataFrame:
    """``stock_movements`` of every stock count ever landed."""
    lake = Lake(spark, root)
    return stock_movements(lake.cleaned_all("inventory_snapshot"), lake.silver("sales_transactions"))


def transfers(positions: DataFrame) -> DataFrame:
    """Units to move between stores: who lacks most is filled first, from who can spare most.

    Per product, the needs of all stores are laid end to end on one line, and what others can spare on
    another.  Between two neighbouring ends of either line, one store gives to one other; so the plan
    takes one sort per product instead of a comparison of all its stores.
    """
    level = F.greatest("reorder_level", F.lit(0)).cast("bigint")
    gap = F.when(F.col("needs_reorder"), level - F.col("stock_available")).otherwise(F.col("stock_available") - level)
    known = positions.where("stock_on_hand is not null and reorder_level is not null")
    sides = known.select(*PLACE, "needs_reorder", gap.alias("gap")).where("gap > 0")
    turn = Window.partitionBy("product_id", "needs_reorder").orderBy(F.desc("gap"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.withColumn("end", F.sum("gap").over(turn)).groupBy("product_id", "end").agg(
        F.max(F.when(~F.col("needs_reorder"), F.col("store_id"))).alias("from_store"), F.max(F.when(F.col("needs_reorder"), F.col("store_id"))).alias("to_store"))
    line = Window.partitionBy("product_id").orderBy("end")
    # From the far end backwards, the last store seen is the one whose turn it is.
    back = Window.partitionBy("product_id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    parts = ends.select("product_id", F.last("from_store", ignorenulls=True).over(back).alias("from_store"), F.last("to_store", ignorenulls=True).over(back).alias("to_store"),
                        (F.col("end") - F.lag("end", 1, 0).over(line)).alias("units"))
    return parts.where("from_store is not null and to_store is not null")


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """``transfers`` between the latest stock positions."""
    return transfers(latest_inventory(Lake(spark, root).cleaned_all("inventory_snapshot")))
