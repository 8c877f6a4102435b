"""Readers for raw landed feeds kept as Parquet tables, and unwrapping of paged API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS, ORDERS

PAGE_COLUMNS = ("run_id", "fetched_at", "page", "page_size", "data")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw rows of a feed with its contract columns.  ``orders`` comes from its pages."""
    if feed == ORDERS.name:
        return flatten_order_pages(read_table(spark, root, "order_pages"))
    f = FEEDS[feed]
    return read_table(spark, root, feed).select(*f.raw_columns)


def flatten_order_pages(pages: DataFrame) -> DataFrame:
    """One row per order record of every kept page.

    Each run's pages are read from page 1 in order; reading stops at the first page
    whose ``data`` list is empty or at the first missing page number, so later pages
    (such as a stray repeat of page 1) are ignored, as is a run without page 1.  Null
    list elements give no row.  A run has at most a handful of pages, so the window
    over a run is small.
    """
    by_page = Window.partitionBy("run_id").orderBy("page")
    upto = by_page.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (
        pages.where(F.col("page") >= 1)
        .withColumn("__seq", F.dense_rank().over(by_page))
        .withColumn("__empty_seen", F.max((F.coalesce(F.size("data"), F.lit(0)) <= 0).cast("int")).over(upto))
    )
    kept = marked.where((F.col("page") == F.col("__seq")) & (F.col("__empty_seen") == 0))
    records = kept.select("run_id", "fetched_at", "page", F.explode("data").alias("__r")).where(
        F.col("__r").isNotNull()
    )
    return records.select(*[F.col(f"__r.{c}").cast("string").alias(c) for c in ORDERS.payload],
                          "run_id", "fetched_at", F.col("page").cast("int").alias("page"))


def feed_for_landing_day(df: DataFrame, feed: str, day: date | str) -> DataFrame:
    """Rows of one landing day, selected by the landing folder ``<zone>/<feed>/<day>/``."""
    f = FEEDS[feed]
    folder = f"{f.zone}/{feed}/{day}/"
    return df.where(F.col(f.file).startswith(folder))
