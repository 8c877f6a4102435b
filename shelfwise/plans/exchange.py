"""Jobs that move feed rows in and out of the landing zone and the event broker format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwise.contracts import EVENT_FEEDS, FEEDS
from shelfwise.plans.lake import Lake
from shelfwise.sources import landing
from shelfwise.sources.raw import feed_for_landing_day, flatten_order_pages, read_table
from shelfwise.sources.workspace import new_run_folder


def land_all_feeds(spark: SparkSession, root: str, landing_root: str) -> DataFrame:
    lake = Lake(spark, root)
    return landing.land_feed_files(spark, {feed: lake.raw(feed) for feed in FEEDS}, landing_root)


def land_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every feed's rows as landing files in a fresh folder; report rows per feed and day."""
    return land_all_feeds(spark, root, new_run_folder(spark, "landing"))


def event_messages(lake: Lake) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [landing.encode_events(lake.raw(feed), FEEDS[feed]) for feed in EVENT_FEEDS])


def event_message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every event as its broker message: feed, event_id and the JSON text."""
    return event_messages(Lake(spark, root))


def order_pages_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per order record of every kept API page, with its run, fetch time and page."""
    return flatten_order_pages(read_table(spark, root, "order_pages"))


def sales_for_landing_day(spark: SparkSession, root: str, day: str = "2025-03-04") -> DataFrame:
    """The rows one daily sales load reads: those landed in the day's folder."""
    return feed_for_landing_day(Lake(spark, root).raw("sales_transactions"), "sales_transactions", day)
