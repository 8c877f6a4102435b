"""A lazily built view of every layer over one folder of raw feed tables.

``Lake(spark, root)`` reads the raw tables under ``root`` and derives bronze, silver,
dimensions and facts on demand.  Nothing is computed until an action runs; each layer
is built once per ``Lake`` object and shared by whatever is derived from it, so a
report reading two facts plans one scan per raw table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import gold
from shelfwise.plans.layers import bronze, clean_all_rows, silver
from shelfwise.sources.raw import read_feed, read_table
from shelfwise.sources.workspace import as_table


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}
        self._bronze: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}

    # Layers -------------------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        if feed not in self._raw:
            self._raw[feed] = read_feed(self.spark, self.root, feed)
        return self._raw[feed]

    def store_raw(self, feed: str) -> None:
        """Write a feed's raw rows once, for all that reads them from here on."""
        self._raw[feed] = as_table(self.raw(feed), "raw")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def bronze(self, feed: str) -> DataFrame:
        if feed not in self._bronze:
            self._bronze[feed] = bronze(self.raw(feed), feed)
        return self._bronze[feed]

    def silver(self, feed: str) -> DataFrame:
        if feed not in self._silver:
            self._silver[feed] = silver(self.bronze(feed), feed)
        return self._silver[feed]

    def cleaned_all(self, feed: str) -> DataFrame:
        """Every raw row cleaned as silver does, without the insert-only merge."""
        return clean_all_rows(self.raw(feed), feed)

    # Dimensions ---------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver("customer_master"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver("product_catalog"))

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.silver("inventory_snapshot"))

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return gold.dim_campaign(self.silver("campaigns"))

    def prepare(self, *names: str) -> None:
        """Build several dimensions at once.

        Each dimension materialises its members when built; independent builds are
        submitted together so Spark can run their jobs side by side.
        """
        with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
            list(pool.map(lambda n: getattr(self, n), names))

    # Facts --------------------------------------------------------------
    def costed_sales(self, *take: str) -> DataFrame:
        """Silver sales lines with gross profit and the columns ``take`` of their product; no keys are made."""
        products = gold.current_members(self.silver("product_catalog"), "product_id")
        return gold.costed_sales(self.silver("sales_transactions"), products, *take)

    @cached_property
    def fact_sales(self) -> DataFrame:
        self.prepare("dim_customer", "dim_product", "dim_store")
        return gold.fact_sales(self.silver("sales_transactions"), self.dim_customer, self.dim_product,
                               self.dim_store)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.silver("orders"), self.dim_customer)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        self.prepare("dim_product", "dim_store")
        return gold.fact_inventory(self.silver("inventory_snapshot"), self.dim_product, self.dim_store)

    @cached_property
    def fact_clickstream(self) -> DataFrame:
        return gold.fact_clickstream(self.silver("clickstream"), self.dim_product)

    @cached_property
    def fact_footfall(self) -> DataFrame:
        return gold.fact_footfall(self.silver("footfall"), self.dim_store)

