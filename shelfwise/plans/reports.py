"""Business reports over the cleaned layers.

Each ``<report>(spark, root)`` builds its inputs with :class:`~shelfwise.plans.lake.Lake`
and hands them to a pure DataFrame function of the same purpose, which tests can
call on hand-made rows.  Event feeds are redelivered, so reports over events count
each event once, by its first-landed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.contracts import EVENT_TYPE_STATUS
from shelfwise.functions.money import ratio, sum_cents
from shelfwise.functions.parsing import month_start, utc_date
from shelfwise.operators.merge import first_copy_per_event, with_scalars
from shelfwise.operators.ranking import competition_rank, top_k_with_ties
from shelfwise.plans.gold import net_revenue
from shelfwise.plans.lake import Lake
from shelfwise.sources.workspace import checkpointed

_MICROS_PER_HOUR = 3_600_000_000


def _events(lake: Lake, feed: str) -> DataFrame:
    return first_copy_per_event(lake.silver(feed))


# Order lifecycle -----------------------------------------------------------------
def implied_status(event_type):
    """The status an order event's type implies; null for an unknown type."""
    expr = None
    for t, s in EVENT_TYPE_STATUS.items():
        expr = (F.when(event_type == t, F.lit(s)) if expr is None else expr.when(event_type == t, F.lit(s)))
    return expr


def current_status(events: DataFrame) -> DataFrame:
    """Latest status per order: greatest occurred_at (nulls lowest), then greatest event_id."""
    latest = F.max_by(F.struct("status", "event_type", "occurred_at"),
                      F.struct(F.col("occurred_at").isNotNull(), "occurred_at", "event_id"))
    per_order = events.groupBy("order_id").agg(
        latest.alias("__l"), F.count(F.lit(1)).alias("events")
    )
    status, etype = F.col("__l.status"), F.col("__l.event_type")
    implied = implied_status(etype)
    return per_order.select(
        "order_id", status.alias("status"), etype.alias("event_type"),
        F.col("__l.occurred_at").alias("last_event_at"), "events",
        F.when(status.isNotNull() & implied.isNotNull(), status != implied).alias("contradicts"),
    )


def order_current_status(spark: SparkSession, root: str) -> DataFrame:
    return current_status(_events(Lake(spark, root), "order_events"))


def fulfilment_times(events: DataFrame) -> DataFrame:
    timed = events.where(F.col("occurred_at").isNotNull())

    def first_of(t):
        return F.min(F.when(F.col("event_type") == t, F.col("occurred_at")))

    shipping = F.when(F.col("event_type") == "ORDER_SHIPPED", F.struct("occurred_at", "event_id", "carrier"))
    per_order = timed.groupBy("order_id").agg(
        first_of("ORDER_PLACED").alias("placed_at"), first_of("ORDER_SHIPPED").alias("shipped_at"),
        first_of("ORDER_DELIVERED").alias("delivered_at"), first_of("ORDER_CANCELLED").alias("cancelled_at"),
        F.min(shipping).alias("__ship"),
    )

    def hours(a, b):
        return (F.unix_micros(F.col(a)) - F.unix_micros(F.col(b))) / F.lit(float(_MICROS_PER_HOUR))

    return per_order.select(
        "order_id", "placed_at", "shipped_at", "delivered_at", "cancelled_at",
        hours("shipped_at", "placed_at").alias("hours_to_ship"),
        hours("delivered_at", "placed_at").alias("hours_to_deliver"),
        F.trim(F.col("__ship.carrier")).alias("carrier"),
    )


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_times(_events(Lake(spark, root), "order_events"))


# Campaigns -----------------------------------------------------------------------
def attribute_campaigns(orders: DataFrame, campaigns: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give each order the covering campaign that started last (ties: smallest id).

    A range join of every order to every campaign would grow with orders x campaigns.
    Instead the distinct order dates (bounded by the calendar) are matched to campaigns by
    range, one campaign is picked per date, and the pick is joined back to the orders on
    the date.  A campaign without a start date covers nothing.  ``carry`` names extra order
    columns to keep.
    """
    dated = orders.select("order_id", "order_date", *carry).withColumn("__day", utc_date("order_date"))
    days = dated.select("__day").where(F.col("__day").isNotNull()).distinct()
    started = campaigns.select("campaign_id", "start_date", "end_date").where(F.col("start_date").isNotNull())
    covered = days.join(started, (F.col("start_date") <= F.col("__day")) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("__day"))))
    # Latest start first, then the smallest id: the least (-start, id).
    pick = covered.groupBy("__day").agg(
        F.min_by(F.struct("campaign_id", "start_date"),
                 F.struct(-F.unix_date("start_date"), F.col("campaign_id"))).alias("__c"),
    ).select("__day", F.col("__c.campaign_id").alias("campaign_id"),
             F.col("__c.start_date").alias("campaign_start"))
    # One row per order day: bounded by the calendar, so it is broadcast.
    return dated.join(F.broadcast(pick), "__day", "left").select("order_id", "order_date", "campaign_id",
                                                                  "campaign_start", *carry)


def order_campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return attribute_campaigns(lake.silver("orders"), lake.dim_campaign)


def campaign_results(campaigns: DataFrame, attributed: DataFrame) -> DataFrame:
    """Attributed orders, their net revenue and revenue per budget unit, per campaign.

    ``attributed`` holds one row per order row with its ``campaign_id`` and ``net_revenue``.
    """
    per_campaign = attributed.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"), sum_cents("net_revenue").alias("net_revenue"))
    out = campaigns.select("campaign_id", "channel", "budget").join(per_campaign, "campaign_id", "left")
    return out.select(
        "campaign_id", "channel", "budget", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "net_revenue", ratio(F.col("net_revenue"), F.col("budget")).alias("revenue_per_budget"),
    )


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    orders = lake.silver("orders").withColumn("net_revenue", net_revenue())
    return campaign_results(lake.dim_campaign, attribute_campaigns(orders, lake.dim_campaign, ("net_revenue",)))


# Clickstream ---------------------------------------------------------------------
def sessions_summary(clicks: DataFrame) -> DataFrame:
    def n_type(t):
        return F.count_if(F.col("event_type") == t)

    per = clicks.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("occurred_at").alias("session_start"), F.max("occurred_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        n_type("PAGE_VIEW").alias("page_views"), n_type("PRODUCT_CLICK").alias("product_clicks"),
        n_type("ADD_TO_CART").alias("add_to_carts"), n_type("SEARCH").alias("searches"),
        F.count_distinct("product_id").alias("distinct_products"),
    )
    # Whole seconds between the two times (each truncated to its second).
    duration = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return per.select(
        "session_id", "user_id", "session_start", "session_end", duration.alias("duration_seconds"),
        "events", "page_views", "product_clicks", "add_to_carts", "searches", "distinct_products",
    )


def session_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return sessions_summary(_events(Lake(spark, root), "clickstream"))


def funnel(clicks: DataFrame) -> DataFrame:
    """Sessions per day and device that viewed, clicked a product and added to cart."""
    timed = clicks.where(F.col("occurred_at").isNotNull())
    per_session = timed.groupBy("session_id").agg(
        F.min_by(F.struct("occurred_at", "device_type"), F.struct("occurred_at", "event_id")).alias("__first"),
        F.max((F.col("event_type") == "PAGE_VIEW").cast("int")).alias("__v"),
        F.max((F.col("event_type") == "PRODUCT_CLICK").cast("int")).alias("__c"),
        F.max((F.col("event_type") == "ADD_TO_CART").cast("int")).alias("__a"),
    )
    per_day = per_session.groupBy(
        utc_date("__first.occurred_at").alias("day"),
        F.coalesce(F.col("__first.device_type"), F.lit("unknown")).alias("device_type"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("__v").cast("bigint").alias("viewed"),
        F.sum("__c").cast("bigint").alias("clicked"), F.sum("__a").cast("bigint").alias("carted"),
    )
    return per_day.withColumn("cart_rate", ratio(F.col("carted"), F.col("sessions")))


def clickstream_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel(_events(Lake(spark, root), "clickstream"))


def interest_vs_sales(products: DataFrame, clicks: DataFrame, sales: DataFrame) -> DataFrame:
    interest = clicks.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(F.col("event_type") == "PRODUCT_CLICK").alias("clicks"),
        F.count_if(F.col("event_type") == "ADD_TO_CART").alias("add_to_carts"),
    )
    sold = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"))
    out = products.select("product_id", "category").join(interest, "product_id", "left") \
        .join(sold, "product_id", "left")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    clicks_n = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return out.select(
        "product_id", "category", clicks_n.alias("clicks"),
        F.coalesce("add_to_carts", F.lit(0)).cast("bigint").alias("add_to_carts"), units.alias("units_sold"),
        F.when(units > 0, clicks_n / units).alias("clicks_per_unit"),
    )


def product_interest_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return interest_vs_sales(lake.dim_product, _events(lake, "clickstream"), lake.silver("sales_transactions"))


# Stores ----------------------------------------------------------------------------
def _door_events(footfall: DataFrame) -> DataFrame:
    return footfall.where(F.col("event_type").isin("STORE_ENTRY", "STORE_EXIT")
                          & F.col("occurred_at").isNotNull())


def hourly_flow(footfall: DataFrame) -> DataFrame:
    """Entries and exits per store and UTC hour, with the running net through each day."""
    hour = F.window("occurred_at", "1 hour").start
    per_hour = _door_events(footfall).groupBy("store_id", hour.alias("window_start")).agg(
        F.count_if(F.col("event_type") == "STORE_ENTRY").alias("entries"),
        F.count_if(F.col("event_type") == "STORE_EXIT").alias("exits"),
    ).withColumn("net", F.col("entries") - F.col("exits"))
    # At most 24 rows per store and day, so this window's groups are small.
    day = Window.partitionBy("store_id", utc_date("window_start")).orderBy("window_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.withColumn("running_net", F.sum("net").over(day)).select(
        "store_id", "window_start", "entries", "exits", "net", "running_net")


def store_flow(spark: SparkSession, root: str) -> DataFrame:
    return hourly_flow(_events(Lake(spark, root), "footfall"))


def peak_occupancy(footfall: DataFrame) -> DataFrame:
    """Highest occupancy per store and UTC day and when it was first reached.

    A running count over a whole store-day would put a busy store's day in one task.
    Instead the scan is done in two levels: inside each hour (a bounded group) the
    running count and its first maximum are found; then per store-day the 24 hourly
    nets give each hour's starting occupancy, and the day's peak is the largest
    hour start plus in-hour maximum.
    """
    ev = _door_events(footfall).select(
        "store_id", "occurred_at", "event_id",
        F.when(F.col("event_type") == "STORE_ENTRY", 1).otherwise(-1).alias("__d"),
        utc_date("occurred_at").alias("day"),
        F.window("occurred_at", "1 hour").start.alias("__hour"),
    )
    # Exits before entries at equal times, then by event id.
    order = [F.col("occurred_at"), F.col("__d"), F.col("event_id")]
    in_hour = Window.partitionBy("store_id", "__hour").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ev.withColumn("__run", F.sum("__d").over(in_hour))
    per_hour = running.groupBy("store_id", "day", "__hour").agg(
        F.sum("__d").alias("__net"),
        F.max_by(F.struct("__run", F.col("occurred_at").alias("__at")),
                 F.struct(F.col("__run"), -F.unix_micros("occurred_at"))).alias("__top"),
    )
    before = Window.partitionBy("store_id", "day").orderBy("__hour") \
        .rowsBetween(Window.unboundedPreceding, -1)
    hours = per_hour.withColumn("__start", F.coalesce(F.sum("__net").over(before), F.lit(0)))
    cand = hours.select("store_id", "day", (F.col("__start") + F.col("__top.__run")).alias("__peak"),
                        F.col("__top.__at").alias("__at"))
    per_day = cand.groupBy("store_id", "day").agg(
        F.max_by(F.struct("__peak", "__at"), F.struct(F.col("__peak"), -F.unix_micros("__at"))).alias("__p"))
    peak = F.greatest(F.col("__p.__peak"), F.lit(0)).cast("bigint")
    return per_day.select("store_id", "day", peak.alias("peak"),
                          F.when(peak > 0, F.col("__p.__at")).alias("peak_at"))


def store_peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return peak_occupancy(_events(Lake(spark, root), "footfall"))


def visit_conversion(footfall: DataFrame, sales: DataFrame) -> DataFrame:
    entries = footfall.where((F.col("event_type") == "STORE_ENTRY") & F.col("occurred_at").isNotNull()) \
        .groupBy("store_id", utc_date("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("entries"))
    purchases = sales.where((F.col("channel") == "in_store") & F.col("store_id").isNotNull()
                            & F.col("transaction_date").isNotNull()) \
        .groupBy("store_id", utc_date("transaction_date").alias("day")) \
        .agg(F.count_distinct("order_id").alias("purchases"))
    both = entries.join(purchases, ["store_id", "day"], "full")
    e = F.coalesce("entries", F.lit(0)).cast("bigint")
    p = F.coalesce("purchases", F.lit(0)).cast("bigint")
    return both.select("store_id", "day", e.alias("entries"), p.alias("purchases"),
                       F.when(e > 0, p / e).alias("conversion"))


def footfall_sales_conversion(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return visit_conversion(_events(lake, "footfall"), lake.silver("sales_transactions"))


def store_day_revenue(sales: DataFrame) -> DataFrame:
    per = sales.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "store_id", utc_date("transaction_date").alias("sale_date")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
          sum_cents("total_price").alias("revenue"))
    # One group per day: bounded by the number of stores.
    day = Window.partitionBy("sale_date").orderBy(F.col("revenue").desc_nulls_last())
    return per.withColumn("day_rank", F.rank().over(day).cast("int"))


def daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return store_day_revenue(Lake(spark, root).silver("sales_transactions"))


# Products ------------------------------------------------------------------------
def category_margin(sales_with_category: DataFrame) -> DataFrame:
    day = utc_date("transaction_date")
    per = sales_with_category.groupBy("category", F.year(day).alias("transaction_year"), F.month(day).alias("transaction_month")).agg(
        sum_cents("total_price").alias("revenue"), sum_cents("gross_profit").alias("gross_profit"),
        sum_cents(F.when(F.col("gross_profit").isNotNull(), F.col("total_price"))).alias("costed_revenue"),
    )
    return per.withColumn("margin_pct", F.when(F.col("costed_revenue") != 0,
                                               F.lit(100.0) * F.col("gross_profit") / F.col("costed_revenue")))


def monthly_category_margin(spark: SparkSession, root: str) -> DataFrame:
    return category_margin(Lake(spark, root).costed_sales("category"))


def top_products(sales_with_category: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue per category, ties at the cut-off kept.

    Lines of unknown products (which have no name) don't count.
    """
    per = sales_with_category.where(F.col("product_name").isNotNull()).groupBy(
        "category", "product_id", "product_name"
    ).agg(sum_cents("total_price").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    ranked = top_k_with_ties(per.where(F.col("revenue").isNotNull()), "category", "revenue", n, "product_id")
    return ranked.select("category", "product_id", "product_name", "revenue", "units", "rank")


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return top_products(Lake(spark, root).costed_sales("product_name", "category"))


# Customers -----------------------------------------------------------------------
def customer_view(customers: DataFrame, sales: DataFrame, orders: DataFrame, footfall: DataFrame) -> DataFrame:
    """One row per customer: store and online spend, API orders and store visits."""
    s = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_lines"), sum_cents("total_price").alias("sales_spend"),
        F.max("transaction_date").alias("__last_sale"))
    # Net revenue follows the order fact's rule, row for row over silver orders.
    o = orders.withColumn("net_revenue", net_revenue()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("api_orders"), sum_cents("net_revenue").alias("order_net_revenue"),
        F.max("order_date").alias("__last_order"))
    v = footfall.where((F.col("event_type") == "STORE_ENTRY") & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("store_visits"))
    out = customers.select("customer_id", "full_name", "loyalty_tier") \
        .join(s, "customer_id", "left").join(o, "customer_id", "left").join(v, "customer_id", "left")
    return out.select(
        "customer_id", "full_name", "loyalty_tier",
        F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines"), "sales_spend",
        F.coalesce("api_orders", F.lit(0)).cast("bigint").alias("api_orders"), "order_net_revenue",
        F.coalesce("store_visits", F.lit(0)).cast("bigint").alias("store_visits"),
        F.greatest("__last_sale", "__last_order").alias("last_purchase_at"),
    )


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customer_view(lake.dim_customer, lake.silver("sales_transactions"), lake.silver("orders"),
                         _events(lake, "footfall"))


def rfm_scores(sales: DataFrame, reference_day: str = "2025-07-01") -> DataFrame:
    per = sales.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()) \
        .groupBy("customer_id").agg(
            F.max(utc_date("transaction_date")).alias("__last"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(sum_cents("total_price"), F.lit(0.0)).alias("monetary"))
    # One row per customer, read by the three ranks and the final join: materialised once.
    per = checkpointed(
        per.withColumn("recency_days", F.datediff(F.lit(reference_day).cast("date"), "__last").cast("int")))
    # Scores need global ranks over all customers; competition_rank ranks a histogram
    # of distinct values with range partitions, so no single task sorts every customer.
    total = per.agg(F.count(F.lit(1)).alias("__N"))
    out = per
    for col, desc in (("recency_days", True), ("frequency", False), ("monetary", False)):
        out = competition_rank(out, col, desc, f"__r_{col}")
    out = with_scalars(out, total)

    def to_score(r):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.col("__N"))).cast("int")

    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      to_score("__r_recency_days").alias("r_score"), to_score("__r_frequency").alias("f_score"),
                      to_score("__r_monetary").alias("m_score"))


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(Lake(spark, root).silver("sales_transactions"))


def cohort_retention(customers: DataFrame, sales: DataFrame, last_month: str = "2025-06-01") -> DataFrame:
    cust = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", month_start("registration_date").alias("cohort"))
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = sales.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "customer_id", month_start(utc_date("transaction_date")).alias("__m")).distinct()
    active = cust.join(bought, "customer_id").where(F.col("__m") >= F.col("cohort")) \
        .groupBy("cohort", F.months_between("__m", "cohort").cast("int").alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active"))
    end = F.lit(last_month).cast("date")
    span = F.months_between(end, "cohort").cast("int")
    grid = sizes.withColumn("month_offset", F.explode(F.when(span >= 0, F.sequence(F.lit(0), span))))
    out = grid.join(active, ["cohort", "month_offset"], "left")
    a = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select("cohort", F.col("month_offset").cast("int"), F.col("cohort_size").cast("bigint"),
                      a.alias("active"), (a / F.col("cohort_size")).alias("retention"))


def registration_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return cohort_retention(lake.dim_customer, lake.silver("sales_transactions"))
