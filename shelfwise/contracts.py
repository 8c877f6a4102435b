"""Executable data contracts for the nine retail feeds.

Each :class:`Feed` states what a landed feed looks like and how the layers treat it:
the payload fields in landing order, the insert-only merge key, the fields the
silver cleaner requires, the extra fields the published contract requires, the
codes to normalise and the typed fields.  Every raw payload field arrives as text;
typing happens in silver through :mod:`shelfwise.functions.parsing`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Type names understood by shelfwise.functions.parsing.parse_as.
INT, DOUBLE, TIMESTAMP, DATE, BOOLEAN = "int", "double", "timestamp", "date", "boolean"


@dataclass(frozen=True)
class Feed:
    name: str
    zone: str  # 'batch' (CSV), 'api' or 'events' (JSON lines)
    payload: tuple[str, ...]  # payload fields in the order the source emits them
    key: tuple[str, ...]  # insert-only merge key
    required: tuple[str, ...]  # raw fields that must be non-null to reach silver
    silver_columns: tuple[str, ...]  # silver output order, audit columns included
    types: dict[str, str] = field(default_factory=dict)
    lower: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    contract_extra_required: tuple[str, ...] = ()  # required by contract, not by silver
    passthrough: tuple[str, ...] = ()  # already-typed landing columns kept in bronze
    arrival: str = "landed_at"  # when a row arrived
    file: str = "source_file"  # the load unit (a landed file, or an API run)
    time_field: str | None = None  # business time used by freshness checks

    @property
    def contract_required(self) -> tuple[str, ...]:
        return self.required + tuple(c for c in self.contract_extra_required if c not in self.required)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.payload + self.passthrough + (self.arrival, self.file)

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        return self.raw_columns + ("_ingestion_date",)


SALES = Feed(
    name="sales_transactions",
    zone="batch",
    payload=("transaction_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
             "total_price", "transaction_date", "store_id", "channel"),
    key=("transaction_id",),
    required=("transaction_id", "product_id", "quantity", "unit_price", "channel"),
    contract_extra_required=("order_id", "total_price", "transaction_date"),
    silver_columns=("transaction_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
                    "total_price", "channel", "store_id", "transaction_date", "landed_at", "_ingestion_date"),
    types={"quantity": INT, "unit_price": DOUBLE, "total_price": DOUBLE, "transaction_date": TIMESTAMP},
    lower=("channel",),
    time_field="transaction_date",
)

CUSTOMERS = Feed(
    name="customer_master",
    zone="batch",
    payload=("customer_id", "first_name", "last_name", "email", "phone_number", "gender", "birth_date",
             "loyalty_tier", "country", "registration_date"),
    passthrough=("extract_date",),
    key=("customer_id",),
    required=("customer_id", "first_name", "last_name", "registration_date"),
    silver_columns=("customer_id", "first_name", "last_name", "email", "phone_number", "gender", "birth_date",
                    "loyalty_tier", "country", "registration_date", "extract_date", "landed_at",
                    "_ingestion_date"),
    types={"birth_date": DATE, "registration_date": DATE},
    lower=("country", "loyalty_tier"),
)

PRODUCTS = Feed(
    name="product_catalog",
    zone="batch",
    payload=("product_id", "product_name", "category", "subcategory", "brand", "price", "cost",
             "launch_date", "is_active"),
    passthrough=("extract_date",),
    key=("product_id",),
    required=("product_id", "product_name", "category", "price", "is_active"),
    silver_columns=("product_id", "product_name", "category", "subcategory", "brand", "price", "cost",
                    "launch_date", "is_active", "extract_date", "landed_at", "_ingestion_date"),
    types={"price": DOUBLE, "cost": DOUBLE, "launch_date": DATE, "is_active": BOOLEAN},
    lower=("category", "subcategory"),
)

INVENTORY = Feed(
    name="inventory_snapshot",
    zone="batch",
    payload=("snapshot_date", "product_id", "store_id", "warehouse_id", "stock_on_hand", "stock_reserved",
             "reorder_level"),
    key=("product_id", "store_id", "snapshot_date"),
    required=("snapshot_date", "product_id", "store_id", "stock_on_hand"),
    silver_columns=("snapshot_date", "product_id", "store_id", "warehouse_id", "stock_on_hand",
                    "stock_reserved", "reorder_level", "landed_at", "_ingestion_date"),
    types={"snapshot_date": DATE, "stock_on_hand": INT, "stock_reserved": INT, "reorder_level": INT},
    time_field="snapshot_date",
)

ORDERS = Feed(
    name="orders",
    zone="api",
    payload=("order_id", "customer_id", "order_status", "order_date", "channel", "total_amount", "currency",
             "discount_amount", "shipping_cost", "payment_method", "shipping_address"),
    key=("order_id",),
    required=("order_id", "customer_id", "order_status", "order_date", "channel", "total_amount"),
    contract_extra_required=("currency", "payment_method"),
    silver_columns=("order_id", "customer_id", "order_status", "order_date", "channel", "total_amount",
                    "currency", "discount_amount", "shipping_cost", "payment_method", "shipping_address",
                    "fetched_at", "_ingestion_date"),
    types={"order_date": TIMESTAMP, "total_amount": DOUBLE, "discount_amount": DOUBLE,
           "shipping_cost": DOUBLE},
    lower=("channel",),
    upper=("order_status",),
    arrival="fetched_at",
    file="run_id",
    time_field="order_date",
)

CAMPAIGNS = Feed(
    name="campaigns",
    zone="api",
    payload=("campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget",
             "target_audience", "status"),
    key=("campaign_id",),
    required=("campaign_id", "campaign_name", "channel", "start_date", "status"),
    silver_columns=("campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget",
                    "target_audience", "status", "landed_at", "_ingestion_date"),
    types={"start_date": DATE, "end_date": DATE, "budget": DOUBLE},
    lower=("channel",),
    upper=("status",),
)

ORDER_EVENTS = Feed(
    name="order_events",
    zone="events",
    payload=("event_id", "event_type", "occurred_at", "order_id", "customer_id", "status", "warehouse_id",
             "carrier"),
    key=("event_id",),
    required=("event_id", "event_type", "occurred_at", "order_id", "customer_id"),
    contract_extra_required=("status",),
    silver_columns=("event_id", "event_type", "occurred_at", "order_id", "customer_id", "status",
                    "warehouse_id", "carrier", "landed_at", "_ingestion_date"),
    types={"occurred_at": TIMESTAMP},
    upper=("event_type", "status"),
    time_field="occurred_at",
)

CLICKSTREAM = Feed(
    name="clickstream",
    zone="events",
    payload=("event_id", "event_type", "occurred_at", "user_id", "session_id", "page_url", "product_id",
             "device_type", "geo_location"),
    key=("event_id",),
    required=("event_id", "event_type", "occurred_at", "session_id", "page_url"),
    silver_columns=("event_id", "event_type", "occurred_at", "user_id", "session_id", "page_url",
                    "product_id", "device_type", "geo_location", "landed_at", "_ingestion_date"),
    types={"occurred_at": TIMESTAMP},
    lower=("device_type",),
    upper=("event_type",),
    time_field="occurred_at",
)

FOOTFALL = Feed(
    name="footfall",
    zone="events",
    payload=("event_id", "event_type", "occurred_at", "store_id", "customer_id", "customer_type",
             "sensor_id"),
    key=("event_id",),
    required=("event_id", "event_type", "occurred_at", "store_id"),
    silver_columns=("event_id", "event_type", "occurred_at", "store_id", "customer_id", "customer_type",
                    "sensor_id", "landed_at", "_ingestion_date"),
    types={"occurred_at": TIMESTAMP},
    upper=("event_type",),
    time_field="occurred_at",
)

# All nine feeds in dependency-free load order.
FEEDS: dict[str, Feed] = {f.name: f for f in (SALES, CUSTOMERS, PRODUCTS, INVENTORY, ORDERS, CAMPAIGNS,
                                              ORDER_EVENTS, CLICKSTREAM, FOOTFALL)}
EVENT_FEEDS = ("order_events", "clickstream", "footfall")

# Order events imply a status; any other status on the event contradicts its type.
EVENT_TYPE_STATUS = {
    "ORDER_PLACED": "PENDING",
    "ORDER_CONFIRMED": "CONFIRMED",
    "ORDER_SHIPPED": "SHIPPED",
    "ORDER_DELIVERED": "DELIVERED",
    "ORDER_CANCELLED": "CANCELLED",
}
