"""Declared schemas of the raw tables and of the landed (JSON) forms.

Every job reads its inputs with a declared schema: it skips an inference pass
over the data and makes a changed upstream type fail loudly instead of
silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(*columns: tuple[str, str]) -> StructType:
    """Build a flat StructType from (name, SQL type name) pairs."""
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])


CLICK_COLUMNS = [
    "session_id", "user_id", "created_at", "ip_address",
    "city", "state", "uri", "event_type",
]

FLIGHT_COLUMNS = [
    "flight_id", "airline", "flight_number", "aircraft_type",
    "departure_airport", "arrival_airport",
    "scheduled_departure_time", "actual_departure_time",
    "scheduled_arrival_time", "actual_arrival_time",
    "gate", "terminal", "created_at",
]

ORDER_COLUMNS = [
    "order_id", "user_id", "status", "created_at", "shipped_at",
    "delivered_at", "num_of_item", "last_updated_ts",
]

ORDER_TIME_COLUMNS = ["created_at", "shipped_at", "delivered_at", "last_updated_ts"]

TXN_FIELDS = [
    "transaction_id", "user_id", "creation_date",
    "product_id", "num_items", "transaction_status",
]

CLICK_EVENTS = StructType([StructField(c, StringType()) for c in CLICK_COLUMNS])

FLIGHT_RECORDS = StructType([StructField(c, StringType()) for c in FLIGHT_COLUMNS])

_KINESIS = StructType([
    StructField("partition_key", StringType()),
    StructField("sequence_number", StringType()),
    StructField("data", StringType()),
])

CLICK_DELIVERIES = StructType([
    StructField("batch_id", LongType()),
    StructField("shard_id", StringType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("records", ArrayType(StructType([StructField("kinesis", _KINESIS)]))),
])

PURCHASE_HISTORY = StructType([
    StructField("user_id", StringType()),
    StructField("total_orders", IntegerType()),
    StructField("total_items_purchased", IntegerType()),
    StructField("line_no", LongType()),
])

#: The keyed store that purchase history is loaded into.
HISTORY_STORE = StructType([f for f in PURCHASE_HISTORY.fields if f.name != "line_no"])

SHOP_USERS = StructType([
    StructField("id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("traffic_source", StringType()),
    StructField("created_at", TimestampNTZType()),
])

ECOM_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("status", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("shipped_at", TimestampNTZType()),
    StructField("delivered_at", TimestampNTZType()),
    StructField("num_of_item", IntegerType()),
    StructField("last_updated_ts", TimestampNTZType()),
])

ORDER_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("product_id", LongType()),
    StructField("status", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("sale_price", DoubleType()),
])

# The lake copy of the orders table: times as whole-second text, counts as bigint.
LINE_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("line_id", LongType()),
    StructField("status", StringType()),
    StructField("updated_at", TimestampNTZType()),
])

LANDED_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("status", StringType()),
    StructField("created_at", StringType()),
    StructField("shipped_at", StringType()),
    StructField("delivered_at", StringType()),
    StructField("num_of_item", LongType()),
    StructField("last_updated_ts", StringType()),
])

LAKE_ORDERS = LANDED_ORDERS

ORDER_LANDINGS = StructType(
    [StructField("run_id", LongType()), StructField("landed_at", TimestampNTZType())]
    + LANDED_ORDERS.fields
)

EXTRACT_STATE = StructType([
    StructField("table_name", StringType()),
    StructField("filter_column", StringType()),
    StructField("last_extracted_value", StringType()),
    StructField("last_run_ts", StringType()),
])

FORUM_POSTS = _schema(
    ("id", "BIGINT"), ("title", "STRING"), ("body", "STRING"),
    ("accepted_answer_id", "BIGINT"), ("answer_count", "INT"), ("comment_count", "INT"),
    ("community_owned_date", "TIMESTAMP_NTZ"), ("creation_date", "TIMESTAMP_NTZ"),
    ("favorite_count", "INT"), ("last_activity_date", "TIMESTAMP_NTZ"),
    ("last_edit_date", "TIMESTAMP_NTZ"), ("last_editor_display_name", "STRING"),
    ("last_editor_user_id", "BIGINT"), ("owner_display_name", "STRING"),
    ("owner_user_id", "BIGINT"), ("parent_id", "BIGINT"), ("post_type_id", "INT"),
    ("score", "INT"), ("tags", "STRING"), ("view_count", "INT"),
)

POST_TIME_COLUMNS = [
    f.name for f in FORUM_POSTS.fields if isinstance(f.dataType, TimestampNTZType)
]

# Posts as landed by the full extract: the six times become whole-second text.
LANDED_POSTS = StructType([
    StructField(f.name, StringType()) if f.name in POST_TIME_COLUMNS else f
    for f in FORUM_POSTS.fields
])

TXN_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("received_at", TimestampNTZType()),
    StructField("route", StringType()),
    StructField("payload", StringType()),
])

FLIGHTS_TABLE = FLIGHT_RECORDS

TABLE_SCHEMAS: dict[str, StructType] = {
    "click_events": CLICK_EVENTS,
    "click_deliveries": CLICK_DELIVERIES,
    "purchase_history": PURCHASE_HISTORY,
    "shop_users": SHOP_USERS,
    "ecom_orders": ECOM_ORDERS,
    "order_lines": ORDER_LINES,
    "lake_orders": LAKE_ORDERS,
    "order_landings": ORDER_LANDINGS,
    "extract_state": EXTRACT_STATE,
    "forum_posts": FORUM_POSTS,
    "txn_requests": TXN_REQUESTS,
    "flight_records": FLIGHT_RECORDS,
    "flight_updates": FLIGHT_RECORDS,
    "line_updates": LINE_UPDATES,
}


