"""Declared schemas of the shop, feed, retail and monitoring tables.

Jobs read with these instead of inferring, so a scan never has to sample the
data and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("coupon", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_revenue_in_usd", T.DoubleType()),
        T.StructField("price_in_usd", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)

ECOMMERCE = T.StructType(
    [
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ]
)

GEO = T.StructType([T.StructField("city", T.StringType()), T.StructField("state", T.StringType())])

# One tracked browser event; also the layout of a bus message's JSON value.
WEB_EVENT = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("geo", GEO),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("user_id", T.StringType()),
    ]
)

EVENT_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

WEB_USER = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("updated", T.TimestampType()),
    ]
)

PURCHASE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_timestamp", T.LongType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("notifications", T.StringType()),
        T.StructField("arrival_file", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = ["customer_id", "operation", "timestamp", "name", "email", "address", "city", "state", "zip_code"]

# Change records arrive with every value as text.
CUSTOMER_FEED = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS] + [T.StructField("arrival_file", T.StringType())]
)

ORDER_STATUS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("status_timestamp", T.LongType()),
        T.StructField("arrival_file", T.StringType()),
    ]
)

RETAIL_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("units_purchased", T.LongType()),
        T.StructField("loyalty_segment", T.IntegerType()),
    ]
)

ORDERED_PRODUCT = T.StructType(
    [
        T.StructField("curr", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit", T.StringType()),
    ]
)

RETAIL_ORDER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("number_of_line_items", T.StringType()),
        T.StructField("order_datetime", T.StringType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("ordered_products", T.ArrayType(ORDERED_PRODUCT)),
        T.StructField("arrival_file", T.StringType()),
    ]
)

PATIENT = T.StructType([T.StructField("mrn", T.LongType()), T.StructField("name", T.StringType())])

RECORDING = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("mrn", T.LongType()),
        T.StructField("heartrate", T.DoubleType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("arrival_file", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "web_events": WEB_EVENT,
    "event_messages": EVENT_MESSAGE,
    "web_users": WEB_USER,
    "purchases": PURCHASE,
    "products": PRODUCT,
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "order_status": ORDER_STATUS,
    "retail_customers": RETAIL_CUSTOMER,
    "retail_orders": RETAIL_ORDER,
    "patients": PATIENT,
    "recordings": RECORDING,
}
