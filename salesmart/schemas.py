"""Field lists and schemas of the order payload and the staged tables.

The payload is ``{"orders": [order, ...]}``; an order carries 17 header
fields plus an ``items`` array, and an item carries 11 line fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 header fields of an order, in payload order; "items" is the 18th key.
HEADER_TEXT_FIELDS = (
    "order_id", "customer_id", "order_date", "order_timestamp", "status", "payment_method",
    "shipping_street", "shipping_city", "shipping_province", "shipping_postal_code", "shipping_address",
)
HEADER_NUMBER_FIELDS = ("subtotal", "discount_total", "tax_total", "shipping_cost", "total_amount")
HEADER_INTEGER_FIELDS = ("items_count",)
HEADER_FIELDS = HEADER_TEXT_FIELDS + HEADER_NUMBER_FIELDS + HEADER_INTEGER_FIELDS
ORDER_KEYS = HEADER_FIELDS + ("items",)

# The 11 line fields of an item, in payload order.
ITEM_TEXT_FIELDS = ("product_code", "product_name", "category")
ITEM_NUMBER_FIELDS = ("unit_price", "discount_percentage", "discount_amount", "subtotal", "tax_amount", "total")
ITEM_FIELDS = ("item_id",) + ITEM_TEXT_FIELDS + ("quantity",) + ITEM_NUMBER_FIELDS
ITEM_KEYS = ITEM_FIELDS

# Money columns that the warehouse rounds, per table.
HEADER_MONEY_COLUMNS = HEADER_NUMBER_FIELDS + ("discount_pct", "avg_item_price")
LINE_MONEY_COLUMNS = ITEM_NUMBER_FIELDS

STAGED_HEADERS = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [T.StructField(f, T.DateType() if f == "order_date" else T.StringType()) for f in HEADER_TEXT_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in HEADER_NUMBER_FIELDS]
    + [T.StructField("items_count", T.LongType())]
    + [T.StructField("discount_pct", T.DoubleType()), T.StructField("avg_item_price", T.DoubleType())]
)

STAGED_LINES = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("order_id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ("item_id",) + ITEM_TEXT_FIELDS]
    + [T.StructField("quantity", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in ITEM_NUMBER_FIELDS]
)

ORDER_BATCHES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("conf", T.StringType()),
    ]
)

STAGED_HEADER_COLUMNS = tuple(f.name for f in STAGED_HEADERS.fields)
STAGED_LINE_COLUMNS = tuple(f.name for f in STAGED_LINES.fields)

REJECTED_RESPONSES = T.StructType(
    [f for f in ORDER_BATCHES.fields if f.name != "body"] + [T.StructField("reason", T.StringType())]
)
