"""Declared schemas of the raw extracts and of the tables built from them.

Extracts are read with these schemas instead of inferring one, and a file whose columns or
types differ is rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("email", S),
        T.StructField("country", S),
        T.StructField("signup_date", T.DateType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", S),
    ]
)

ORDER_DELIVERIES = T.StructType(
    RAW_ORDERS.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

CUSTOMER_DELIVERIES = T.StructType(RAW_CUSTOMERS.fields + [T.StructField("extracted_at", T.TimestampType())])

# Landing log of the order deliveries: a higher arrival_no was received later.
DELIVERY_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_no", T.LongType()),
        T.StructField("order_id", S),
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Typed order rows: staging, the fact and everything merged into it.
ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", S),
    ]
)

CHECK_SUMMARY = T.StructType(
    [
        T.StructField("check", S),
        T.StructField("table_name", S),
        T.StructField("column_name", S),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

EXTRACT_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "order_deliveries": ORDER_DELIVERIES,
    "customer_deliveries": CUSTOMER_DELIVERIES,
    "delivery_arrivals": DELIVERY_ARRIVALS,
}

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
