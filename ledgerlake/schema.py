"""Column names, declared types and fixed orders of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a sales line as stores deliver it, in their canonical order.
SALES_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "transaction_date",
    "region",
]

# The landed transactions table adds event time and arrival time.
TRANSACTION_COLUMNS = SALES_COLUMNS + ["sold_at", "loaded_at"]

# The published detail dataset (transformed_data): the sales columns with the
# line total after unit_price.
DETAIL_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "transaction_date",
    "region",
]

# Declared types of a sales line, used when reading CSV without inference.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# The clean sales table: one row per transaction_id with normalized keys.
CLEAN_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "transaction_date",
    "region",
    "sold_at",
    "loaded_at",
]

# The shopper id of anonymous checkouts; it holds a large share of all sales.
GUEST_CUSTOMER = "C000000000"
