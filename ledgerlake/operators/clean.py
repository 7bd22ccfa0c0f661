"""The clean sales table: one row per transaction_id, normalized keys, parsed date
and line total.

Stores redeliver about 1.5% of sales with a later ``loaded_at`` and repeat some
rows exactly. The clean table keeps each id's first arrival. The pick is a
``min`` aggregate on transaction_id: a hash shuffle on the id (ids are not
skewed), with more partitions for larger inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import customer_key, label_key, product_key, sale_date
from ledgerlake.functions.money import line_total
from ledgerlake.operators.joins import estimated_bytes
from ledgerlake.schema import CLEAN_COLUMNS, TRANSACTION_COLUMNS


#: Estimated input bytes whose rows one task sorts; rows take about twelve times that in memory.
TASK_BYTES = 32 * 1024 * 1024
#: Above this, a size estimate means that the optimizer doesn't know.
KNOWN_BYTES = 1 << 50


def spread(df: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """``df`` dealt out by ``keys`` so that a task's share stays small however large the input is.

    Inputs for which the session's shuffle partitions suffice are left as they are. ``copies`` tells
    how many rows a task makes of each.
    """
    size = estimated_bytes(df) * copies
    tasks = -(-size // TASK_BYTES)
    if size > KNOWN_BYTES or tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def first_arrivals(df: DataFrame, key: str = "transaction_id", arrival: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the earliest ``arrival``.

    Rows tying on ``arrival`` are ordered by their remaining columns in table
    order (nulls first), so reruns always keep the same row. Rows are dealt out by
    ``key`` first, so a task sorts its share of the keys and not all that it reads.
    """
    rest = [c for c in df.columns if c not in (key, arrival)]
    picked = spread(df.repartition(key), key).groupBy(key).agg(F.min(F.struct(arrival, *rest)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key])


def normalize(df: DataFrame) -> DataFrame:
    """Normalize keys, parse the sale date and derive the line total of sales rows.

    customer_id is trimmed and upper-cased, category and region are trimmed and
    capitalized (empty text becomes null), product_name is trimmed, the date text
    is parsed from its three known forms. Bad values give nulls; no row is dropped.
    """
    return df.select(
        "transaction_id",
        customer_key("customer_id").alias("customer_id"),
        product_key("product_name").alias("product_name"),
        label_key("category").alias("category"),
        "quantity",
        "unit_price",
        line_total("quantity", "unit_price").alias("total_amount"),
        sale_date("transaction_date").alias("transaction_date"),
        label_key("region").alias("region"),
        *[c for c in ("sold_at", "loaded_at") if c in df.columns],
    )


def clean_sales(transactions: DataFrame) -> DataFrame:
    """The clean sales table from landed transactions (columns as ``CLEAN_COLUMNS``)."""
    return normalize(first_arrivals(transactions.select(*TRANSACTION_COLUMNS))).select(*CLEAN_COLUMNS)


def with_sale_date(df: DataFrame) -> DataFrame:
    """Add ``sale_date``, the UTC calendar date of ``sold_at``."""
    return df.withColumn("sale_date", F.to_date("sold_at"))
