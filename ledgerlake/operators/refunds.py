"""Tracing refunds to the purchases that they most likely reverse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.keys import micros_between
from ledgerlake.operators.clean import spread
from ledgerlake.schema import GUEST_CUSTOMER

_DAY = 86_400_000_000


def latest_before(keys: Sequence, moment: str, value: Column) -> Column:
    """Per row, the greatest non-null ``value`` among rows of equal ``keys`` with an earlier ``moment``.

    This is an as-of join of a table with itself in one sort: no two rows are ever paired.
    Rows of the same moment don't see each other.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    earlier = Window.partitionBy(*keys).orderBy(micros_between(epoch, moment)).rangeBetween(Window.unboundedPreceding, -1)
    return F.max(value).over(earlier)


def refund_purchases(clean: DataFrame) -> DataFrame:
    """One row per refund with the latest earlier purchase of the same product by the same customer.

    Of purchases at the same moment the one with the largest id counts, and one purchase may
    answer several refunds. Refunds without a known customer (null or the guest account) or
    product have no purchase; they are spread by their id, so they don't meet in one task.
    """
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER) & F.col("product_name").isNotNull()
    is_refund = F.col("quantity") < 0
    purchase = F.when(F.col("quantity") > 0, F.struct("sold_at", "transaction_id"))
    rows = clean.select("transaction_id", "customer_id", "product_name", "quantity", "sold_at", known.alias("known"))
    rows = rows.where(is_refund | ((F.col("quantity") > 0) & F.col("known")))
    rows = rows.withColumn("alone", F.when(~F.col("known"), F.col("transaction_id")))
    found = latest_before(["customer_id", "product_name", "alone"], "sold_at", purchase)
    return spread(rows, "customer_id", "product_name", "alone").withColumn("purchase", found).where(is_refund).select(
        "transaction_id",
        "customer_id",
        "product_name",
        "sold_at",
        F.col("purchase.transaction_id").alias("purchase_id"),
        F.col("purchase.sold_at").alias("purchased_at"),
        F.floor(micros_between("purchase.sold_at", "sold_at") / _DAY).cast("int").alias("days_to_refund"),
    )
