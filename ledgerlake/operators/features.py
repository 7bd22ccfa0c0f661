"""Customer features as they were known at each month end, for training without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import micros_between
from ledgerlake.functions.money import as_cents
from ledgerlake.operators.clean import spread
from ledgerlake.schema import GUEST_CUSTOMER

_DAY = 86_400_000_000
#: Snapshots that see a sale, on average over a year, rounded up.
COPIES = 7


def monthly_features(clean: DataFrame, first: str = "2025-01-01", last: str = "2025-12-01", days: int = 90) -> DataFrame:
    """One row per month from ``first`` to ``last`` and customer with sales known by its end.

    A snapshot sees only sales made and landed before the next month begins, so later deliveries
    never change it. ``sales_90d``, ``revenue_90d`` and ``categories_90d`` cover the ``days`` before
    that. Sales are summed per customer and month of landing before they are copied to the
    snapshots that see them. The more sales there are, the more tasks share the customers.
    """
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER)
    month_of = lambda moment: F.trunc(moment.cast("date"), "month")
    ends = F.add_months("snapshot_month", 1).cast("timestamp_ntz")
    seen_from = F.greatest(month_of(F.greatest("sold_at", "loaded_at")), F.lit(first).cast("date"))
    recent_to = F.add_months(month_of(F.col("sold_at") + F.expr(f"interval {int(days)} days")), -1)
    summed = (
        spread(clean.where(known), "customer_id", copies=COPIES)
        .groupBy("customer_id", "category", seen_from.alias("seen_from"), recent_to.alias("recent_to"))
        .agg(F.count("*").alias("n"), F.sum(as_cents("total_amount")).alias("revenue"), F.max("sold_at").alias("latest"))
        .where(F.col("seen_from") <= F.lit(last).cast("date"))
    )
    months = F.sequence("seen_from", F.lit(last).cast("date"), F.expr("interval 1 month"))
    copied = summed.select("*", F.explode(months).alias("snapshot_month"))
    recent = lambda c: F.when(F.col("snapshot_month") <= F.col("recent_to"), F.col(c))
    return (
        copied.groupBy("snapshot_month", "customer_id")
        .agg(
            F.sum("n").alias("sales_total"),
            F.coalesce(F.sum(recent("n")), F.lit(0)).alias("sales_90d"),
            F.coalesce(F.sum(recent("revenue")), F.lit(0)).cast("double").alias("revenue_90d"),
            F.count_distinct(recent("category")).alias("categories_90d"),
            F.max("latest").alias("latest"),
        )
        .withColumn("days_since_last", F.floor(micros_between("latest", ends) / _DAY).cast("int"))
        .drop("latest")
    )
