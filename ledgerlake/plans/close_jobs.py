"""Month-end closes: revenue that never changes once a month is closed.

Each close is one folder of an append-only ledger, ``close_month=<first day>``. It holds, per
month of sale, by how much the books changed since the close before: the standing sales known
at the cutoff minus everything that earlier closes have booked. Late sales, corrections and
deletions therefore appear in the month they became known, and the sum of all closes is always
the present state, whatever arrived late. A finished close is never written again; one that
was stopped midway left no completion mark and is redone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import as_cents, line_total
from ledgerlake.plans.merge_jobs import CORRECTIONS_HISTORY_SQL, corrections_history_job, month_end_cutoffs
from ledgerlake.storage import finished_folders, scratch_path

_AMOUNT = "decimal(38,2)"
#: What closes need of the history of all sales.
VERSION_COLUMNS = ["transaction_id", "version", "op", "quantity", "unit_price", "sold_at", "valid_from", "valid_to"]


def standing_totals(versions: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Per month of sale, the sales and exact revenue that stand before ``cutoff`` (None: now).

    A sale stands as the highest-numbered of its versions known by then, unless that deletes it.
    That is the version whose successor, if any, became known later, so with ``valid_to`` in the
    history each close only filters and sums.
    """
    if "valid_to" not in versions.columns:
        in_order = Window.partitionBy("transaction_id").orderBy("version")
        versions = versions.withColumn("valid_to", F.lead("valid_from").over(in_order))
    stands = F.col("valid_to").isNull()
    if cutoff is not None:
        moment = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        stands = (F.col("valid_from") < moment) & (stands | (F.col("valid_to") >= moment))
    month = F.trunc(F.col("sold_at").cast("date"), "month").alias("sale_month")
    return versions.where(stands & (F.col("op") != "D")).groupBy(month).agg(
        F.count("*").alias("transactions"), F.sum(as_cents(line_total("quantity", "unit_price"))).alias("revenue")
    )


def booked(spark: SparkSession, ledger: str) -> DataFrame | None:
    """All finished closes; None before the first."""
    done = finished_folders(spark, ledger)
    if not done:
        return None
    rows = spark.read.option("basePath", ledger).parquet(*[f"{ledger}/{name}" for name in done])
    return rows.withColumn("close_month", F.col("close_month").cast("date"))


def close(spark: SparkSession, versions: DataFrame, ledger: str, month: date, cutoff: datetime | None) -> bool:
    """Book what changed since the last close; False if ``month`` is closed already.

    ``versions`` is the history of all sales (``operators.merge.history``). Raises ``ValueError``
    if a later month is closed, as its changes would be booked twice.
    """
    name = f"close_month={month.isoformat()}"
    done = finished_folders(spark, ledger)
    if name in done:
        return False
    if any(other > name for other in done):
        raise ValueError(f"cannot close {month}: {max(done)} is closed")
    changes = standing_totals(versions, cutoff)
    earlier = booked(spark, ledger)
    if earlier is not None:
        reversed_ = earlier.select(
            "sale_month", (-F.col("transaction_change")).alias("transactions"), (-F.col("revenue_change")).alias("revenue")
        )
        changes = changes.unionByName(reversed_)
    changes = changes.groupBy("sale_month").agg(
        F.sum("transactions").cast("long").alias("transaction_change"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(_AMOUNT).alias("revenue_change"),
    )
    changed = (F.col("transaction_change") != 0) | (F.col("revenue_change") != 0)
    changes.where(changed).coalesce(1).write.mode("overwrite").parquet(f"{ledger}/{name}")  # a row per month
    return True


def month_end_close_job(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Close every month of 2025 in turn, then the state after the last correction."""
    ledger, path = ledger or scratch_path(spark, "closes"), scratch_path(spark, "versions")
    corrections_history_job(spark, folder).select(*VERSION_COLUMNS).write.parquet(path)
    versions = spark.read.parquet(path)
    months = [date(2025, m, 1) for m in range(1, 13)] + [date(2026, 1, 1)]
    for month, cutoff in zip(months, month_end_cutoffs(2025)):
        close(spark, versions, ledger, month, cutoff)
    return booked(spark, ledger).select(
        "close_month", "sale_month", "transaction_change", F.col("revenue_change").cast("double").alias("revenue_change")
    )


# Reference SQL (DuckDB dialect): the difference between the states at successive cutoffs.
MONTH_END_CLOSE_SQL = f"""
WITH versions AS ({CORRECTIONS_HISTORY_SQL}),
closes AS (SELECT CAST(m AS DATE) AS close_month,
                  CASE WHEN m < TIMESTAMP '2026-01-01' THEN m + INTERVAL 1 MONTH ELSE TIMESTAMP '9999-01-01' END AS cutoff
           FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-02', INTERVAL 1 MONTH) r(m)),
standing AS (SELECT close_month, max_by(v, v.version) AS v FROM closes JOIN versions v ON v.valid_from < cutoff
             GROUP BY close_month, v.transaction_id),
states AS (SELECT close_month, CAST(date_trunc('month', v.sold_at) AS DATE) AS sale_month, count(*) AS n,
                  coalesce(sum(round(CAST(v.quantity AS DECIMAL(18,0))
                                     * TRY_CAST(CAST(v.unit_price AS VARCHAR) AS DECIMAL(18,6)), 2)), 0) AS revenue
           FROM standing WHERE v.op <> 'D' GROUP BY 1, 2),
changes AS (SELECT close_month, sale_month, n, revenue FROM states
            UNION ALL
            SELECT CAST(close_month + INTERVAL 1 MONTH AS DATE), sale_month, -n, -revenue FROM states
            WHERE close_month < DATE '2026-01-01')
SELECT close_month, sale_month, CAST(sum(n) AS BIGINT) AS transaction_change, CAST(sum(revenue) AS DOUBLE) AS revenue_change
FROM changes GROUP BY 1, 2 HAVING sum(n) <> 0 OR sum(revenue) <> 0
"""
