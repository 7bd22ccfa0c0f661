"""A clean sales table that is filled by separate loads and holds each sale once.

Every load named ``<name>`` writes two folders: ``rows/load=<name>`` with the sales that were
new to the table, by sale date, and then ``replaced/load=<name>`` with the ids of stored sales
that it brought an earlier delivery of. Nothing stored is ever rewritten, so a load costs what
it brings. One that was stopped midway lacks the second folder's completion mark: readers pass
over it, and the next run of that load replaces it. Loads must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.clean import clean_sales
from ledgerlake.schema import CLEAN_COLUMNS
from ledgerlake.storage import finished_folders, rebalanced, stable

#: Columns and types of the stored rows.
SCHEMA = (
    "transaction_id long, customer_id string, product_name string, category string, quantity int, unit_price double, "
    "total_amount double, transaction_date date, region string, sold_at timestamp_ntz, loaded_at timestamp_ntz, "
    "origin string, load string, sale_date date"
)


def read_sales(spark: SparkSession, table: str) -> DataFrame | None:
    """The table: one row per transaction_id with ``origin`` and ``sale_date``; None before the first load."""
    loads = finished_folders(spark, f"{table}/replaced")
    if not loads:
        return None
    paths = [f"{table}/rows/{name}" for name in loads]
    rows = spark.read.schema(SCHEMA).option("basePath", f"{table}/rows").parquet(*paths).drop("load")
    replaced = spark.read.parquet(*[f"{table}/replaced/{name}" for name in loads])
    if replaced.isEmpty():
        return rows
    gone = replaced.groupBy("transaction_id").agg(F.min("loaded_at").alias("_first"))
    rows = rows.join(gone, "transaction_id", "left")
    return rows.where(F.col("_first").isNull() | (F.col("loaded_at") <= F.col("_first"))).drop("_first")


def load_sales(spark: SparkSession, delivered: DataFrame, table: str, name: str, origin: str) -> int:
    """Add delivered transactions to the table under the load's ``name``; returns how many sales were new or earlier.

    Of all deliveries of a transaction_id, in this load or any other, the first by ``loaded_at``
    stays, whichever is loaded first. Loading the same rows again changes nothing, and a finished
    load isn't run again under the same name.
    """
    if f"load={name}" in finished_folders(spark, f"{table}/replaced"):
        return 0
    incoming = clean_sales(delivered).withColumn("origin", F.lit(origin))
    stored = read_sales(spark, table)
    if stored is not None:
        known = stored.select("transaction_id", F.col("loaded_at").alias("_stored"))
        incoming = incoming.join(known, "transaction_id", "left")
        incoming = incoming.where(F.col("_stored").isNull() | (F.col("loaded_at") < F.col("_stored")))
    else:
        incoming = incoming.withColumn("_stored", F.lit(None).cast("timestamp_ntz"))
    incoming = stable(incoming)
    dated = rebalanced(incoming.drop("_stored").withColumn("sale_date", F.to_date("sold_at")), "sale_date")
    dated.write.mode("overwrite").partitionBy("sale_date").parquet(f"{table}/rows/load={name}")
    replaced = incoming.where(F.col("_stored").isNotNull()).select("transaction_id", "loaded_at")
    replaced.write.mode("overwrite").parquet(f"{table}/replaced/load={name}")
    return incoming.count()
