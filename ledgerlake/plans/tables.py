"""Loading the warehouse tables a job reads.

A warehouse folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``name`` table under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "transactions")


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "corrections")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "shoppers")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "products")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_lines")
