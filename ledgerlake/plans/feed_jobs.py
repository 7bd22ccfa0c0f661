"""Jobs over a folder of dropped CSV sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.feed import file_summary, read_drop_lines, read_inferred, read_typed
from ledgerlake.storage import scratch_path
from ledgerlake.streaming.drops import ingest_drops, read_loaded


def csv_scan_inferred_job(spark: SparkSession, drop_folder: str) -> DataFrame:
    """The dropped files with per-file header names and inferred column types."""
    return read_inferred(spark, drop_folder)


def csv_scan_typed_job(spark: SparkSession, drop_folder: str) -> DataFrame:
    """The dropped files under the declared sales schema, without an inference pass."""
    return read_typed(spark, drop_folder)


def feed_file_summary_job(spark: SparkSession, drop_folder: str) -> DataFrame:
    """Per dropped file: data, valid, quarantined and empty lines, and header order."""
    return file_summary(read_drop_lines(spark, drop_folder))


def csv_feed_ingest_job(spark: SparkSession, drop_folder: str, base: str | None = None) -> DataFrame:
    """Load the dropped files once into a typed table (quarantining bad lines) and read it back.

    ``base`` holds the table, the quarantine and the checkpoint; running again
    with the same ``base`` loads only files dropped since.
    """
    base = (base or scratch_path(spark, "feed_ingest")).rstrip("/")
    ingest_drops(spark, drop_folder, f"{base}/sales", f"{base}/quarantine", f"{base}/_checkpoint")
    return read_loaded(spark, f"{base}/sales")
