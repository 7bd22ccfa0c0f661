"""Sinks, publishing, audits and the change-feed merge on small made-up tables."""

from __future__ import annotations

import os

import pytest
from ledgerlake.sources.archive import read_coded, write_coded

DETAIL = "id long, name string, amount double"


def test_lossless_csv(spark, tmp_dir):
    # Made-up text with line breaks, quotes, padding, empty strings and nulls.
    rows = [(1, "x\ny", 1.25), (2, "", None), (3, None, 2.0), (4, '  "q" , ', -0.1)]
    df = spark.createDataFrame(rows, DETAIL)
    back = read_coded(spark, write_coded(df, f"{tmp_dir}/l"), DETAIL)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


CLEAN = (
    "transaction_id long, customer_id string, product_name string, category string, quantity int, "
    "unit_price double, total_amount double, transaction_date date, region string, sold_at timestamp_ntz"
)
EVENTS = (
    "correction_id long, transaction_id long, op string, customer_id string, product_name string, "
    "category string, quantity int, unit_price double, transaction_date string, region string, "
    "sold_at timestamp_ntz, changed_at timestamp_ntz"
)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)
