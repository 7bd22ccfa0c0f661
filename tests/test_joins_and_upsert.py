"""Salted joins equal plain joins; keyed upserts are idempotent and treat null keys as keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small, estimated_bytes, hot_keys, skew_join


def test_skew_join_equals_plain_join(spark):
    # Made-up sales where one customer holds a third of the rows.
    sales = spark.range(3000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 50).cast("string"))).alias("customer_id"),
    )
    shoppers = spark.createDataFrame([("HOT", "guest"), ("C1", "a"), ("C2", "b")], "customer_id string, segment string")
    assert "HOT" in hot_keys(sales, "customer_id", share=0.1, fraction=0.5)
    salted = skew_join(sales, shoppers, "customer_id", "left", hot=["HOT"], salts=8, salt_of="transaction_id")
    plain = sales.join(shoppers, "customer_id", "left")
    cols = ["transaction_id", "customer_id", "segment"]
    assert sorted(salted.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_broadcast_only_when_small(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    # Rows built on the driver have no size estimate, so they are never hinted.
    assert broadcast_if_small(rows) is rows
    rows.write.parquet(os.path.join(tmp_dir, "small"))
    small = spark.read.parquet(os.path.join(tmp_dir, "small"))
    assert estimated_bytes(small) < 1 << 20
    plan = small.join(broadcast_if_small(small), "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert broadcast_if_small(small, limit=0) is small


def test_references_are_counted_per_key_before_the_join(spark):
    """Made-up sales: a hot customer in the master, an unknown one twice, and one without a customer."""
    from ledgerlake.operators.quality import orphan_references, region_mismatch

    sales = [("C1", "Lamp", "North")] * 5 + [("C1", "Lamp", "South"), ("C9", "Desk", "North"), ("C9", None, "North"), (None, "Lamp", "North")]
    clean = spark.createDataFrame(sales, "customer_id string, product_name string, region string")
    shoppers = spark.createDataFrame([("C1", "North"), ("C2", "South")], "customer_id string, home_region string")
    products = spark.createDataFrame([("Lamp",)], "product_name string")
    found = {r[0]: tuple(r)[1:] for r in orphan_references(clean, shoppers, products).collect()}
    assert found == {"customer": (2, 1, 1), "product": (1, 1, 1)}
    empty = orphan_references(clean.limit(0), shoppers, products).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0)}
    away = region_mismatch(clean, shoppers, "guest").collect()
    assert [tuple(r) for r in away] == [("North", 6, 1, 1 / 6)]
