"""Monthly features and product names on rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime

from ledgerlake.operators import clean as cleaning
from ledgerlake.operators.features import monthly_features
from ledgerlake.operators.product_names import resolve_names


def test_later_deliveries_change_no_earlier_snapshot(spark):
    columns = "customer_id string, category string, total_amount double, sold_at timestamp_ntz, loaded_at timestamp_ntz"
    rows = [
        ("C1", "Audio", 10.0, datetime(2025, 1, 5), datetime(2025, 1, 6)),
        ("C1", "Toys", -2.5, datetime(2025, 1, 31, 23), datetime(2025, 2, 1)),  # landed when January had ended
        ("C1", None, None, datetime(2024, 12, 30), datetime(2024, 12, 31)),
        ("C000000000", "Audio", 5.0, datetime(2025, 1, 5), datetime(2025, 1, 6)),
    ]
    got = {r.snapshot_month: tuple(r)[2:] for r in monthly_features(spark.createDataFrame(rows, columns)).collect()}
    assert len(got) == 12
    assert got[date(2025, 1, 1)] == (2, 2, 10.0, 1, 27)
    assert got[date(2025, 2, 1)] == (3, 3, 7.5, 2, 28)
    # 90 days before April ends and before May ends: only the late sale's day is near April's.
    assert got[date(2025, 4, 1)] == (3, 1, -2.5, 1, 89)
    assert got[date(2025, 5, 1)] == (3, 0, 0.0, 0, 120)


def test_more_sales_are_shared_by_more_tasks(spark, tmp_dir, monkeypatch):
    moment = "timestamp_ntz'2025-01-05' + make_dt_interval(id % 300)"
    sales = spark.range(3000).selectExpr(
        "concat('C', id % 500) as customer_id", "concat('K', id % 7) as category", "id / 4D as total_amount",
        f"{moment} as sold_at", f"{moment} as loaded_at",
    )
    sales.write.parquet(f"{tmp_dir}/sales")
    sales = spark.read.parquet(f"{tmp_dir}/sales")
    few = monthly_features(sales).collect()
    monkeypatch.setattr(cleaning, "TASK_BYTES", 1000)
    many = monthly_features(sales)
    assert many.rdd.getNumPartitions() > 8
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few))


def test_names_find_their_product(spark):
    catalog = ["Mug", "Mug Blue", "mug  blue", "Café Pot", "", None]
    keyed = {"  MUG ": "Mug", "mug  BLUE - 20% off": "Mug Blue", "Mug Blues": "Mug", "Mugs": None, "Mug2": None,
             "café pot★": "Café Pot", "café potß": None, " ": None, "": None, "Mug" + "-x" * 5000: "Mug", "x": None}
    sales = spark.createDataFrame([(k,) for k in [*keyed, "Mugs", None]], "product_name string")
    products = spark.createDataFrame([(p,) for p in catalog], "product_name string")
    rows = resolve_names(sales, products).collect()
    assert {r.product_name: r.catalog_name for r in rows} == keyed
    assert {r.product_name: r.row_count for r in rows}["Mugs"] == 2
    assert resolve_names(sales, products.limit(0)).where("catalog_name is not null").count() == 0
