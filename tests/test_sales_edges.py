"""The sales reports on small hand-built rows whose results are known exactly."""

from __future__ import annotations
from ledgerlake.operators.transforms import  with_line_total

SCHEMA = (
    "transaction_id int, customer_id string, product_name string, category string, "
    "quantity int, unit_price double, transaction_date string, region string"
)

# Made-up rows covering the threshold boundary, rounding, nulls, refunds, ties and repeats.
EDGE_ROWS = [
    (1, "K1", "p", "Tools", 4, 25.0, "d", "N"),  # exactly 100: dropped
    (2, "K1", "p", "Tools", 1, 100.004, "d", "N"),  # rounds to 100.00: dropped
    (3, "K1", "p", "Tools", 1, 100.005, "d", "N"),  # rounds half up to 100.01: kept
    (None, "K2", "p", "Tools", 2, 100.0, "d", "N"),  # summed, not counted by id
    (5, "K3", "p", None, 1, 200.0, "d", None),  # null group keys
    (6, None, "p", "Toys", -2, -150.0, "d", "S"),  # two negatives: kept
    (7, "K4", "p", "Toys", -1, 500.0, "d", "S"),  # refund: dropped
    (8, "K4", "p", "Toys", None, 500.0, "d", "S"),  # null total: dropped
    (9, "K5", "p", "Toys", 1, 100.01, "d", "S"),  # ties K1 for fifth place
    (10, "K6", "p", "Toys", 1, 150.0, "d", "S"),  # repeated row
    (10, "K6", "p", "Toys", 1, 150.0, "d", "S"),  # repeated row
]

# Made-up sales of a garden shop, for the test: 9 lines, 6 above 100.
SAMPLE_ROWS = [
    (71, "G-9", "Hedge trimmer", "Garden", 2, 89.5, "2031-03-02", "Coast"),  # 179.00
    (72, "G-4", "Seed mix", "Plants", 40, 2.25, "2031-03-02", "Hills"),  # 90.00
    (73, "G-4", "Olive tree", "Plants", 3, 61.3, "2031-03-05", "Hills"),  # 183.90
    (74, "G-7", "Parasol", "Patio", 1, 149.99, "2031-03-05", "Coast"),  # 149.99
    (75, "G-2", "Fire bowl", "Patio", 5, 44.44, "2031-03-09", "Lakes"),  # 222.20
    (76, "G-2", "Gloves", "Garden", 6, 7.05, "2031-03-09", "Lakes"),  # 42.30
    (77, "G-9", "Water butt", "Garden", 4, 31.2, "2031-03-11", "Coast"),  # 124.80
    (78, "G-5", "Rose", "Plants", 12, 8.35, "2031-03-12", "Lakes"),  # 100.20
    (79, "G-1", "Rake", "Garden", 1, 18.0, "2031-03-12", "Hills"),  # 18.00
]


def priced(spark, rows):
    return with_line_total(spark.createDataFrame(rows, SCHEMA))


def test_line_total_rounds_half_up_on_decimal_text(spark):
    totals = [r["total_amount"] for r in priced(spark, EDGE_ROWS).orderBy("unit_price").collect()]
    assert 100.0 in totals and 100.01 in totals and 300.0 in totals
    assert priced(spark, EDGE_ROWS).schema["total_amount"].dataType.simpleString() == "double"


def test_text_in_numeric_column_gives_null_total(spark):
    rows = spark.createDataFrame([("2", "abc"), ("3", "4.5")], "quantity string, unit_price string")
    got = [r["total_amount"] for r in with_line_total(rows).orderBy("quantity").collect()]
    assert got == [None, 13.5]


def test_line_total_keeps_every_digit_of_the_price(spark):
    from decimal import ROUND_HALF_UP, Decimal

    prices = [1.0049999999999997, 0.0049999999999999996, 19.990000000000002, 99999.99, 1.5e17, 3.25e22, -7.005]
    rows = spark.createDataFrame([(q, p) for p in prices for q in (1, 3, -2147483648)], "quantity int, unit_price double")
    cent = Decimal("0.01")
    for r in with_line_total(rows).collect():
        exact = Decimal(r.quantity) * Decimal(repr(r.unit_price))
        if exact.adjusted() < 25:
            exact = exact.quantize(cent, ROUND_HALF_UP)
        assert r.total_amount == float(exact), r


def test_totals_of_fractional_quantities(spark):
    from ledgerlake.functions.money import fractional_total

    rows = [(2.5, 0.0019999999, 0.0), (1.5, 2e13, 3e13), (3.5, 0.01, 0.04), (-2.5, 0.01, -0.03), (2.0, 1.005, 2.01)]
    df = spark.createDataFrame(rows, "quantity double, unit_price double, want double")
    assert all(r.want == r.got for r in df.withColumn("got", fractional_total("quantity", "unit_price")).collect())
