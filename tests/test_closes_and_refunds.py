"""Month-end closes and refund matching on sales made up for these tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlake.operators.refunds import refund_purchases
from ledgerlake.plans import close_jobs

VERSIONS = "transaction_id long, version int, op string, quantity int, unit_price double, sold_at timestamp_ntz, valid_from timestamp_ntz"


def at(month, day=1, hour=0):
    return datetime(2025, month, day, hour)


def ledger_rows(spark, path):
    return {
        (r.close_month, r.sale_month): (r.transaction_change, float(r.revenue_change))
        for r in close_jobs.booked(spark, path).collect()
    }


def test_closed_months_stay_and_late_news_is_booked_later(spark, tmp_dir):
    ledger, jan, feb = f"{tmp_dir}/ledger", date(2025, 1, 1), date(2025, 2, 1)
    rows = [
        (1, 1, "L", 2, 10.0, at(1, 5), at(1, 5)),
        (2, 1, "L", 1, 5.5, at(1, 31, 23), at(2, 2)),  # sold in January, known in February
        (3, 1, "L", None, 7.0, at(1, 6), at(1, 6)),  # no amount, but a sale
        (1, 2, "U", 3, 10.0, at(1, 5), at(2, 10)),
        (3, 2, "D", None, None, None, at(2, 11)),
        (4, 1, "L", 1, 1.0, at(2, 1), at(2, 1)),  # known at the cutoff itself: not before it
    ]
    versions = spark.createDataFrame(rows, VERSIONS)
    assert close_jobs.close(spark, versions, ledger, jan, at(2))
    first = ledger_rows(spark, ledger)
    assert first == {(jan, jan): (2, 20.0)}
    assert close_jobs.close(spark, versions, ledger, feb, at(3))
    assert ledger_rows(spark, ledger) == first | {(feb, jan): (0, 15.5), (feb, feb): (1, 1.0)}

    # A correction dated in January is delivered only now: January stays closed, March books it.
    late = versions.unionByName(spark.createDataFrame([(5, 1, "I", 1, 100.0, at(1, 2), at(1, 3))], VERSIONS))
    assert not close_jobs.close(spark, late, ledger, jan, at(2))
    assert close_jobs.close(spark, late, ledger, date(2025, 3, 1), None)
    assert ledger_rows(spark, ledger)[(date(2025, 3, 1), jan)] == (1, 100.0)
    with pytest.raises(ValueError):
        close_jobs.close(spark, late, ledger, date(2024, 12, 1), at(1))


def test_a_stopped_close_is_redone(spark, tmp_dir):
    ledger, jan = f"{tmp_dir}/ledger", date(2025, 1, 1)
    versions = spark.createDataFrame([(1, 1, "L", 2, 10.0, at(1, 5), at(1, 5))], VERSIONS)
    # What a writer leaves that was killed before it finished: rows, but no completion mark.
    stray = spark.createDataFrame([(jan, 9, Decimal(9))], "sale_month date, transaction_change long, revenue_change decimal(38,2)")
    stray.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{ledger}/close_month=2025-01-01")
    assert close_jobs.booked(spark, ledger) is None
    assert close_jobs.close(spark, versions, ledger, jan, at(2))
    assert ledger_rows(spark, ledger) == {(jan, jan): (1, 20.0)}


def test_closes_sum_stored_versions_without_regrouping_sales(spark):
    rows = [
        (1, 1, "L", 2, 10.0, at(1, 5), at(3, 5), at(2, 1)),  # corrected before it landed
        (1, 2, "U", 3, 10.0, at(1, 5), at(2, 1), at(4, 1)),
        (1, 3, "D", None, None, None, at(4, 1), None),
        (2, 1, "L", 1, 4.0, at(1, 6), at(1, 6), None),
    ]
    versions = spark.createDataFrame(rows, VERSIONS + ", valid_to timestamp_ntz")
    for history in (versions, versions.drop("valid_to")):
        standing = {m: close_jobs.standing_totals(history, m and at(m)).first() for m in (2, 3, 4, 5, None)}
        assert {m: (r.transactions, float(r.revenue)) for m, r in standing.items()} == {
            2: (1, 4.0), 3: (2, 34.0), 4: (2, 34.0), 5: (1, 4.0), None: (1, 4.0)
        }
    plan = close_jobs.standing_totals(versions, at(3))._jdf.queryExecution().executedPlan().toString()
    assert "transaction_id" not in plan.split("Exchange")[1].split("\n")[0] and plan.count("Exchange") == 1


def test_refunds_find_the_latest_earlier_purchase(spark):
    rows = [
        (1, "C1", "Mug", 1, at(1, 1)), (2, "C1", "Mug", 2, at(1, 3)), (3, "C1", "Mug", 1, at(1, 3)),
        (4, "C1", "Mug", -1, at(1, 3)),  # purchases of the same moment are not earlier
        (5, "C1", "Mug", -1, at(1, 5, 12)), (6, "C1", "Mug", -1, at(1, 6)), (7, "C1", "mug", -1, at(1, 6)),
        (8, None, "Mug", -1, at(1, 6)), (9, "C000000000", "Mug", 1, at(1, 1)), (10, "C000000000", "Mug", -1, at(1, 6)),
        (11, "C1", None, -1, at(1, 6)), (12, "C1", None, 1, at(1, 1)), (13, "C1", "Mug", 0, at(1, 4)),
        (14, "C1", "Mug", None, at(1, 4)),
    ]
    clean = spark.createDataFrame(rows, "transaction_id long, customer_id string, product_name string, quantity int, sold_at timestamp_ntz")
    got = {r.transaction_id: (r.purchase_id, r.days_to_refund) for r in refund_purchases(clean).collect()}
    assert got == {4: (1, 2), 5: (3, 2), 6: (3, 3), 7: (None, None), 8: (None, None), 10: (None, None), 11: (None, None)}


def test_refund_matching_sorts_once_and_never_joins(spark, data_dir):
    from ledgerlake.plans.clean_jobs import refund_purchase_job

    plan = refund_purchase_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Window ") == 1


def test_refunds_use_more_tasks_for_larger_inputs(spark, data_dir, tmp_dir, monkeypatch):
    from ledgerlake.operators import clean as cleaning
    from ledgerlake.plans.clean_jobs import clean

    clean(spark, f"{data_dir}/sf0.001").write.parquet(f"{tmp_dir}/clean")
    stored = spark.read.parquet(f"{tmp_dir}/clean")
    want = sorted(refund_purchases(stored).collect(), key=str)
    monkeypatch.setattr(cleaning, "TASK_BYTES", 1000)
    found = refund_purchases(stored)
    assert found.rdd.getNumPartitions() > 8 and sorted(found.collect(), key=str) == want
