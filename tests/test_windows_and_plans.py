"""Skew-safe window helpers against brute force, and the shape of the report plans."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import with_position
from ledgerlake.operators.windows import count_strictly_before, running_totals, top_per_group
from ledgerlake.plans import sales_jobs


def _made_up(spark, n=3000, seed=3):
    """Made-up rows where group 'hot' holds a third of everything and values tie often."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 20)}"
        rows.append((i, g, rnd.randint(0, 40), rnd.randint(0, 5)))
    return spark.createDataFrame(rows, "id long, grp string, v int, day int"), pd.DataFrame(
        rows, columns=["id", "grp", "v", "day"]
    )


def test_top_per_group_with_ties_matches_brute_force(spark):
    df, pdf = _made_up(spark)
    got = {(r["grp"], r["id"], r["rank"]) for r in
           top_per_group(df, ["grp"], [F.col("v").desc()], 10, "rank", ties=True, salts=7).collect()}
    pdf["rank"] = pdf.groupby("grp")["v"].rank(method="min", ascending=False).astype(int)
    want = {(g, i, r) for g, i, r in pdf[pdf["rank"] <= 10][["grp", "id", "rank"]].itertuples(index=False)}
    assert got == want


def test_top_per_group_row_number(spark):
    df, pdf = _made_up(spark)
    got = {(r["grp"], r["id"]) for r in
           top_per_group(df, ["grp"], [F.col("v").desc(), F.col("id").asc()], 3, "position", salts=5).collect()}
    ordered = pdf.sort_values(["grp", "v", "id"], ascending=[True, False, True])
    want = {(g, i) for g, i in ordered.groupby("grp").head(3)[["grp", "id"]].itertuples(index=False)}
    assert got == want


def test_running_totals_match_cumsum(spark):
    df, pdf = _made_up(spark)
    out = running_totals(df, "grp", ["day", "id"], F.col("v").cast("decimal(20,2)"), F.col("day"), "n", "s")
    got = {r["id"]: (r["n"], float(r["s"])) for r in out.collect()}
    pdf = pdf.sort_values(["grp", "day", "id"])
    pdf["n"] = pdf.groupby("grp").cumcount() + 1
    pdf["s"] = pdf.groupby("grp")["v"].cumsum()
    assert got == {i: (n, float(s)) for i, n, s in pdf[["id", "n", "s"]].itertuples(index=False)}


def test_global_position_and_strict_counts(spark):
    df, pdf = _made_up(spark)
    placed = with_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = pdf.sort_values(["v", "id"], ascending=[False, True])["id"].tolist()
    assert [r["id"] for r in sorted(placed, key=lambda r: r["position"])] == want
    assert sorted(r["position"] for r in placed) == list(range(1, len(want) + 1))
    smaller = {r["id"]: r["s"] for r in count_strictly_before(df, "v", False, "s").collect()}
    assert all(smaller[i] == int((pdf["v"] < v).sum()) for i, v in zip(pdf["id"], pdf["v"]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (sales_jobs.sales_by_category_job, sales_jobs.avg_by_region_job, sales_jobs.customer_spend_job):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "TakeOrderedAndProject" in _plan(sales_jobs.top_customers_job(spark, folder))


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(sales_jobs.sales_by_category_job(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "sold_at" not in scan and "loaded_at" not in scan and "region" not in scan
    lookup = _plan(sales_jobs.category_lookup_job(spark, folder, "Computing"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Computing)" in lookup


def test_first_arrivals_use_more_tasks_for_larger_inputs(spark, tmp_dir, monkeypatch):
    from ledgerlake.operators import clean

    rows = spark.range(4000).selectExpr("id % 1000 AS transaction_id", "id AS loaded_at", "id AS price")
    rows.write.parquet(f"{tmp_dir}/sales")
    stored = spark.read.parquet(f"{tmp_dir}/sales")
    assert clean.spread(stored, "transaction_id") is stored
    monkeypatch.setattr(clean, "TASK_BYTES", 1000)
    assert clean.spread(stored, "transaction_id").rdd.getNumPartitions() > 8
    firsts = clean.first_arrivals(stored)
    assert firsts.count() == 1000 and firsts.where("price <> transaction_id").isEmpty()


def test_no_task_sorts_all_rows_that_it_reads(spark, data_dir):
    from ledgerlake.plans.clean_jobs import clean

    plan = _plan(clean(spark, os.path.join(data_dir, "sf0.001")))
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
