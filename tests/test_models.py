"""Quality of the learned and statistical jobs on the warehouse tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from ledgerlake.operators import recommend


def test_recommendations_by_popularity_and_taste(spark):
    # Made-up purchases: two circles of customers, each with its own products; e is bought by all, f by none.
    rows = [(f"K{i}", p) for i in range(40) for p in (["a", "b"] if i % 2 else ["c", "d"]) + ["e"]]
    rows = [r for r in rows if r not in {("K1", "b"), ("K2", "d")}]
    bought = spark.createDataFrame(rows, "customer_id string, product_name string")
    catalog = spark.createDataFrame([(p,) for p in "fedcba"], "product_name string")
    items = recommend.fit_items(bought, catalog).cache()
    lists = lambda weight: {
        c: [r.product_name for r in sorted(found, key=lambda r: r.position)]
        for c, found in recommend.recommend(bought, items, weight, k=4).toPandas().groupby("customer_id").apply(
            lambda g: list(g.itertuples()), include_groups=False).items()
    }
    assert lists(0.0)["K1"] == ["c", "b", "d", "f"] and lists(0.0)["K3"] == ["c", "d", "f"]
    assert lists(1.0)["K1"][0] == "b" and lists(1.0)["K2"][0] == "d"
    assert recommend.recommend(bought.limit(0), items, 1.0).count() == 0


def test_customers_are_scored_once_for_all_weights(spark, monkeypatch):
    # Made-up purchases in October and November; the weights are compared in one pass over the customers.
    rows = [(f"K{i}", p, f"2025-{m}-05") for i in range(12) for p, m in (("abc"[i % 3], 10), ("abc"[(i + 1) % 3], 11))]
    bought = spark.createDataFrame(rows, "customer_id string, product_name string, d string").selectExpr(
        "customer_id", "product_name", "cast(d as timestamp_ntz) as first_bought"
    )
    catalog = spark.createDataFrame([(p,) for p in "abcd"], "product_name string")
    passes = []
    score = recommend.recommend_each
    monkeypatch.setattr(recommend, "recommend_each", lambda *a: passes.append(a[2]) or score(*a))
    assert recommend.choose_weight(bought, catalog, "2025-12-01") == 0.0  # all weights find everything
    assert passes == [recommend.WEIGHTS]


def test_best_places_are_those_of_a_full_sort():
    total = np.random.default_rng(1).integers(0, 6, (50, 30)).astype(float)
    total[total == 0] = -np.inf
    total[3, 4:] = -np.inf
    for k in (1, 10, 30, 40):
        want = []
        for i, row in enumerate(total):
            best = [j for j in np.argsort(-row, kind="stable") if np.isfinite(row[j])][:k]
            want += [(i, n + 1, j) for n, j in enumerate(best)]
        assert list(zip(*map(np.ndarray.tolist, recommend.best_places(total, k)))) == want
