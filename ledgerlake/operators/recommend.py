"""Product recommendations learned from which products the same customers buy.

Alternating least squares gives each product a position among the others; a customer's taste
is the mean position of what they bought. A product's score is its popularity (the logarithm
of its buyers) plus ``weight`` times how much nearer to that taste it lies than other products.
Each customer is scored against the whole catalog at once, so nothing but the catalog, which is
bounded, is copied to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schema import GUEST_CUSTOMER

#: Largest catalog that is scored; its positions take about 100 bytes a product in every task.
MAX_PRODUCTS = 200_000
#: Weights that ``choose_weight`` compares; 0 is popularity alone.
WEIGHTS = (0.0, 0.1, 0.3)
#: Customers scored at once.
ROWS = 256


def purchases(clean: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_name, first_bought) of known customers and catalog products."""
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_CUSTOMER)
    rows = clean.where(known & (F.col("quantity") > 0)).join(products.select("product_name"), "product_name", "left_semi")
    return rows.groupBy("customer_id", "product_name").agg(F.min("sold_at").alias("first_bought"))


def fit_items(bought: DataFrame, products: DataFrame, rank: int = 16, seed: int = 7) -> DataFrame:
    """The catalog as (place, product_name, buyers, position), places by name; unsold products lie nowhere."""
    order = Window.orderBy("product_name")  # a row per catalog product
    catalog = products.select("product_name").distinct().withColumn("place", F.row_number().over(order) - 1)
    user = F.shiftrightunsigned(F.xxhash64("customer_id"), 33).cast("int").alias("user")
    seen = bought.join(catalog, "product_name").select(user, F.col("place").alias("item"), F.lit(1.0).alias("rating"))
    items = catalog.join(bought.groupBy("product_name").agg(F.count("*").alias("buyers")), "product_name", "left")
    items = items.select("place", "product_name", F.coalesce("buyers", F.lit(0)).alias("buyers"))
    if seen.isEmpty():
        return items.withColumn("position", F.lit(None).cast("array<float>"))
    als = ALS(rank=rank, maxIter=5, implicitPrefs=True, alpha=10.0, userCol="user", itemCol="item", ratingCol="rating", seed=seed)
    factors = als.fit(seen).itemFactors.select(F.col("id").alias("place"), F.col("features").alias("position"))
    return items.join(factors, "place", "left")


def recommend(bought: DataFrame, items: DataFrame, weight: float, k: int = 10) -> DataFrame:
    """(customer_id, position, product_name): the ``k`` best products that each customer hasn't bought.

    Customers are those in ``bought``. Ties go to the name that comes first. Raises ``ValueError``
    for catalogs of more than ``MAX_PRODUCTS``.
    """
    return recommend_each(bought, items, [weight], k).drop("choice")


def best_places(total: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position from 1, column) of each row's ``k`` largest finite values, ties by column."""
    last = max(total.shape[1] - k, 0)
    enough = np.partition(total, last, axis=1)[:, last, None]  # each row's k-th largest value
    row, place = np.nonzero((total >= enough) & np.isfinite(total))
    order = np.lexsort((place, -total[row, place], row))
    row, place = row[order], place[order]
    position = np.arange(len(row)) - np.searchsorted(row, row) + 1
    return row[position <= k], position[position <= k], place[position <= k]


def recommend_each(bought: DataFrame, items: DataFrame, weights: Sequence[float], k: int = 10) -> DataFrame:
    """As ``recommend`` for several weights at once; ``choice`` is the place of the weight in ``weights``."""
    rows = items.orderBy("place").limit(MAX_PRODUCTS + 1).collect()
    if len(rows) > MAX_PRODUCTS:
        raise ValueError(f"the catalog has more than {MAX_PRODUCTS} products")
    names = np.array([r.product_name for r in rows], object)
    popular = np.log1p([float(r.buyers) for r in rows])
    rank = max((len(r.position) for r in rows if r.position), default=1)
    places = np.array([r.position or [0.0] * rank for r in rows], np.float32).reshape(len(rows), rank)

    def score(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                owned = part.column("owned").to_pylist()
                taste = np.array([places[own].mean(0) for own in owned])
                near = taste @ places.T
                near = (near - near.mean(1, keepdims=True)) / np.maximum(near.std(1, keepdims=True), 1e-9)
                having = np.repeat(np.arange(len(owned)), [len(own) for own in owned]), np.concatenate(owned)
                for choice, weight in enumerate(weights):
                    total = popular + weight * near
                    total[having] = -np.inf
                    row, position, place = best_places(total, k)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("customer_id").take(pa.array(row)), pa.array(position, pa.int32()),
                         pa.array(names[place], pa.string()), pa.array(np.full(len(row), choice), pa.int32())],
                        ["customer_id", "position", "product_name", "choice"],
                    )

    # A customer's products are at most the catalog.
    owned = bought.join(F.broadcast(items.select("product_name", "place")), "product_name")
    owned = owned.groupBy("customer_id").agg(F.collect_set("place").alias("owned"))
    return owned.mapInArrow(score, "customer_id string, position int, product_name string, choice int")


def hit_share(listed: DataFrame, later: DataFrame) -> DataFrame:
    """One row: customers in ``later``, and the share of them with a later purchase on their list."""
    on_list = listed.select("customer_id", "product_name", F.lit(1).alias("hit"))
    hits = later.join(on_list, ["customer_id", "product_name"], "left")
    each = hits.groupBy("customer_id").agg(F.count("hit").alias("hits"))
    return each.agg(F.count("*").alias("buyers"), F.avg((F.col("hits") > 0).cast("double")).alias("share"))


def choose_weight(bought: DataFrame, products: DataFrame, cutoff: str) -> float:
    """The weight with the most hits in the month before ``cutoff``, fitted on purchases before it."""
    end = datetime.fromisoformat(cutoff)
    start = end.replace(year=end.year - (end.month == 1), month=(end.month - 2) % 12 + 1)
    first, last = (F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz") for x in (start, end))
    past = bought.where(F.col("first_bought") < first)
    later = bought.where((F.col("first_bought") >= first) & (F.col("first_bought") < last))
    items = fit_items(past, products).cache()
    try:
        # Only later buyers can have a hit, so only they are scored.
        listed = recommend_each(past.join(later.select("customer_id").distinct(), "customer_id", "left_semi"), items, WEIGHTS)
        found = listed.join(later, ["customer_id", "product_name"]).groupBy("choice")
        hits = {r.choice: r.buyers for r in found.agg(F.count_distinct("customer_id").alias("buyers")).collect()}
    finally:
        items.unpersist()
    return max(WEIGHTS, key=lambda w: (hits.get(WEIGHTS.index(w), 0), -w))
