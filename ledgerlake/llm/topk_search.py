"""Exact top-k inner-product search with cover trees over both queries and vectors.

Vectors and queries are cut into blocks, and every pair of blocks is searched in a task of
its own, so memory does not grow with either side; the best of each block then compete.
Within a task both sides are indexed by a cover tree. A pair of nodes is pruned when even
its best possible inner product, given both covering radii, is below the worst kth score
of the node's queries.

Vectors that are null, empty, or hold a null or non-finite component take no part. A query
is compared with vectors of its own length, other than those that carry its id. Ties go to
the smaller id. Scores are exact while they fit a double's 53 bits.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class CoverTree:
    """Nodes over the rows of ``points``; each covers its rows within ``radius`` of its centre.

    A node's rows are ``order[first:last]``. Children's centres are more than ``shrink``
    times the parent's radius apart; after ``fan_out`` of them, one more child takes the rest.
    """

    def __init__(self, points: np.ndarray, leaf: int, shrink: float = 0.7, fan_out: int = 24):
        self.points, self.order = points, np.arange(len(points))
        self.norms = np.einsum("ij,ij->i", points, points)
        self.centre, self.radius, self.first, self.last, self.children = [], [], [], [], []
        todo = [(0, len(points), None)]
        while todo:
            first, last, parent = todo.pop()
            rows = self.order[first:last]
            distance = self._distance(rows[0], rows)
            node, radius = len(self.centre), float(distance.max())
            for name, value in (("centre", rows[0]), ("radius", radius), ("first", first), ("last", last)):
                getattr(self, name).append(value)
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if len(rows) <= leaf or radius == 0:
                continue
            parts = []
            while len(rows) and len(parts) < fan_out:
                near = distance <= radius * shrink
                parts.append(rows[near])
                rows = rows[~near]
                distance = self._distance(rows[0], rows) if len(rows) else distance
            parts += [rows] if len(rows) else []
            self.order[first:last] = np.concatenate(parts)
            for part in parts:
                todo.append((first, first + len(part), node))
                first += len(part)
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)
        self.largest = np.array([np.sqrt(self.norms[self.order[a:b]].max()) for a, b in zip(self.first, self.last)])

    def _distance(self, one: int, rows: np.ndarray) -> np.ndarray:
        square = self.norms[rows] + self.norms[one] - 2 * (self.points[rows] @ self.points[one])
        return np.sqrt(np.maximum(square, 0))


def best_possible(queries: CoverTree, q: int, data: CoverTree, nodes: np.ndarray) -> np.ndarray:
    """The largest inner product that any pair below query node ``q`` and each data node can have."""
    cq, cx = queries.centre[q], data.centre[nodes]
    inner = data.points[cx] @ queries.points[cq]
    apart = np.sqrt(np.maximum(queries.norms[cq] + data.norms[cx] - 2 * inner, 0))
    rq, rx = queries.radius[q], data.radius[nodes]
    by_centres = inner + np.sqrt(queries.norms[cq]) * rx + np.sqrt(data.norms[cx]) * rq + rq * rx
    gap = np.maximum(apart - rq - rx, 0)
    by_gap = (queries.largest[q] ** 2 + data.largest[nodes] ** 2 - gap**2) / 2
    return np.minimum(by_centres, by_gap) * (1 + 1e-9) + 1e-3 + 1e-9 * queries.largest[q] * data.largest[nodes]


def search(query_ids, query_points, ids, points, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``k`` best rows per query, best first; -inf where there are fewer."""
    queries, data = CoverTree(query_points, 64), CoverTree(points, 256)
    scores = np.full((len(query_ids), k), -np.inf)
    found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def visit(q: int, nodes: np.ndarray) -> None:
        own = queries.order[queries.first[q] : queries.last[q]]
        bounds = best_possible(queries, q, data, nodes)
        nodes = nodes[bounds >= scores[own, -1].min()]
        if queries.children[q]:
            wide = [n for n in nodes if data.children[n] and data.radius[n] >= queries.radius[q]]
            split = [c for n in wide for c in data.children[n]]
            nodes = np.array([*set(nodes.tolist()).difference(wide), *split], np.int64)
            for child in queries.children[q]:
                visit(child, nodes)
            return
        heap = [(-b, n) for b, n in zip(best_possible(queries, q, data, nodes).tolist(), nodes.tolist())]
        heapq.heapify(heap)
        while heap and -heap[0][0] >= scores[own, -1].min():
            _, node = heapq.heappop(heap)
            if data.children[node]:
                below = np.array(data.children[node])
                for b, n in zip(best_possible(queries, q, data, below).tolist(), below.tolist()):
                    heapq.heappush(heap, (-b, n))
                continue
            rows = data.order[data.first[node] : data.last[node]]
            new = query_points[own] @ points[rows].T
            new[query_ids[own][:, None] == ids[rows][None, :]] = -np.inf
            both = np.concatenate([scores[own], new], 1)
            both_ids = np.concatenate([found[own], np.broadcast_to(ids[rows], new.shape)], 1)
            top = np.lexsort((both_ids, -both), axis=-1)[:, :k]
            scores[own], found[own] = np.take_along_axis(both, top, 1), np.take_along_axis(both_ids, top, 1)

    if len(query_ids) and len(ids):
        visit(0, np.array([0]))
    return scores, found


def usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def top_k_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector: str = "embedding",
    vector_block: int = 16384,
    query_block: int = 4096,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` with the largest inner product."""

    def rows(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), values.alias("vector")).filter(
            usable(F.col("vector")) & F.col("id").isNotNull()
        )

    data, asked = rows(vectors), rows(queries).dropDuplicates(["id"])
    vector_blocks = max(1, -(-data.count() // vector_block))
    query_blocks = max(1, -(-asked.count() // query_block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    data = data.select("*", own(vector_blocks).alias("x"), every(query_blocks).alias("q"), F.size("vector").alias("d"))
    asked = asked.select("*", own(query_blocks).alias("q"), every(vector_blocks).alias("x"), F.size("vector").alias("d"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def best(some: pa.Table, other: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        if not some.num_rows or not other.num_rows:
            return schema.empty_table()
        query_ids, points = matrix(some)
        scores, ids = search(query_ids, points, *matrix(other), k)
        real = np.isfinite(scores)
        score = np.clip(scores[real], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        return pa.table([np.repeat(query_ids, k)[real.ravel()], ids[real], score], schema=schema)

    keys = ["d", "x", "q"]
    found = asked.groupBy(keys).cogroup(data.groupBy(keys)).applyInArrow(best, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
