"""Bounded samples of a table, picked by the hash of an id, so that every run picks the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, n: int, by: str | None = None) -> DataFrame:
    """The distinct ``rows`` with the ``n`` lowest hashes of ``id``, of each value of ``by`` if given.

    A cut-off that follows from the number of ids lets only about 2 ``n`` rows pass to be ranked,
    however many there are. Null ids count as one id. Values of ``by`` must be few.
    """
    place = F.xxhash64("id").cast("double") / 2.0**64 + 0.5  # from 0 to 1
    counts = rows.groupBy(*([by] if by else [])).agg((F.approx_count_distinct("id") + 1).alias("_ids"))
    if by is None:
        return rows.where(place < 2.0 * n / counts.first()["_ids"]).distinct().orderBy(F.xxhash64("id"), "id").limit(n)
    near = rows.join(F.broadcast(counts), by).where(place < 2.0 * n / F.col("_ids")).drop("_ids").distinct()
    order = F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64("id"), "id"))
    return near.withColumn("_order", order).where(F.col("_order") <= n).drop("_order")
