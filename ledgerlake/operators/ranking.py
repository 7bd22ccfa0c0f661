"""Global row positions without funnelling every row into one task.

``row_number()`` over a window with no partition moves the whole table into a
single partition. Instead the table is range-sorted across many tasks, written
out once (so the two passes below see the same partitions), each partition's
row count is taken, and a small offsets table (one row per partition, whose size
is bounded by the shuffle width, not by the data) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.storage import stable


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` globally by ``order`` and add ``name``, the 1-based place in that order.

    ``order`` must be a total order (break every tie) for positions to be unique.
    """
    sorted_df = stable(
        df.orderBy(*order).select(
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
            "*",
        )
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # _mid packs the partition id in its upper 31 bits and the row index in the lower 33.
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    cols = [c for c in sorted_df.columns if c not in ("_pid", "_mid")]
    # A broadcast join keeps the sorted side's partitions and their row order,
    # so the result already comes out in position order without another sort.
    return sorted_df.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + local_index + 1).cast("long").alias(name), *cols
    )
