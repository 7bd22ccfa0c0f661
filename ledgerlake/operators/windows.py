"""Skew-safe window computations.

A window partitioned by a hot key (the guest account holds about a tenth of all
sales) puts that whole key into one task. The helpers here split such work:

* ``top_per_group`` ranks inside salted sub-groups first and keeps only local
  winners, then ranks the few candidates per group.
* ``running_totals`` splits each key's ordered rows into day buckets, adds the
  totals of earlier buckets as an offset, and runs the window per (key, bucket).
* ``prefix_before`` computes, for every row of a globally sorted table, the sum
  of a value over all earlier rows, using per-partition totals instead of a
  single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.storage import stable

DEFAULT_SALTS = 64


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    ties: bool = False,
    salt_of: Column | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows of ``df`` whose place within ``group`` under ``order`` is at most ``k``.

    With ``ties`` the place is ``rank()`` (1 plus the rows strictly before it, so
    ties at the cut are all kept); otherwise ``row_number()`` on a total order.
    A row's place inside any subset is at most its place in the whole group, so
    ranking within ``salts`` random sub-groups and keeping local places <= k
    loses no winner; ranking the candidates again gives exact places.
    """
    group = list(group)
    salt = salt_of if salt_of is not None else F.xxhash64(*df.columns)
    place = F.rank if ties else F.row_number
    local_w = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
        .withColumn("_local", place().over(local_w))
        .where(F.col("_local") <= k)
        .drop("_salt", "_local")
    )
    final_w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(name, place().over(final_w).cast("int")).where(F.col(name) <= k)


def running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    bucket: Column,
    count_name: str = "running_count",
    sum_name: str = "running_sum",
) -> DataFrame:
    """Per ``key``, the 1-based place of each row in ``order`` and the running sum of ``value``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    the day of the first order column). Rows are windowed per (key, bucket), and
    each bucket starts from the count and sum of the key's earlier buckets, taken
    from a small per-bucket table. A hot key is spread over its buckets.
    ``value`` must be a decimal or integer so that the sums are exact.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_v", value)
    per_bucket = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bn"), F.sum("_v").alias("_bs"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_on"),
        F.sum("_bs").over(earlier).alias("_os"),
    )
    local = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(offsets, [key, "_bucket"])
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.select(
        *df.columns,
        (F.col("_on") + F.count(F.lit(1)).over(local)).cast("long").alias(count_name),
        (F.coalesce(F.col("_os"), zero) + F.coalesce(F.sum("_v").over(local), zero)).alias(sum_name),
    )


def prefix_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """``df`` sorted by ``order`` with ``name``: the sum of ``value`` over all earlier rows.

    The sort is range-partitioned over many tasks and written once so both
    passes see the same partitions. Each partition's total is taken, a table of
    partition offsets (one row per partition) is broadcast back, and the local
    prefix inside a partition is a window over that partition's rows only.
    """
    sorted_df = stable(
        df.orderBy(*order).select(
            F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"), "*"
        )
    )
    totals = sorted_df.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    cols = [c for c in sorted_df.columns if c not in ("_pid", "_mid")]
    return sorted_df.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.coalesce(F.sum(value).over(local), F.lit(0))).alias(name)
    )


def count_strictly_before(df: DataFrame, column: str, descending: bool, name: str) -> DataFrame:
    """Add ``name``: how many rows of ``df`` have a strictly smaller (or larger) ``column``.

    Rows are first reduced to distinct values with their multiplicities; the
    prefix sum over distinct values gives the count of all strictly-earlier rows,
    which is joined back on the value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(column).desc() if descending else F.col(column).asc()
    before = prefix_before(counts, [key], "_n", name).select(column, name)
    return df.join(before, column, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
