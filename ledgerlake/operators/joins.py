"""Joins against master tables that stay fast when one key is hot.

``broadcast_if_small`` broadcasts a side only when the optimizer's size estimate
proves it small, and otherwise leaves the plan to a shuffle join (which adaptive
execution may still turn into a broadcast at run time).

``skew_join`` salts the hot keys of the large side: each hot key's rows are
spread over ``salts`` sub-keys and the matching rows of the other side are
copied once per sub-key, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is broadcast explicitly.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (from file sizes and statistics)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size.toString()) if hasattr(size, "toString") else int(size)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``limit`` bytes."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 7) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a ``fraction`` sample.

    The sample only picks which keys to salt; every row is still joined.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    rows = counts.where(F.col("_n") >= F.greatest(total * share, F.lit(1)))
    rows = rows.orderBy(F.desc("_n"), key).limit(1000).collect()
    return [r[key] for r in rows]


def skew_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence | None = None,
    salts: int = 32,
    salt_of: str | None = None,
) -> DataFrame:
    """Equi-join ``large`` and ``small`` on ``key`` with hot keys of ``large`` salted.

    ``small`` must have at most one row per key for the copy to be exact (a
    master table). ``hot`` defaults to the keys found by ``hot_keys``. Rows of a
    hot key get a salt from a hash of ``salt_of`` (default: all columns).
    """
    hot = list(hot) if hot is not None else hot_keys(large, key)
    if not hot:
        return large.join(broadcast_if_small(small), key, how)
    is_hot = F.col(key).isin(hot)
    seed_cols = [salt_of] if salt_of else large.columns
    left = large.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*seed_cols), F.lit(salts))).otherwise(0))
    right = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    return left.join(broadcast_if_small(right), [key, "_salt"], how).drop("_salt")
