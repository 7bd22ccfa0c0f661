"""Row-level steps of the sales job: line total, threshold, projection, lookup,
ordering, top-k and preview.

Every function maps a DataFrame to a DataFrame and runs no action, so they chain
with ``DataFrame.transform`` and Catalyst fuses them into one scan-side stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import line_total
from ledgerlake.schema import DETAIL_COLUMNS


def with_line_total(
    df: DataFrame,
    quantity: str = "quantity",
    price: str = "unit_price",
    name: str = "total_amount",
    after: str | None = "unit_price",
) -> DataFrame:
    """Add or replace ``name``: quantity * price, exact, rounded half up to cents.

    The column is placed right after ``after`` (appended when ``after`` is None
    or absent). Any existing column of that name is replaced.
    """
    total = line_total(quantity, price).alias(name)
    cols = [c for c in df.columns if c != name]
    if after is None or after not in cols:
        return df.select(*cols, total)
    out = []
    for c in cols:
        out.append(F.col(c))
        if c == after:
            out.append(total)
    return df.select(*out)


def above(df: DataFrame, column: str = "total_amount", threshold: float = 100) -> DataFrame:
    """Keep rows whose ``column`` is strictly above ``threshold``; nulls are dropped."""
    return df.where(F.col(column) > F.lit(threshold))


def detail(df: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
    """Project the detail columns in their fixed order; other columns are dropped."""
    return df.select(*columns)


def lookup(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def order_desc(measure: str, ties: Sequence[str] | str) -> list:
    """Sort keys: ``measure`` descending with nulls last, then ``ties`` ascending, nulls last."""
    ties = [ties] if isinstance(ties, str) else list(ties)
    return [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in ties]


def sort_desc(df: DataFrame, measure: str, ties: Sequence[str] | str) -> DataFrame:
    """Global descending sort on ``measure`` with a deterministic tie-break."""
    return df.orderBy(*order_desc(measure, ties))


def top_k(df: DataFrame, measure: str, ties: Sequence[str] | str, k: int = 5) -> DataFrame:
    """The ``k`` rows that sort first under ``sort_desc``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows and
    only those reach the final merge, so no global sort is run.
    """
    return sort_desc(df, measure, ties).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (default: every column), ascending, nulls first."""
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
