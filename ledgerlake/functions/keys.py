"""Normalization of keys and labels, and parsing of sale-date text.

Store systems send ids and labels in case and white-space variants
(``c000000123``, `` Metro  ``, ``AUDIO``). These expressions give the canonical
form used by the clean sales table. All are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_key(c="customer_id") -> Column:
    """Shopper id: spaces trimmed, upper case, empty as null."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def label_key(c) -> Column:
    """Category or region label: trimmed, first character upper case, rest lower, empty as null."""
    t = F.trim(_col(c))
    return F.nullif(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))), F.lit(""))


def product_key(c="product_name") -> Column:
    """Product name with surrounding spaces trimmed; otherwise compared exactly."""
    return F.trim(_col(c))


# Sale-date text forms accepted by the clean table, as (name, pattern, format).
DATE_FORMS = [
    ("iso", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("dmy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    ("compact", r"^[0-9]{8}$", "yyyyMMdd"),
]


def _try_date(text: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(fmt))


def iso_date(c) -> Column:
    """The real date written exactly as YYYY-MM-DD, else null."""
    text = _col(c)
    return F.when(text.rlike(DATE_FORMS[0][1]), _try_date(text, DATE_FORMS[0][2]))


def sale_date(c="transaction_date") -> Column:
    """The date named by YYYY-MM-DD, DD/MM/YYYY or YYYYMMDD text; null otherwise."""
    text = _col(c)
    expr = None
    for _, pattern, fmt in DATE_FORMS:
        branch = (text.rlike(pattern), _try_date(text, fmt))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def date_form(c="transaction_date") -> Column:
    """Classify date text as 'iso', 'dmy', 'compact', 'empty', 'null' or 'other'.

    dmy and compact count only when they name a real date.
    """
    text = _col(c)
    expr = F.when(text.isNull(), F.lit("null")).when(F.trim(text) == "", F.lit("empty"))
    for name, pattern, fmt in DATE_FORMS:
        expr = expr.when(text.rlike(pattern) & _try_date(text, fmt).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("other"))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps, no time-zone shifts)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
