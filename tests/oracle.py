"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["transactions", "feed_lines", "corrections", "shoppers", "products"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(folder: str, text: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(text).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, text: str, ordered: bool = False, digits: int = 6) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_rows(folder, text)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [
            tuple(_norm(v, digits) for v in r) for r in want
        ]
    else:
        g, w = as_bag(got, digits), as_bag(want, digits)
        missing, extra = w - g, g - w
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
