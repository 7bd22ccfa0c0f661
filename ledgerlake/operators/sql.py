"""SQL over named DataFrames.

``sql`` binds DataFrames to view names (replacing earlier bindings of the same
name) and runs a statement with optional named parameters. Catalyst inlines the
views, so SQL and DataFrame code compile to the same plans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register each of ``tables`` as a temp view under its key and run ``text``.

    Named parameters (``:name``) in ``text`` are bound from ``args`` as literals,
    never spliced into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


# The category report over every row of a sales view (no threshold): row count
# first, then revenue exact to the cent, largest revenue first.
CATEGORY_SUMMARY_SQL = """
SELECT category,
       COUNT(*) AS transaction_count,
       CAST(SUM(TRY_CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_sales
FROM sales
GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

# Sales per region among lines of at least :min_qty units.
REGION_UNITS_SQL = """
SELECT region, COUNT(*) AS transaction_count, SUM(quantity) AS units
FROM sales
WHERE quantity >= :min_qty
GROUP BY region
"""


def category_summary(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """``CATEGORY_SUMMARY_SQL`` over ``sales``, which must carry ``total_amount``."""
    return sql(spark, CATEGORY_SUMMARY_SQL, {"sales": sales})
