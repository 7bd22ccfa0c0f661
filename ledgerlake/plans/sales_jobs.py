"""The sales job's reports over the landed transactions table.

Each function takes a session and a warehouse folder and returns a lazy
DataFrame. Reports follow the job's rule: compute the line total, keep lines
strictly above 100, then aggregate. Keys are used as delivered (no cleaning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import reports
from ledgerlake.operators.ranking import with_position
from ledgerlake.operators.sql import REGION_UNITS_SQL, category_summary, sql
from ledgerlake.operators.transforms import (
    above,
    detail,
    lookup,
    order_desc,
    preview,
    top_k,
    with_line_total,
)
from ledgerlake.operators.quality import check_contract, null_profile
from ledgerlake.plans.tables import transactions
from ledgerlake.schema import TRANSACTION_COLUMNS

THRESHOLD = 100
TOP_K = 5


def priced(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with ``total_amount`` after ``unit_price``."""
    return with_line_total(transactions(spark, folder))


def kept(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Priced transactions whose line total is strictly above ``threshold``."""
    return above(priced(spark, folder), threshold=threshold)


def line_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every transactions row with its rounded line total."""
    return priced(spark, folder)


def high_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows above the threshold, the ten input columns then total_amount."""
    return above(with_line_total(transactions(spark, folder), after=None), threshold=THRESHOLD)


def detail_job(spark: SparkSession, folder: str) -> DataFrame:
    """The transformed_data dataset: kept rows in the nine detail columns."""
    return detail(kept(spark, folder))


def sales_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(kept(spark, folder))


def avg_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_by_region(kept(spark, folder))


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_spend(kept(spark, folder))


def top_customers_job(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    return top_k(reports.customer_spend(kept(spark, folder)), "total_spent", "customer_id", k)


def sort_by_measure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer_spend row in global spend order, with its 1-based position."""
    spend = reports.customer_spend(kept(spark, folder))
    return with_position(spend, order_desc("total_spent", "customer_id"))


def row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.row_counts(priced(spark, folder), THRESHOLD)


def grand_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grand_total(priced(spark, folder))


def category_lookup_job(spark: SparkSession, folder: str, value: str = "Computing") -> DataFrame:
    """The sales_by_category row of one category, matched exactly.

    Catalyst pushes the equality below the aggregate, so only that category's
    rows are aggregated.
    """
    return lookup(reports.sales_by_category(kept(spark, folder)), "category", value)


def preview_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return preview(transactions(spark, folder).select(*TRANSACTION_COLUMNS), n)


def sql_view_job(spark: SparkSession, folder: str, min_qty: int = 5) -> DataFrame:
    """A parameterized SQL statement over transactions bound to the name ``sales``."""
    return sql(spark, REGION_UNITS_SQL, {"sales": transactions(spark, folder)}, {"min_qty": min_qty})


def sql_category_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_summary(spark, priced(spark, folder))


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(transactions(spark, folder))


def table_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_contract(transactions(spark, folder))


__all__ = [name for name in dir() if name.endswith("_job")] + ["priced", "kept"]



# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the warehouse tables. Line totals are computed on the price's
# shortest decimal text and money is summed as DECIMAL, so both engines agree
# to the cent.
PRICED_SQL = """
SELECT transaction_id, customer_id, product_name, category, quantity, unit_price,
       CAST(round(CAST(quantity AS DECIMAL(18,0))
                  * TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,6)), 2) AS DOUBLE) AS total_amount,
       transaction_date, region, sold_at, loaded_at
FROM transactions
"""

KEPT_SQL = f"SELECT * FROM ({PRICED_SQL}) WHERE total_amount > 100"

LINE_TOTAL_SQL = PRICED_SQL

HIGH_VALUE_SQL = f"""
SELECT transaction_id, customer_id, product_name, category, quantity, unit_price,
       transaction_date, region, sold_at, loaded_at, total_amount
FROM ({KEPT_SQL})
"""

DETAIL_SQL = f"""
SELECT transaction_id, customer_id, product_name, category, quantity, unit_price,
       total_amount, transaction_date, region
FROM ({KEPT_SQL})
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_sales,
       count(transaction_id) AS transaction_count
FROM ({KEPT_SQL}) GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

AVG_BY_REGION_SQL = f"""
SELECT region,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_transaction_value,
       rows AS transaction_count,
       CAST(s AS DOUBLE) / 100 AS total_sales
FROM (SELECT region, count(*) AS rows,
             sum(CAST(round(total_amount * 100) AS BIGINT)) AS s,
             count(total_amount) AS n
      FROM ({KEPT_SQL}) GROUP BY region)
ORDER BY total_sales DESC NULLS LAST, region ASC NULLS LAST
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, count(*) AS transaction_count,
       CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_spent
FROM ({KEPT_SQL}) GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_SPEND_SQL})
ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 5
"""

SORT_BY_MEASURE_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST) AS position,
       customer_id, transaction_count, total_spent
FROM ({CUSTOMER_SPEND_SQL})
"""

ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE total_amount > 100) AS rows_kept FROM ({PRICED_SQL})
"""

GRAND_TOTAL_SQL = f"""
SELECT CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total FROM ({PRICED_SQL})
"""

CATEGORY_LOOKUP_SQL = f"SELECT * FROM ({SALES_BY_CATEGORY_SQL}) WHERE category = 'Computing'"

PREVIEW_SQL = """
SELECT * FROM transactions
ORDER BY transaction_id NULLS FIRST, customer_id NULLS FIRST, product_name NULLS FIRST,
         category NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
         transaction_date NULLS FIRST, region NULLS FIRST, sold_at NULLS FIRST, loaded_at NULLS FIRST
LIMIT 5
"""

SQL_VIEW_SQL = """
SELECT region, count(*) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS units
FROM transactions WHERE quantity >= 5 GROUP BY region
"""

SQL_CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS transaction_count,
       CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_sales
FROM ({PRICED_SQL}) GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

NULL_PROFILE_SQL = """
UNPIVOT (SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                count(*) FILTER (WHERE product_name IS NULL) AS product_name,
                count(*) FILTER (WHERE category IS NULL) AS category,
                count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
                count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
                count(*) FILTER (WHERE region IS NULL) AS region,
                count(*) FILTER (WHERE sold_at IS NULL) AS sold_at,
                count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
         FROM transactions)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""


def _spark_type_name(column: str) -> str:
    """DuckDB expression naming ``column``'s type in Spark's simple form."""
    return (
        f"CASE typeof(any_value({column})) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
        f"WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' "
        f"WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof(any_value({column}))) END"
    )


TABLE_CONTRACT_SQL = f"""
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_date IS NOT NULL
                          AND (NOT regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               OR try_strptime(transaction_date, '%Y-%m-%d') IS NULL)) AS bad_dates,
         {_spark_type_name("transaction_id")} AS t_id, {_spark_type_name("customer_id")} AS t_cust,
         {_spark_type_name("product_name")} AS t_prod, {_spark_type_name("category")} AS t_cat,
         {_spark_type_name("quantity")} AS t_qty, {_spark_type_name("unit_price")} AS t_price,
         {_spark_type_name("transaction_date")} AS t_date, {_spark_type_name("region")} AS t_region
  FROM transactions)
SELECT column_name, expected_type, actual_type, n AS row_count, uncastable_count,
       actual_type IS NOT NULL AND uncastable_count = 0 AS ok
FROM (
  SELECT 'transaction_id' AS column_name, 'bigint' AS expected_type, t_id AS actual_type, n, 0 AS uncastable_count FROM t
  UNION ALL SELECT 'customer_id', 'string', t_cust, n, 0 FROM t
  UNION ALL SELECT 'product_name', 'string', t_prod, n, 0 FROM t
  UNION ALL SELECT 'category', 'string', t_cat, n, 0 FROM t
  UNION ALL SELECT 'quantity', 'int', t_qty, n, 0 FROM t
  UNION ALL SELECT 'unit_price', 'double', t_price, n, 0 FROM t
  UNION ALL SELECT 'transaction_date', 'date', t_date, n, bad_dates FROM t
  UNION ALL SELECT 'region', 'string', t_region, n, 0 FROM t
  UNION ALL SELECT 'store_id', 'string', NULL, n, NULL FROM t)
"""
