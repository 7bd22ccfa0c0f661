"""ledgerlake: sales-transaction analytics as composable Spark DataFrame jobs.

The library reads landed sales data (Parquet tables or dropped CSV files), derives
line totals with exact decimal arithmetic, filters high-value sales and builds
revenue reports, clean-table loads, change-feed merges, streaming jobs and data
quality checks. Every function takes the caller's ``SparkSession`` or
``DataFrame``; nothing creates or reconfigures a session.
"""

__version__ = "0.1.0"
