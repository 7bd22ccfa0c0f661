"""Jobs over the clean sales table (one row per transaction_id, normalized keys).

Each job rebuilds the clean rows from the landed transactions lazily, so the
deduplicating aggregate and the report fuse into one plan. The load job writes
the clean table itself, partitioned by sale date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import analytics, approx, enrich, quality
from ledgerlake.functions.keys import customer_key
from ledgerlake.operators.clean import clean_sales
from ledgerlake.operators.features import monthly_features
from ledgerlake.operators.joins import hot_keys
from ledgerlake.operators.product_names import resolve_names
from ledgerlake.operators.refunds import refund_purchases
from ledgerlake.plans.tables import products, shoppers, transactions
from ledgerlake.schema import CLEAN_COLUMNS, GUEST_CUSTOMER
from ledgerlake.storage import rebalanced, scratch_path


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(transactions(spark, folder))


def write_clean_table(clean_df: DataFrame, path: str) -> str:
    """Write the clean table as Parquet partitioned by the UTC sale date; a rerun replaces it."""
    (
        rebalanced(clean_df.withColumn("sale_date", F.to_date("sold_at")), "sale_date")
        .write.mode("overwrite")
        .partitionBy("sale_date")
        .parquet(path)
    )
    return path


def dedup_load_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and store the clean table, then return it as read back from storage."""
    path = write_clean_table(clean(spark, folder), target or scratch_path(spark, "clean_sales"))
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def clean_sales_by_category_job(spark, folder):
    return analytics.clean_category_report(clean(spark, folder))


def daily_category_sales_job(spark, folder):
    return analytics.daily_category_sales(clean(spark, folder))


def monthly_region_pivot_job(spark, folder):
    return analytics.monthly_region_pivot(clean(spark, folder))


def region_category_rollup_job(spark, folder):
    return analytics.region_category_rollup(clean(spark, folder))


def category_revenue_share_job(spark, folder):
    return analytics.category_revenue_share(clean(spark, folder))


def customer_running_spend_job(spark, folder):
    return analytics.customer_running_spend(clean(spark, folder))


def customer_rank_in_region_job(spark, folder):
    return analytics.customer_rank_in_region(clean(spark, folder))


def top_products_per_category_job(spark, folder):
    return analytics.top_products_per_category(clean(spark, folder))


def category_moving_average_job(spark, folder):
    return analytics.category_moving_average(clean(spark, folder))


def month_over_month_job(spark, folder):
    return analytics.month_over_month(clean(spark, folder))


def weekday_hour_job(spark, folder):
    return analytics.weekday_hour(clean(spark, folder))


def cohort_retention_job(spark, folder):
    return analytics.cohort_retention(clean(spark, folder))


def repeat_purchase_rate_job(spark, folder):
    return enrich.repeat_purchase_rate(clean(spark, folder), shoppers(spark, folder))


def customer_rfm_job(spark, folder):
    return analytics.customer_rfm(clean(spark, folder))


def catalog_enrichment_job(spark, folder):
    return enrich.catalog_enrichment(clean(spark, folder), products(spark, folder))


def shopper_enrichment_job(spark, folder):
    """Clean sales with shopper profiles; hot customer ids are found on a sample of the raw feed.

    Sampling the landed rows (a scan, no shuffle) finds the same hot keys as
    sampling the clean table, without computing the deduplication twice.
    """
    raw_keys = transactions(spark, folder).select(customer_key("customer_id").alias("customer_id"))
    hot = hot_keys(raw_keys, "customer_id")
    return enrich.shopper_enrichment(clean(spark, folder), shoppers(spark, folder), hot=hot)


def price_anomalies_job(spark, folder):
    return enrich.price_anomalies(clean(spark, folder), products(spark, folder))


def refund_summary_job(spark, folder):
    return analytics.refund_summary(clean(spark, folder))


def product_refund_rate_job(spark, folder):
    return analytics.product_refund_rate(clean(spark, folder))


def refund_purchase_job(spark, folder):
    return refund_purchases(clean(spark, folder))


def monthly_features_job(spark, folder):
    return monthly_features(clean(spark, folder))


def product_names_job(spark, folder):
    return resolve_names(transactions(spark, folder), products(spark, folder))


def new_vs_returning_job(spark, folder):
    return analytics.new_vs_returning(clean(spark, folder))


def revenue_concentration_job(spark, folder):
    return analytics.revenue_concentration(clean(spark, folder))


def orphan_references_job(spark, folder):
    return quality.orphan_references(clean(spark, folder), shoppers(spark, folder), products(spark, folder))


def region_mismatch_job(spark, folder):
    return quality.region_mismatch(clean(spark, folder), shoppers(spark, folder), GUEST_CUSTOMER)


def shopper_master_quality_job(spark, folder):
    return quality.shopper_master_quality(shoppers(spark, folder), transactions(spark, folder))


def duplicate_report_job(spark, folder):
    return quality.duplicate_deliveries(transactions(spark, folder))


def key_variants_job(spark, folder):
    return quality.key_variants(transactions(spark, folder))


def date_parse_job(spark, folder):
    return quality.date_formats(transactions(spark, folder))


def late_arrival_job(spark, folder):
    return quality.late_arrivals(transactions(spark, folder))


def approx_distinct_customers_job(spark, folder):
    return approx.distinct_customers(clean(spark, folder))


def approx_value_quantiles_job(spark, folder):
    return approx.value_quantiles(clean(spark, folder))


def heavy_hitters_job(spark, folder):
    return approx.heavy_hitters(clean(spark, folder))


def stratified_sample_job(spark, folder):
    return approx.stratified_sample(clean(spark, folder))


# Reference SQL (DuckDB dialect) stating what each job returns, over views named
# after the warehouse tables. Money is summed as DECIMAL so results are exact.
def _label(c: str) -> str:
    return f"NULLIF(upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2)), '')"


CLEAN_SQL = f"""
SELECT transaction_id,
       NULLIF(upper(trim(customer_id)), '') AS customer_id,
       trim(product_name) AS product_name,
       {_label("category")} AS category,
       quantity, unit_price,
       CAST(round(CAST(quantity AS DECIMAL(18,0))
                  * TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,6)), 2) AS DOUBLE) AS total_amount,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(transaction_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(transaction_date, '[0-9]{{8}}')
                 THEN CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE) END AS transaction_date,
       {_label("region")} AS region,
       sold_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY loaded_at, customer_id NULLS FIRST, product_name NULLS FIRST,
                                            category NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
                                            transaction_date NULLS FIRST, region NULLS FIRST,
                                            sold_at NULLS FIRST) AS _rn
      FROM transactions)
WHERE _rn = 1
"""

_MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE)"
_SHOPPERS_ONLY = "customer_id IS NOT NULL AND customer_id <> 'C000000000'"

DEDUP_LOAD_SQL = CLEAN_SQL

CLEAN_SALES_BY_CATEGORY_SQL = f"""
SELECT category, {_MONEY} AS total_sales, count(*) AS transaction_count
FROM ({CLEAN_SQL}) WHERE total_amount > 100 GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

DAILY_CATEGORY_SALES_SQL = f"""
SELECT CAST(sold_at AS DATE) AS sale_date, category, count(*) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS units, {_MONEY} AS revenue
FROM ({CLEAN_SQL}) GROUP BY 1, 2
"""

MONTHLY_REGION_PIVOT_SQL = f"""
SELECT region, {", ".join(
    f"CAST(sum(CAST(total_amount AS DECIMAL(20,2))) FILTER (WHERE year(sold_at) = 2025 AND month(sold_at) = {m}) AS DOUBLE) AS m{m:02d}"
    for m in range(1, 13))}
FROM ({CLEAN_SQL}) GROUP BY region
"""

REGION_CATEGORY_ROLLUP_SQL = f"""
SELECT CASE grouping(region, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, category, count(*) AS transaction_count, {_MONEY} AS revenue
FROM ({CLEAN_SQL}) GROUP BY ROLLUP (region, category)
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS share
FROM (SELECT category, sum(CAST(total_amount AS DECIMAL(20,2))) AS rev FROM ({CLEAN_SQL}) GROUP BY category)
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT transaction_id, customer_id, sold_at, total_amount,
       row_number() OVER w AS purchase_number,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20,2))) OVER w, 0) AS DOUBLE) AS running_total
FROM ({CLEAN_SQL}) WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at, transaction_id ROWS UNBOUNDED PRECEDING)
"""

CUSTOMER_RANK_IN_REGION_SQL = f"""
SELECT region, customer_id, CAST(spend AS DOUBLE) AS spend, CAST(rank AS INTEGER) AS rank FROM (
  SELECT region, customer_id, spend, rank() OVER (PARTITION BY region ORDER BY spend DESC NULLS LAST) AS rank
  FROM (SELECT region, customer_id, sum(CAST(total_amount AS DECIMAL(20,2))) AS spend
        FROM ({CLEAN_SQL}) WHERE region IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, product_name, CAST(rev AS DOUBLE) AS revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST, product_name) AS position
  FROM (SELECT category, product_name, sum(CAST(total_amount AS DECIMAL(20,2))) AS rev,
               CAST(sum(quantity) AS BIGINT) AS units
        FROM ({CLEAN_SQL}) WHERE product_name IS NOT NULL GROUP BY 1, 2))
WHERE position <= 3
"""

CATEGORY_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT category, CAST(sold_at AS DATE) AS sale_date, sum(CAST(total_amount AS DECIMAL(20,2))) AS rev
           FROM ({CLEAN_SQL})
           WHERE category IS NOT NULL AND CAST(sold_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
           GROUP BY 1, 2),
     cal AS (SELECT DISTINCT d.category, CAST(g.day AS DATE) AS sale_date
             FROM d, generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(day))
SELECT cal.category, cal.sale_date, CAST(coalesce(d.rev, 0) AS DOUBLE) AS revenue,
       avg(CAST(coalesce(d.rev, 0) AS DOUBLE)) OVER (PARTITION BY cal.category ORDER BY cal.sale_date
                                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM cal LEFT JOIN d USING (category, sale_date)
"""

MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT category, CAST(date_trunc('month', sold_at) AS DATE) AS sale_month,
                  sum(CAST(total_amount AS DECIMAL(20,2))) AS rev
           FROM ({CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.sale_month, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.sale_month = CAST(a.sale_month - INTERVAL 1 MONTH AS DATE)
"""

WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour,
       count(*) AS transaction_count, {_MONEY} AS revenue
FROM ({CLEAN_SQL}) GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS m FROM ({CLEAN_SQL})
           WHERE {_SHOPPERS_ONLY}),
     f AS (SELECT customer_id, min(m) AS cohort FROM c GROUP BY 1),
     a AS (SELECT DISTINCT f.cohort, CAST(datediff('month', f.cohort, c.m) AS INTEGER) AS months_since, c.customer_id
           FROM c JOIN f USING (customer_id)),
     s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort AS cohort_month, months_since, cohort_size, count(*) AS active_customers,
       count(*) / cohort_size AS retention
FROM a JOIN s USING (cohort) GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (SELECT customer_id, count(DISTINCT CAST(sold_at AS DATE)) AS days FROM ({CLEAN_SQL})
           WHERE {_SHOPPERS_ONLY} GROUP BY 1),
     s AS (SELECT upper(trim(customer_id)) AS customer_id, segment FROM shoppers)
SELECT segment, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate
FROM b LEFT JOIN s USING (customer_id) GROUP BY segment
"""

CUSTOMER_RFM_SQL = f"""
WITH p AS (SELECT customer_id,
                  CAST(datediff('day', max(CAST(sold_at AS DATE)), DATE '2025-12-31') AS INTEGER) AS recency_days,
                  count(*) AS frequency, sum(CAST(total_amount AS DECIMAL(20,2))) AS monetary
           FROM ({CLEAN_SQL}) WHERE {_SHOPPERS_ONLY} GROUP BY 1),
     n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.recency_days > p.recency_days) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.frequency < p.frequency) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.monetary < p.monetary) / n) AS INTEGER) AS m_score
FROM p, n
"""

CATALOG_ENRICHMENT_SQL = f"""
SELECT c.transaction_id, c.product_name, p.brand, p.list_price, p.category AS catalog_category,
       CASE WHEN p.list_price <> 0 THEN 1 - c.unit_price / p.list_price END AS discount,
       c.category = p.category AS category_matches
FROM ({CLEAN_SQL}) c LEFT JOIN products p ON c.product_name = trim(p.product_name)
"""

PRICE_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT c.transaction_id, c.unit_price, p.list_price,
         CASE WHEN c.unit_price < 0 THEN 'negative'
              WHEN TRY_CAST(CAST(c.unit_price AS VARCHAR) AS DECIMAL(30,10))
                   <> round(TRY_CAST(CAST(c.unit_price AS VARCHAR) AS DECIMAL(30,10)), 2) THEN 'sub_cent'
              WHEN p.list_price IS NOT NULL AND c.unit_price > 1.5 * p.list_price THEN 'above_list'
              WHEN p.list_price IS NOT NULL AND c.unit_price < 0.5 * p.list_price THEN 'below_list' END AS reason
  FROM ({CLEAN_SQL}) c LEFT JOIN products p ON c.product_name = trim(p.product_name))
WHERE reason IS NOT NULL
"""

SHOPPER_ENRICHMENT_SQL = f"""
SELECT c.transaction_id, c.customer_id, c.total_amount, s.segment, s.home_region, s.signup_date,
       CAST(datediff('day', s.signup_date, CAST(c.sold_at AS DATE)) AS INTEGER) AS days_since_signup
FROM ({CLEAN_SQL}) c LEFT JOIN shoppers s ON c.customer_id = upper(trim(s.customer_id))
"""

REFUND_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT category, count(*) FILTER (WHERE total_amount < 0) AS refund_count,
         CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20,2))) FILTER (WHERE total_amount < 0), 0) AS DOUBLE)
             AS refund_value,
         count(*) FILTER (WHERE quantity = 0) AS zero_quantity_count
  FROM ({CLEAN_SQL}) GROUP BY category)
WHERE refund_count > 0 OR zero_quantity_count > 0
"""

PRODUCT_REFUND_RATE_SQL = f"""
SELECT product_name, units_sold, units_refunded,
       CASE WHEN units_sold <> 0 THEN units_refunded / units_sold END AS refund_rate FROM (
  SELECT product_name,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_refunded
  FROM ({CLEAN_SQL}) WHERE product_name IS NOT NULL AND quantity IS NOT NULL GROUP BY 1)
"""

REFUND_PURCHASE_SQL = f"""
WITH c AS ({CLEAN_SQL})
SELECT r.transaction_id, r.customer_id, r.product_name, r.sold_at, p.transaction_id AS purchase_id,
       p.sold_at AS purchased_at,
       CAST(floor((epoch_us(r.sold_at) - epoch_us(p.sold_at)) / 86400000000) AS INTEGER) AS days_to_refund
FROM (SELECT * FROM c WHERE quantity < 0) r
LEFT JOIN (SELECT * FROM c WHERE quantity > 0 AND {_SHOPPERS_ONLY}) p
  ON p.customer_id = r.customer_id AND p.product_name = r.product_name AND p.sold_at < r.sold_at
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.sold_at DESC NULLS LAST, p.transaction_id DESC) = 1
"""

MONTHLY_FEATURES_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS snapshot_month, m + INTERVAL 1 MONTH AS cutoff
                FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)),
seen AS (SELECT *, sold_at >= cutoff - INTERVAL 90 DAY AS recent FROM months
         JOIN (SELECT * FROM ({CLEAN_SQL}) WHERE {_SHOPPERS_ONLY}) ON loaded_at < cutoff AND sold_at < cutoff)
SELECT snapshot_month, customer_id, count(*) AS sales_total, count(*) FILTER (WHERE recent) AS sales_90d,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(20,2))) FILTER (WHERE recent) AS DOUBLE), 0) AS revenue_90d,
       count(DISTINCT category) FILTER (WHERE recent) AS categories_90d,
       CAST(floor((epoch_us(any_value(cutoff)) - epoch_us(max(sold_at))) / 86400000000) AS INTEGER) AS days_since_last
FROM seen GROUP BY 1, 2
"""

PRODUCT_NAMES_SQL = r"""
WITH keyed AS (SELECT product_name, count(*) AS row_count, trim(regexp_replace(lower(product_name), ' +', ' ', 'g')) AS name
               FROM transactions WHERE product_name IS NOT NULL GROUP BY product_name),
catalog AS (SELECT product_name AS catalog_name, trim(regexp_replace(lower(product_name), ' +', ' ', 'g')) AS start FROM products)
SELECT product_name, row_count, catalog_name
FROM keyed LEFT JOIN catalog ON start <> '' AND starts_with(name, start)
                            AND NOT regexp_matches(substr(name, length(start) + 1, 1), '[\p{L}\p{Nd}]')
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY length(start) DESC NULLS LAST, catalog_name) = 1
"""

NEW_VS_RETURNING_SQL = f"""
WITH c AS (SELECT *, CAST(date_trunc('month', sold_at) AS DATE) AS m FROM ({CLEAN_SQL})),
     f AS (SELECT customer_id, min(m) AS fm FROM c WHERE {_SHOPPERS_ONLY} GROUP BY 1)
SELECT c.m AS sale_month,
       CASE WHEN f.fm IS NULL THEN 'unknown' WHEN c.m = f.fm THEN 'new' ELSE 'returning' END AS buyer_type,
       count(DISTINCT f.customer_id) AS customers, count(*) AS transaction_count,
       CAST(sum(CAST(c.total_amount AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM c LEFT JOIN f ON c.customer_id = f.customer_id GROUP BY 1, 2
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH p AS (SELECT customer_id, sum(CAST(total_amount AS DECIMAL(20,2))) AS rev FROM ({CLEAN_SQL})
           WHERE {_SHOPPERS_ONLY} GROUP BY 1),
     r AS (SELECT rev, CAST(ceil(10 * row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id)
                                  / count(*) OVER ()) AS INTEGER) AS decile,
                  sum(rev) OVER () AS total FROM p),
     d AS (SELECT decile, count(*) AS customers, sum(rev) AS rev, any_value(total) AS total FROM r GROUP BY 1)
SELECT decile, customers, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN total <> 0 THEN CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CASE WHEN total <> 0 THEN CAST(sum(rev) OVER (ORDER BY decile) AS DOUBLE) / CAST(total AS DOUBLE) END
           AS cumulative_share
FROM d
"""

ORPHAN_REFERENCES_SQL = f"""
WITH c AS ({CLEAN_SQL}),
     sk AS (SELECT DISTINCT upper(trim(customer_id)) AS k FROM shoppers),
     pk AS (SELECT DISTINCT trim(product_name) AS k FROM products)
SELECT 'customer' AS reference,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND sk.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN sk.k IS NULL THEN c.customer_id END) AS distinct_orphans,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS null_rows
FROM c LEFT JOIN sk ON c.customer_id = sk.k
UNION ALL
SELECT 'product',
       count(*) FILTER (WHERE c.product_name IS NOT NULL AND pk.k IS NULL),
       count(DISTINCT CASE WHEN pk.k IS NULL THEN c.product_name END),
       count(*) FILTER (WHERE c.product_name IS NULL)
FROM c LEFT JOIN pk ON c.product_name = pk.k
"""

REGION_MISMATCH_SQL = f"""
SELECT {_label("s.home_region")} AS home_region, count(*) AS sales,
       count(*) FILTER (WHERE lower(trim(c.region)) <> lower(trim(s.home_region))) AS away_sales,
       count(*) FILTER (WHERE lower(trim(c.region)) <> lower(trim(s.home_region))) / count(*) AS away_share
FROM ({CLEAN_SQL}) c JOIN shoppers s ON c.customer_id = upper(trim(s.customer_id))
WHERE c.region IS NOT NULL AND {_label("s.home_region")} IS NOT NULL AND c.customer_id <> 'C000000000'
GROUP BY 1
"""

SHOPPER_MASTER_QUALITY_SQL = """
WITH b AS (SELECT DISTINCT upper(trim(customer_id)) AS k FROM transactions WHERE customer_id IS NOT NULL)
SELECT segment, count(*) AS shoppers,
       count(*) FILTER (WHERE email IS NULL) AS no_email,
       count(*) FILTER (WHERE email <> lower(email)) AS email_not_lower,
       count(*) FILTER (WHERE length(full_name) <> length(trim(full_name))) AS name_padded,
       count(*) FILTER (WHERE full_name = upper(full_name) AND full_name <> lower(full_name)) AS name_all_caps,
       count(*) FILTER (WHERE b.k IS NULL) AS without_sales
FROM shoppers s LEFT JOIN b ON upper(trim(s.customer_id)) = b.k
GROUP BY segment
"""

DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT transaction_id, customer_id, product_name, category, quantity, unit_price, transaction_date,
                  region, sold_at FROM transactions),
     d AS (SELECT DISTINCT * FROM transactions)
SELECT t.transaction_id, t.copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM v WHERE v.transaction_id IS NOT DISTINCT FROM t.transaction_id))
           AS distinct_versions,
       t.copies - (SELECT count(*) FROM d WHERE d.transaction_id IS NOT DISTINCT FROM t.transaction_id)
           AS exact_repeats,
       t.first_loaded_at, t.last_loaded_at
FROM (SELECT transaction_id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM transactions GROUP BY 1 HAVING count(*) > 1) t
"""

KEY_VARIANTS_SQL = f"""
SELECT column_name, raw_value, normalized, count(*) AS row_count FROM (
  SELECT 'category' AS column_name, category AS raw_value, {_label("category")} AS normalized FROM transactions
  UNION ALL SELECT 'region', region, {_label("region")} FROM transactions
  UNION ALL SELECT 'customer_id', customer_id, NULLIF(upper(trim(customer_id)), '') FROM transactions)
WHERE raw_value IS NOT NULL AND normalized IS DISTINCT FROM raw_value
GROUP BY 1, 2, 3
"""

DATE_PARSE_SQL = """
WITH c AS (
  SELECT CAST(sold_at AS DATE) AS sold, transaction_date AS t,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS iso,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE) END AS dmy,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
                   THEN CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE) END AS compact
  FROM transactions),
f AS (SELECT sold, coalesce(iso, dmy, compact) AS named,
             CASE WHEN t IS NULL THEN 'null' WHEN trim(t) = '' THEN 'empty' WHEN iso IS NOT NULL THEN 'iso'
                  WHEN dmy IS NOT NULL THEN 'dmy' WHEN compact IS NOT NULL THEN 'compact' ELSE 'other' END AS format
      FROM c)
SELECT format, count(*) AS row_count, count(*) FILTER (WHERE named IS NOT NULL AND named <> sold) AS mismatch_count
FROM f GROUP BY 1
"""

LATE_ARRIVAL_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS sale_month,
                  epoch_us(loaded_at) - epoch_us(sold_at) AS us FROM transactions)
SELECT sale_month,
       CASE WHEN us < 0 THEN 'negative' WHEN us < 3600000000 THEN 'under_1h' WHEN us < 86400000000 THEN '1h_to_24h'
            WHEN us < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket,
       count(*) AS row_count, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

APPROX_DISTINCT_EXACT_SQL = f"""
SELECT category, CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_customers FROM ({CLEAN_SQL}) GROUP BY 1
"""
