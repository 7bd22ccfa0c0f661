"""Revenue analytics over the clean sales table.

Revenue is the exact sum to the cent of non-null line totals, refunds included,
with no threshold. Aggregate first, then window: time-series windows run on
the small per-day or per-month tables, never on raw rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import as_cents, money_sum
from ledgerlake.operators.transforms import order_desc
from ledgerlake.operators.windows import count_strictly_before, running_totals, top_per_group
from ledgerlake.operators.ranking import with_position
from ledgerlake.schema import GUEST_CUSTOMER
from ledgerlake.storage import stable


def revenue() -> F.Column:
    return money_sum("total_amount").alias("revenue")


def shoppers_only(clean: DataFrame, guest: str = GUEST_CUSTOMER) -> DataFrame:
    """Rows of identified customers: non-null customer_id other than the guest account."""
    return clean.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != guest))


def clean_category_report(clean: DataFrame, threshold: float = 100) -> DataFrame:
    """Revenue and sale count per normalized category over clean sales above ``threshold``."""
    return (
        clean.where(F.col("total_amount") > threshold)
        .groupBy("category")
        .agg(money_sum("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(*order_desc("total_sales", "category"))
    )


def daily_category_sales(clean: DataFrame) -> DataFrame:
    """Per UTC sale date and category: sales, units and revenue."""
    return clean.groupBy(F.to_date("sold_at").alias("sale_date"), "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("long").alias("units"),
        revenue(),
    )


MONTHS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_region_pivot(clean: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per region with one column per month of ``year`` (null for months without rows)."""
    month = F.when(F.year("sold_at") == year, F.format_string("m%02d", F.month("sold_at")))
    return (
        clean.select("region", month.alias("_m"), as_cents("total_amount").alias("_c"))
        .groupBy("region")
        .pivot("_m", MONTHS)
        .agg(F.sum("_c"))
        .select("region", *[F.col(m).cast("double").alias(m) for m in MONTHS])
    )


def region_category_rollup(clean: DataFrame) -> DataFrame:
    """Revenue by region and category, with region subtotals and a grand total, tagged by level."""
    rolled = clean.rollup("region", "category").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("transaction_count"), revenue()
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "category", "transaction_count", "revenue")


def category_revenue_share(clean: DataFrame) -> DataFrame:
    """Net revenue per category and its share of all revenue (the total is a scalar subquery)."""
    per = clean.groupBy("category").agg(F.sum(as_cents("total_amount")).alias("_rev"))
    # The total comes from the per-category table, so the subquery reuses its exchange.
    total = per.agg(F.sum("_rev")).scalar()
    return per.select(
        "category",
        F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), total.cast("double")).alias("share"),
    )


def customer_running_spend(clean: DataFrame) -> DataFrame:
    """Each identified customer's purchases in time order with purchase number and running spend.

    The guest account is kept; its rows are spread over day buckets.
    """
    rows = clean.where(F.col("customer_id").isNotNull()).select(
        "transaction_id", "customer_id", "sold_at", "total_amount"
    )
    out = running_totals(
        rows,
        "customer_id",
        ["sold_at", "transaction_id"],
        F.coalesce(as_cents("total_amount"), F.lit(0).cast("decimal(20,2)")),
        F.to_date("sold_at"),
        "purchase_number",
        "_running",
    )
    return out.select(
        "transaction_id", "customer_id", "sold_at", "total_amount", "purchase_number",
        F.col("_running").cast("double").alias("running_total"),
    )


def customer_rank_in_region(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers by net spend in each region; ranks share ties and ties at the cut are kept."""
    spend = (
        clean.where(F.col("region").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("region", "customer_id")
        .agg(F.sum(as_cents("total_amount")).alias("_spend"))
    )
    top = top_per_group(spend, ["region"], [F.col("_spend").desc_nulls_last()], k, "rank", ties=True)
    return top.select("region", "customer_id", F.col("_spend").cast("double").alias("spend"), "rank")


def top_products_per_category(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest net revenue in each category (ties by name)."""
    per = (
        clean.where(F.col("product_name").isNotNull())
        .groupBy("category", "product_name")
        .agg(F.sum(as_cents("total_amount")).alias("_rev"), F.sum("quantity").cast("long").alias("units"))
    )
    order = [F.col("_rev").desc_nulls_last(), F.col("product_name").asc()]
    top = top_per_group(per, ["category"], order, k, "position")
    return top.select("category", "position", "product_name", F.col("_rev").cast("double").alias("revenue"), "units")


def category_moving_average(clean: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31", days: int = 7) -> DataFrame:
    """Daily revenue per category over [start, end] with zero-filled gaps and a trailing mean.

    The calendar is generated per category with ``sequence`` (categories times
    days rows), left-joined to the per-day totals, then windowed per category.
    """
    in_range = clean.where(
        F.col("category").isNotNull() & F.to_date("sold_at").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    daily = in_range.groupBy("category", F.to_date("sold_at").alias("sale_date")).agg(
        F.sum(as_cents("total_amount")).alias("_rev")
    )
    calendar = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("sale_date")
    )
    filled = calendar.join(daily, ["category", "sale_date"], "left").withColumn(
        "_rev", F.coalesce("_rev", F.lit(0).cast("decimal(30,2)"))
    )
    w = Window.partitionBy("category").orderBy("sale_date").rowsBetween(-(days - 1), 0)
    return filled.select(
        "category", "sale_date", F.col("_rev").cast("double").alias("revenue"),
        F.avg(F.col("_rev").cast("double")).over(w).alias("avg_7d"),
    )


def month_over_month(clean: DataFrame) -> DataFrame:
    """Monthly net revenue per category, the previous calendar month's revenue and the growth."""
    monthly = (
        clean.where(F.col("category").isNotNull())
        .groupBy("category", F.trunc(F.to_date("sold_at"), "month").alias("sale_month"))
        .agg(F.sum(as_cents("total_amount")).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("category").orderBy("sale_month")
    prev_month = F.lag("sale_month").over(w)
    prev = F.when(prev_month == F.add_months("sale_month", -1), F.lag("_rev").over(w))
    return monthly.select("category", "sale_month", "_rev", prev.alias("_prev")).select(
        "category",
        "sale_month",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        F.when(
            F.col("_prev") != 0, (F.col("_rev") - F.col("_prev")).cast("double") / F.col("_prev").cast("double")
        ).alias("growth"),
    )


def weekday_hour(clean: DataFrame) -> DataFrame:
    """Net revenue and sales per weekday (1 = Monday) and hour of sale."""
    weekday = (F.dayofweek("sold_at") + 5) % 7 + 1
    return clean.groupBy(weekday.cast("int").alias("weekday"), F.hour("sold_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"), revenue()
    )


def _customer_months(clean: DataFrame) -> DataFrame:
    """(customer_id, month) pairs with rows, revenue and the customer's first month.

    Raw rows are reduced to one row per customer and month first, so the window
    that finds the first month runs on at most a few rows per customer.
    """
    per = shoppers_only(clean).groupBy("customer_id", F.trunc(F.to_date("sold_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(as_cents("total_amount")).alias("_rev")
    )
    return per.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Monthly retention of customer cohorts grouped by the month of first purchase.

    Every customer buys in their first month, so a cohort's size is its count at
    months_since 0; a window over the small (cohort, month) table carries it to
    the cohort's other rows without a second pass over the sales.
    """
    cm = _customer_months(clean).withColumn(
        "months_since", F.months_between("month", "first_month").cast("int")
    )
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size")).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "retention"
    )


def new_vs_returning(clean: DataFrame, guest: str = GUEST_CUSTOMER) -> DataFrame:
    """Monthly revenue split into new, returning and unknown (guest or no id) buyers."""
    cm = _customer_months(clean)
    known = cm.groupBy(
        F.col("month").alias("sale_month"),
        F.when(F.col("month") == F.col("first_month"), "new").otherwise("returning").alias("buyer_type"),
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("transaction_count"), F.sum("_rev").alias("_rev"))
    unknown = (
        clean.where(F.col("customer_id").isNull() | (F.col("customer_id") == guest))
        .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(as_cents("total_amount")).alias("_rev"))
        .select("sale_month", F.lit("unknown").alias("buyer_type"), F.lit(0).cast("long").alias("customers"),
                "transaction_count", "_rev")
    )
    return known.unionByName(unknown).select(
        "sale_month", "buyer_type", "customers", F.col("transaction_count").cast("long"),
        F.col("_rev").cast("double").alias("revenue"),
    )


def customer_rfm(clean: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores.

    A score is 1 + floor(5 s / n), s counting customers strictly worse. s comes
    from prefix sums over distinct values, never from a single-partition window.
    """
    per = shoppers_only(clean).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max(F.to_date("sold_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(as_cents("total_amount")).alias("_money"),
    )
    # Each score below is its own job; they all start from this one stored table
    # rather than recomputing it (and the deduplication under it) from the sales.
    per = stable(per)
    n = per.agg(F.count(F.lit(1))).scalar()
    scored = (
        per.transform(lambda d: count_strictly_before(d, "recency_days", True, "_sr"))
        .transform(lambda d: count_strictly_before(d, "frequency", False, "_sf"))
        .transform(lambda d: count_strictly_before(d, "_money", False, "_sm"))
    )

    def score(c):
        return (F.floor(F.col(c) * 5 / n) + 1).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", F.col("_money").cast("double").alias("monetary"),
        score("_sr").alias("r_score"), score("_sf").alias("f_score"), score("_sm").alias("m_score"),
    )


def revenue_concentration(clean: DataFrame) -> DataFrame:
    """Each customer decile's share of total customer revenue (decile 1 = top spenders)."""
    per = stable(shoppers_only(clean).groupBy("customer_id").agg(F.sum(as_cents("total_amount")).alias("_rev")))
    placed = with_position(per, [F.col("_rev").desc_nulls_last(), F.col("customer_id").asc()], "_i")
    n = per.agg(F.count(F.lit(1))).scalar()
    total = F.nullif(per.agg(F.sum("_rev")).scalar().cast("double"), F.lit(0.0))
    deciles = placed.groupBy(F.ceil(F.col("_i") * 10 / n).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev")
    )
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    return deciles.select(
        "decile", "customers", F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") / total).alias("share"),
        (F.sum("_rev").over(w).cast("double") / total).alias("cumulative_share"),
    )


def refund_summary(clean: DataFrame) -> DataFrame:
    """Per category: refunds (negative totals), their exact value, and zero-quantity lines."""
    refund = F.col("total_amount") < 0
    per = clean.groupBy("category").agg(
        F.count_if(refund).alias("refund_count"),
        F.coalesce(F.sum(F.when(refund, as_cents("total_amount"))), F.lit(0)).cast("double").alias("refund_value"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity_count"),
    )
    return per.where((F.col("refund_count") > 0) | (F.col("zero_quantity_count") > 0))


def product_refund_rate(clean: DataFrame) -> DataFrame:
    """Per product: units sold, units refunded and the refund rate."""
    q = F.col("quantity")
    per = (
        clean.where(F.col("product_name").isNotNull() & q.isNotNull())
        .groupBy("product_name")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("units_sold"),
            F.coalesce(F.sum(F.when(q < 0, -q.cast("long"))), F.lit(0)).cast("long").alias("units_refunded"),
        )
    )
    return per.withColumn(
        "refund_rate", F.when(F.col("units_sold") != 0, F.col("units_refunded") / F.col("units_sold"))
    )

