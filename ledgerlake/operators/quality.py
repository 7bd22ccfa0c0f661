"""Data-quality profiles of the landed sales feed and the master tables.

Each check is one aggregate pass (map-side partial aggregation, then a small
final merge), returning a report DataFrame rather than asserting on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import (
    customer_key,
    date_form,
    iso_date,
    label_key,
    micros_between,
    product_key,
    sale_date,
)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count``. NaN and '' are not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("long")
    )


# Declared schema of a sales line as a contract: column -> Spark type name.
SALES_CONTRACT = {
    "transaction_id": "bigint",
    "customer_id": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "transaction_date": "date",
    "region": "string",
    "store_id": "string",
}


def _converts(c, type_name: str):
    """True when a non-null value of ``c`` is a value of ``type_name``."""
    if type_name == "date":
        return iso_date(F.col(c).cast("string")).isNotNull()
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        text = F.col(c).cast("string")
        return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(type_name).isNotNull()
    return F.col(c).try_cast(type_name).isNotNull()


def check_contract(df: DataFrame, declared: Mapping[str, str] = SALES_CONTRACT) -> DataFrame:
    """Compare ``df`` with a declared schema, one row per declared column.

    Reports the actual type name (null when absent), the table's row count, how
    many non-null values will not convert to the declared type, and ``ok``.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, type_name) in enumerate(declared.items()):
        if name in actual:
            if actual[name] == type_name:
                aggs.append(F.lit(0).cast("long").alias(f"_u{i}"))
            else:
                bad = F.col(name).isNotNull() & ~F.coalesce(_converts(name, type_name), F.lit(False))
                aggs.append(F.count_if(bad).alias(f"_u{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, (name, type_name) in enumerate(declared.items()):
        present = name in actual
        uncast = F.col(f"_u{i}") if present else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(type_name).alias("expected_type"),
                F.lit(actual.get(name)).cast("string").alias("actual_type"),
                F.col("_rows").alias("row_count"),
                uncast.alias("uncastable_count"),
                (F.lit(present) & (F.coalesce(uncast, F.lit(1)) == 0)).alias("ok"),
            )
        )
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, and how their deliveries differ.

    ``distinct_versions`` counts distinct rows ignoring ``loaded_at``;
    ``exact_repeats`` is rows minus distinct rows over every column.
    """
    version_cols = [c for c in transactions.columns if c != "loaded_at"]
    # One shuffle on transaction_id serves all three aggregations: each groups by
    # keys that include transaction_id, so the hash partitioning already fits.
    per_row = transactions.repartition("transaction_id").groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_version = per_row.groupBy(*version_cols).agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("_n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            (F.sum("_n") - F.sum("_distinct_rows")).cast("long").alias("exact_repeats"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def key_variants(transactions: DataFrame) -> DataFrame:
    """Raw spellings of category, region and customer_id that differ from their normal form."""
    forms = {"category": label_key, "region": label_key, "customer_id": customer_key}
    long_form = transactions.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), F.coalesce(fn(c), F.lit("")).alias("normalized"))
                    for c, fn in forms.items()
                ]
            )
        ).alias("k")
    ).select("k.*")
    return (
        long_form.where(F.col("raw_value").isNotNull() & ~F.col("normalized").eqNullSafe(F.col("raw_value")))
        .groupBy("column_name", "raw_value", "normalized")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def date_formats(transactions: DataFrame) -> DataFrame:
    """Rows per transaction_date text form, and how many name another day than sold_at."""
    classified = transactions.select(
        date_form("transaction_date").alias("format"),
        sale_date("transaction_date").alias("_named"),
        F.to_date("sold_at").alias("_sold"),
    )
    return classified.groupBy("format").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_named").isNotNull() & (F.col("_named") != F.col("_sold"))).alias("mismatch_count"),
    )


# Landing-delay buckets, lower bound inclusive, in seconds.
DELAY_BUCKETS = [
    ("under_1h", 0, 3600),
    ("1h_to_24h", 3600, 86400),
    ("1d_to_7d", 86400, 7 * 86400),
    ("over_7d", 7 * 86400, None),
]


def late_arrivals(transactions: DataFrame) -> DataFrame:
    """Rows and largest delay per sale month and landing-delay bucket, for sizing watermarks."""
    delay = micros_between("sold_at", "loaded_at").alias("_us")
    bucket = F.when(F.col("_us") < 0, F.lit("negative"))
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.col("_us") >= lo * 1_000_000
        if hi is not None:
            cond = cond & (F.col("_us") < hi * 1_000_000)
        bucket = bucket.when(cond, F.lit(name))
    return (
        transactions.select(F.trunc(F.to_date("sold_at"), "month").alias("sale_month"), delay)
        .groupBy("sale_month", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.floor(F.max("_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
        )
    )


def orphan_references(clean: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean rows whose customer or product is missing from the master tables.

    Sales are counted per key before the join, so a key with many sales is one
    row there. Spark chooses broadcast or shuffle from the masters' measured size.
    """
    shopper_keys = shoppers.select(customer_key("customer_id").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    product_keys = products.select(product_key("product_name").alias("_k")).distinct().withColumn("_hit", F.lit(True))

    def kind(name, key_col, keys):
        refs = clean.groupBy(F.col(key_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        joined = refs.join(keys, "_k", "left")
        orphan = F.col("_k").isNotNull() & F.col("_hit").isNull()
        rows = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0).cast("long"))
        return joined.agg(
            F.lit(name).alias("reference"),
            rows(orphan).alias("orphan_rows"),
            F.count_if(orphan).alias("distinct_orphans"),
            rows(F.col("_k").isNull()).alias("null_rows"),
        )

    return kind("customer", "customer_id", shopper_keys).unionByName(kind("product", "product_name", product_keys))


def shopper_master_quality(shoppers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per shopper segment: missing or unnormalized contact data and shoppers without sales."""
    buyers = transactions.select(customer_key("customer_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    s = shoppers.withColumn("_k", customer_key("customer_id"))
    flagged = s.join(buyers.withColumn("_bought", F.lit(True)), "_k", "left")
    name = F.col("full_name")
    return flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count_if(F.col("email").isNull()).alias("no_email"),
        F.count_if(F.col("email") != F.lower("email")).alias("email_not_lower"),
        F.count_if(F.length(name) != F.length(F.trim(name))).alias("name_padded"),
        F.count_if((name == F.upper(name)) & (name != F.lower(name))).alias("name_all_caps"),
        F.count_if(F.col("_bought").isNull()).alias("without_sales"),
    )


def region_mismatch(clean: DataFrame, shoppers: DataFrame, guest: str) -> DataFrame:
    """Per shopper home region: sales, sales in another store region, and their share.

    Sales are counted per customer and region before the join.
    """
    homes = shoppers.select(
        customer_key("customer_id").alias("customer_id"), label_key("home_region").alias("home_region")
    ).where(F.col("home_region").isNotNull() & (F.col("customer_id") != guest))
    sales = clean.select("customer_id", "region").where(
        F.col("region").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != guest)
    )
    counted = sales.groupBy("customer_id", "region").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(homes, "customer_id")
    away = F.lower(F.trim("region")) != F.lower(F.trim("home_region"))
    return (
        joined.groupBy("home_region")
        .agg(F.sum("_n").alias("sales"), F.sum(F.when(away, F.col("_n")).otherwise(0)).alias("away_sales"))
        .withColumn("away_share", F.col("away_sales") / F.col("sales"))
    )


__all__ = [
    "SALES_CONTRACT",
    "check_contract",
    "date_formats",
    "duplicate_deliveries",
    "key_variants",
    "late_arrivals",
    "null_profile",
    "orphan_references",
    "region_mismatch",
    "shopper_master_quality",
]

