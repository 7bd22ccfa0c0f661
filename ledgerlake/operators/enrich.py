"""Clean sales joined with the product catalog and the shopper master.

The catalog is a fixed-size table and is broadcast once its estimated size is
checked. The shopper master grows with the business, so it is joined with the
hot customer keys (the guest account above all) salted across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import customer_key, product_key
from ledgerlake.functions.money import finer_than_cent
from ledgerlake.operators.joins import broadcast_if_small, skew_join
from ledgerlake.schema import GUEST_CUSTOMER


def catalog(products: DataFrame) -> DataFrame:
    """The catalog keyed by trimmed product_name."""
    return products.select(
        product_key("product_name").alias("product_name"),
        "brand",
        "list_price",
        F.col("category").alias("catalog_category"),
    )


def shopper_profiles(shoppers: DataFrame) -> DataFrame:
    """The shopper master keyed by the normalized customer_id."""
    return shoppers.select(
        customer_key("customer_id").alias("customer_id"),
        "segment",
        "home_region",
        "signup_date",
        "full_name",
        "email",
        "churned",
    )


def catalog_enrichment(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean sale with brand, list price, catalog category, discount and a category check."""
    joined = clean.join(broadcast_if_small(catalog(products)), "product_name", "left")
    lp = F.col("list_price")
    return joined.select(
        "transaction_id",
        "product_name",
        "brand",
        "list_price",
        "catalog_category",
        F.when(lp != 0, 1 - F.col("unit_price") / lp).alias("discount"),
        (F.col("category") == F.col("catalog_category")).alias("category_matches"),
    )


def price_anomalies(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose unit price is negative, finer than a cent, or far from the list price."""
    joined = clean.select("transaction_id", "product_name", "unit_price").join(
        broadcast_if_small(catalog(products).select("product_name", "list_price")), "product_name", "left"
    )
    price, lp = F.col("unit_price"), F.col("list_price")
    reason = (
        F.when(price < 0, "negative")
        .when(finer_than_cent(price), "sub_cent")
        .when(lp.isNotNull() & (price > lp * 1.5), "above_list")
        .when(lp.isNotNull() & (price < lp * 0.5), "below_list")
    )
    return joined.select("transaction_id", "unit_price", "list_price", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def shopper_enrichment(
    clean: DataFrame, shoppers: DataFrame, salts: int = 32, hot: Sequence[str] | None = None
) -> DataFrame:
    """Each clean sale with its shopper's segment, home region, signup date and account age.

    Sales without a matching shopper (or without an id) keep null profile fields.
    ``hot`` names the customer ids to salt; by default they are estimated from a
    sample of ``clean``.
    """
    profiles = shopper_profiles(shoppers).select("customer_id", "segment", "home_region", "signup_date")
    rows = clean.select("transaction_id", "customer_id", "total_amount", "sold_at")
    joined = skew_join(rows, profiles, "customer_id", "left", hot=hot, salts=salts, salt_of="transaction_id")
    return joined.select(
        "transaction_id",
        "customer_id",
        "total_amount",
        "segment",
        "home_region",
        "signup_date",
        F.datediff(F.to_date("sold_at"), F.col("signup_date")).cast("int").alias("days_since_signup"),
    )


def repeat_purchase_rate(clean: DataFrame, shoppers: DataFrame, guest: str = GUEST_CUSTOMER) -> DataFrame:
    """Per shopper segment: buying customers, those who bought on two or more days, and the rate.

    Sales are reduced to one row per customer before the join, so no key is hot.
    """
    buyers = (
        clean.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != guest))
        .groupBy("customer_id")
        .agg(F.count_distinct(F.to_date("sold_at")).alias("_days"))
    )
    segments = shopper_profiles(shoppers).select("customer_id", "segment")
    joined = buyers.join(segments, "customer_id", "left")
    return (
        joined.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_days") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )
