"""Finding the catalog product behind product names as keyed at the tills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small


def compared_name(name: str | Column) -> Column:
    """The name in lower case, without outer spaces and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def resolve_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """(product_name, row_count, catalog_name) per distinct keyed name; catalog_name is null if none fits.

    A keyed name fits a product if it is the product's name or goes on after it with neither a
    letter nor a digit, as promo text does; the longest product name wins. Each name's possible
    beginnings are looked up in the catalog by equality, so names are never compared in pairs.
    """
    known = products.groupBy(compared_name("product_name").alias("beginning")).agg(F.min("product_name").alias("catalog_name"))
    known = known.where("beginning != ''")
    longest = known.agg(F.max(F.length("beginning"))).first()[0] or 0
    keyed = sales.where("product_name is not null").groupBy("product_name").agg(F.count("*").alias("row_count"))
    name = compared_name("product_name")
    rows = keyed.select("product_name", "row_count", name.alias("name"))
    ends = F.filter(
        F.sequence(F.lit(1), F.least(F.length("name"), F.lit(max(longest, 1)))),
        lambda i: ~F.substring(F.col("name"), i + 1, F.lit(1)).rlike(r"[\p{L}\p{Nd}]"),
    )
    beginnings = F.transform(ends, lambda i: F.substring(F.col("name"), F.lit(1), i))
    found = rows.where("name != ''").select("product_name", F.explode(beginnings).alias("beginning"))
    found = found.join(broadcast_if_small(known), "beginning")
    best = found.groupBy("product_name").agg(F.max_by("catalog_name", F.length("beginning")).alias("catalog_name"))
    return keyed.join(best, "product_name", "left").select("product_name", "row_count", "catalog_name")
