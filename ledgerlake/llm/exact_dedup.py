"""Exact duplicate removal in two passes over a Bloom filter of repeated hashes.

The first pass counts hash slots and keeps, as bitmaps, the slots that more than one row
falls into. The second pass tests each row against those bitmaps: a row whose slots are
not both repeated is certainly unique and passes straight through, without a shuffle.
Only the other rows are grouped by their SHA-256 digest, which settles them exactly, so
the filter's size affects the volume shuffled and never the result.

Null text counts as empty. Of equal texts the row with the largest id stays; of repeated
rows with that same id, one stays. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.storage import stable

#: Largest filter in bits (32 MiB when broadcast); beyond it more unique rows are shuffled.
MAX_FILTER_BITS = 1 << 28
#: The largest groups, at most this many, are joined by broadcast; any other group is smaller
#: than this fraction of the rows, so that no key weighs on one task.
LARGE_GROUPS = 1000


def _slots(text: Column, bits: int) -> list[Column]:
    h = F.xxhash64(text)
    return [h.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(bits - 1))]


def repeated_slots(texts: DataFrame, bits: int) -> DataFrame:
    """The Bloom filter (bucket, bitmap) of slots that two or more texts fall into."""
    slots = texts.select(F.explode(F.array(*_slots(F.col("_text"), bits))).alias("slot"))
    repeated = slots.groupBy("slot").count().filter("count > 1")
    return repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )


def flag_possible_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_text`` (null as empty) and ``_repeat``: false only for unique texts."""
    rows = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    bits = min(MAX_FILTER_BITS, 1 << max(15, (16 * docs.count()).bit_length()))
    bloom = stable(repeated_slots(rows.select("_text"), bits))
    hit = F.lit(True)
    for i, slot in enumerate(_slots(F.col("_text"), bits)):
        side = bloom.select(F.col("bucket").alias(f"_bucket{i}"), F.col("bitmap").alias(f"_bitmap{i}"))
        rows = rows.withColumn(f"_slot{i}", slot)
        rows = rows.join(F.broadcast(side), F.bitmap_bucket_number(f"_slot{i}") == F.col(f"_bucket{i}"), "left")
        place = F.bitmap_bit_position(f"_slot{i}")
        byte = F.conv(F.hex(F.substring(f"_bitmap{i}", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        bit = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(place, F.lit(8)))), F.lit(2)) == 1
        hit = hit & F.coalesce(bit, F.lit(False))
    return rows.withColumn("_repeat", hit).drop(*[f"_{n}{i}" for n in ("bucket", "bitmap", "slot") for i in (0, 1)])


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` joined with their group by digest, the largest groups by broadcast."""
    large = F.broadcast(groups.orderBy(F.desc("group_size"), "digest").limit(LARGE_GROUPS))
    rest = rows.join(large.select("digest"), "digest", "left_anti")
    return rows.join(large, "digest").unionByName(rest.join(groups, "digest"))


def _digest_groups(ids: DataFrame) -> DataFrame:
    return ids.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the text's SHA-256 digest."""
    flagged = flag_possible_repeats(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")))
    digest = F.sha2("_text", 256).alias("digest")
    unique = flagged.filter(~F.col("_repeat")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest
    )
    ids = stable(flagged.filter("_repeat").groupBy(digest, "id").agg(F.count("*").alias("copies")))
    grouped = _with_group(ids, _digest_groups(ids)).select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    )
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return unique.unionByName(grouped.select("id", "keep_id", "group_size", kept.alias("kept"), "digest"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without all but one row of each text, with the columns unchanged."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # so no column can clash with those added here
    packed = docs.select(whole, F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    flagged = flag_possible_repeats(packed)
    rows = flagged.filter("_repeat").select("row", "id", F.sha2("_text", 256).alias("digest"))
    ids = stable(rows.groupBy("digest", "id").agg(F.count("*").alias("copies")))
    keep = _digest_groups(ids).select("digest", F.col("keep_id").alias("_keep_id"))
    same = (rows["digest"] == keep["digest"]) & rows["id"].eqNullSafe(keep["_keep_id"])
    kept = rows.join(keep, same, "left_semi").dropDuplicates(["digest"])
    return flagged.filter(~F.col("_repeat")).select("row.*").unionByName(kept.select("row.*"))
