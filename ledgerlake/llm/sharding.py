"""Even sharding by sampled splitters.

Rows are ordered by the hash of their text, so equal texts lie side by side. A
size-weighted sample of those keys gives quantile boundaries; the boundaries cut the keys
into ranges, and a range that still holds too many bytes (many equal texts) is subdivided
by id. The exact bytes before each cell then place every row on one line of bytes, which
is cut into equal shards. Equal texts stay in one shard unless their range was subdivided.

Null text has no bytes. Each row counts one byte more than its text, so empty rows are
dealt out too. Repeated rows are placed like any others; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.storage import stable

#: Keys drawn for the boundaries, about; the same for tables of every size.
SAMPLE = 8192


def splitters(keys: DataFrame, ranges: int, total: int, sample: int = SAMPLE) -> list[int]:
    """``ranges - 1`` boundaries at the quantiles of a size-weighted sample of (key, size, id).

    A row's draw falls below a cut-off with a chance that grows with its size. The cut-off follows
    from the ``total`` of all sizes, so about ``sample`` keys pass, however many tasks there are.
    """
    uniform = (F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    drawn = keys.select("key", (-F.log(uniform) / F.col("size")).alias("draw"))
    found = sorted(row.key for row in drawn.filter(F.col("draw") <= sample / total).select("key").collect())
    return [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text: str = "text", ranges: int = 512
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row; shards differ by about a range's share of bytes."""
    body = F.coalesce(F.col(text), F.lit(""))
    keys = stable(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.shiftright(F.xxhash64(body), 2).alias("key"),
        )
    )
    total, rows_total = keys.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count("*") + 1).first()
    bounds = F.array(*[F.lit(b).cast("long") for b in splitters(keys, ranges, total)]).cast("array<bigint>")
    rows = keys.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
    sizes = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    # A range with too many bytes or rows is subdivided until each part is near the intended size of a range.
    share = F.greatest(F.col("bytes") / F.lit(float(total)), F.col("n") / F.lit(float(rows_total)))
    parts = sizes.select("range", F.ceil(share * ranges / 2).alias("parts"))
    rows = rows.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    cells = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # a row per cell
    cells = cells.select(
        "range",
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    cell = Window.partitionBy("range", "part").orderBy("key")
    ahead = F.coalesce(F.sum("size").over(cell.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    through = F.sum("size").over(cell.rangeBetween(Window.unboundedPreceding, 0))
    middle = F.col("bytes_before") + (ahead + through) / 2  # of the row's equal texts in this cell
    order = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "id", "size"))
    placed = rows.join(F.broadcast(cells), ["range", "part"]).select(
        "id",
        "size",
        "text_crc32",
        F.floor(middle * shards / F.lit(total)).cast("int").alias("shard"),
        (F.col("rows_before") + order).alias("place"),
    )
    placed = stable(placed)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
