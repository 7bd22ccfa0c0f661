"""Packing tokenised documents into fixed-length sequences with a controlled source mixture.

Documents wait in one queue per source. Deficit round-robin serves the queues: on each
window of tokens a source earns its target share, and sends whole documents while its
earnings cover them; what it could not spend, or overspent, carries over to the next
window. The corpus is cut into bins that are packed in parallel. Each bin starts from the
deficits and the token position that the bins before it leave behind, which follow from
token totals alone, so windows keep their proportions across bins and sequences run on
across them: in the whole result only the last sequence can be short.

Null text is empty, a null source is a source of its own, and every document ends with an
end token, so an empty document is a single token. Repeated rows are packed each time.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import STEP, return_memory, slices
from ledgerlake.llm.tokens import encoder
from ledgerlake.storage import scratch_path, stable

PIECES = (
    "id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def tokenise(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text: str, source: str) -> DataFrame:
    """(id, source, tokens, ids): token ids as little-endian unsigned 32-bit integers."""

    def encode(batches):
        encode_text = encoder(vocabulary).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", STEP):
            ids = [encode_text(x.as_py()) + end for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                ["id", "source", "tokens", "ids"],
            )

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text")
    )
    return rows.mapInArrow(encode, "id long, source string, tokens long, ids binary")


def serve(lengths: dict, quantum: dict, deficit: dict) -> list:
    """Order in which deficit round-robin sends the documents of each source's queue.

    ``lengths`` maps a source to its (document, tokens) pairs, ``quantum`` to what it earns
    per window and ``deficit`` to what it starts with.
    """
    queues = {s: deque(x) for s, x in sorted(lengths.items(), key=lambda x: str(x[0])) if x}
    deficit, order = dict(deficit), []
    while queues:
        # Windows in which no queue can send anything are passed over at once.
        idle = min(math.ceil((q[0][1] - deficit[s]) / quantum[s]) for s, q in queues.items())
        for s, q in list(queues.items()):
            deficit[s] += quantum[s] * max(1, idle)
            while q and q[0][1] <= deficit[s]:
                document, tokens = q.popleft()
                deficit[s] -= tokens
                order.append(document)
            if not q:
                del queues[s]
    return order


def cut(order: np.ndarray, tokens: np.ndarray, position: int, length: int) -> dict[str, np.ndarray]:
    """Pieces of the documents laid end to end from ``position``, cut at multiples of ``length``."""
    sizes = tokens[order]
    begin = position + np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    count = (begin + sizes - 1) // length - begin // length + 1
    row = np.repeat(np.arange(len(order)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    sequence = begin[row] // length + nth
    low = np.maximum(begin[row], sequence * length)
    high = np.minimum(begin[row] + sizes[row], (sequence + 1) * length)
    return {"document": order[row], "start": low - begin[row], "length": high - low, "sequence_id": sequence,
            "offset": low - sequence * length}


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    sequence_length: int = 2048,
    mixture: dict[str, float] | None = None,
    window_tokens: int = 32768,
    bin_tokens: int = 2_000_000,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per piece: document, source, place in it, ids, and place in its sequence.

    ``mixture`` maps sources to target shares; without it the target is each source's share
    of all tokens, so that every window looks like the whole corpus. Sources that it leaves
    out, and what outlasts the others, follow when nothing else can fill a window.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    tokenise(docs, vocabulary, end_id, id_col, text, source).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.sum("tokens")).first()[0] or 0
    bins = max(1, math.ceil(total / bin_tokens))
    stored = stored.withColumn("bin", F.pmod(F.xxhash64("id", "tokens"), F.lit(bins)).cast("int"))

    by_source = stored.groupBy("bin", "source").agg(F.sum("tokens").alias("tokens"))
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    positions = by_source.groupBy("bin").agg(F.sum("tokens").alias("tokens"))
    positions = positions.select("bin", earlier(Window.orderBy("bin")).alias("position"))  # a row per bin
    of_source = Window.partitionBy("source")
    if mixture is None:
        share = F.sum("tokens").over(of_source) / F.lit(float(max(total, 1)))
    else:
        scale = sum(mixture.values()) or 1.0
        pairs = [F.lit(x) for s, w in mixture.items() for x in (s, float(w) / scale)] or [F.lit(""), F.lit(0.0)]
        share = F.coalesce(F.create_map(*pairs)[F.coalesce("source", F.lit(""))], F.lit(0.0))
    states = (
        by_source.select("bin", "source", share.alias("share"), earlier(of_source.orderBy("bin")).alias("served"))
        .join(positions, "bin")
        .select("bin", "source", "share", "position", (F.col("share") * F.col("position") - F.col("served")).alias("deficit"))
    )

    states = stable(states)

    def fill(documents: pa.Table, state: pa.Table) -> pa.Table:
        encoder.cache_clear()  # all texts are encoded; the remembered words only take memory now
        return_memory()
        documents = documents.combine_chunks()
        tokens = documents.column("tokens").to_numpy()
        queues: dict = {}
        for i, (name, n) in enumerate(zip(documents.column("source").to_pylist(), tokens.tolist())):
            queues.setdefault(name, []).append((i, n))
        rows = state.to_pylist()
        quantum = {r["source"]: max(r["share"], 1e-9) * window_tokens for r in rows}
        order = serve(queues, quantum, {r["source"]: r["deficit"] for r in rows})
        pieces = cut(np.array(order, np.int64), tokens, rows[0]["position"], sequence_length)
        document, start, length = pieces["document"], pieces["start"], pieces["length"]
        ids = documents.column("ids").to_pylist()
        parts = [ids[d][4 * a : 4 * (a + n)] for d, a, n in zip(document.tolist(), start.tolist(), length.tolist())]
        return pa.table({
            "id": documents.column("id").take(pa.array(document)),
            "source": documents.column("source").take(pa.array(document)),
            "start": start, "length": length, "ids": pa.array(parts, pa.binary()), "doc_tokens": tokens[document],
            "sequence_id": pieces["sequence_id"], "offset": pieces["offset"],
        })

    return stored.groupBy("bin").cogroup(states.groupBy("bin")).applyInArrow(fill, PIECES)


def sequences(pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids): each sequence's ids joined in order and padded to full length."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    filled = F.aggregate(parts, F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["ids"]))
    pad = F.lit(int(pad_id).to_bytes(4, "little").hex())
    packed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), filled.alias("ids"))
    return packed.withColumn(
        "ids", F.concat("ids", F.unhex(F.repeat(pad, (F.lit(sequence_length) - F.col("tokens")).cast("int"))))
    )
