"""A word bigram model with deleted interpolation, counted over the whole corpus.

The probability of a word mixes its relative frequency after the word before it with its
smoothed frequency overall. The weight depends on how often that earlier word was seen: one
weight per power of two, learned by expectation-maximisation on held-out counts, in which
each word is taken out of all counts before it is predicted. All learning documents take part.

Documents are read in blocks. A block asks for the counts of its distinct words and word
pairs, and gives its own at the same time; buckets of keys add them up and answer. So only
distinct keys are shuffled, packed as sorted columns, and no table of counts has to fit
anywhere. Words are runs of anything but ASCII white space, A-Z in lower case. Every text
ends with an end token, which also stands before its first word; null text is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import STEP, chain, slices, words
from ledgerlake.storage import scratch_path

END = np.uint64(1)
#: Distinct keys that one task adds up.
BUCKET_KEYS = 3_000_000
#: Steps of the histogram of log2 ratios between the two estimates, per unit.
FINE = 16
CLASSES = 64


def deflate(values: np.ndarray) -> bytes:
    """Integers as compressed byte columns: the leading bytes of sorted values hardly differ."""
    columns = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def inflate(packed: bytes, kind) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(packed[8:], n * width, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).reshape(-1).view(kind)


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, its distinct words, and its texts as indices of those."""
    first = TaskContext.get().partitionId() << 32  # so that no two blocks share a number
    for number, batch in enumerate(slices(batches, "text", 8 * STEP), first):
        hashes, ends = words(batch.column("text"))
        token = np.insert(hashes, ends[1:], END)
        distinct, index = np.unique(token, return_inverse=True)
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        sizes = np.diff(ends) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
             *[pa.array([x], pa.binary()) for x in (deflate(sizes), deflate(learn.astype(np.uint8)), deflate(distinct),
                                                    deflate(index.astype(np.int32)))],
             pa.array([int(sizes[learn].sum())]), pa.array([len(token)])],
            ["block", "ids", "sizes", "learn", "words", "index", "learned", "tokens"],
        )


BLOCKS = "block long, ids array<long>, sizes binary, learn binary, words binary, index binary, learned long, tokens long"


class Block:
    """A block's tokens, and its distinct words and pairs with the place of each token in them."""

    def __init__(self, row: dict):
        self.block, self.ids = row["block"], row["ids"]
        self.sizes = inflate(row["sizes"], np.int64)
        self.learn = np.repeat(inflate(row["learn"], np.uint8).astype(bool), self.sizes)
        self.words, self.index = inflate(row["words"], np.uint64), inflate(row["index"], np.int32)
        ends = np.cumsum(self.sizes)
        end = np.searchsorted(self.words, END)
        self.before = np.concatenate([[end], self.index[:-1]]).astype(np.int64)  # texts end with the end token
        self.starts = ends - self.sizes
        pair = self.before * len(self.words) + self.index
        found, self.pair = np.unique(pair, return_inverse=True)
        key = chain([self.words[found // len(self.words)], self.words[found % len(self.words)]])
        order = np.argsort(key)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pairs, self.pair = key[order], place[self.pair]

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(1 for words or 2 for pairs, sorted keys, this block's own counts for learning)."""
        for kind, keys, index in ((1, self.words, self.index), (2, self.pairs, self.pair)):
            yield kind, keys, np.bincount(index[self.learn], minlength=len(keys)).astype(np.uint32)


def count_keys(stored: DataFrame, buckets: int) -> DataFrame:
    """(block, kind, bucket, counts, known): corpus counts of each block's keys, in the keys' order."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for kind, keys, own in block.keys():
                    bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
                    some, first = np.unique(bucket, return_index=True)
                    cuts = [*first.tolist(), len(keys)]
                    parts = list(zip(some.tolist(), cuts, cuts[1:]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.block] * len(parts)), pa.array([kind] * len(parts), pa.int32()), pa.array(some),
                         pa.array([deflate(keys[a:b]) for _, a, b in parts], pa.binary()),
                         pa.array([deflate(own[a:b]) for _, a, b in parts], pa.binary())],
                        ["block", "kind", "bucket", "keys", "counts"],
                    )

    def answer(table: pa.Table) -> pa.Table:
        keys = [inflate(k, np.uint64) for k in table.column("keys").to_pylist()]
        own = np.concatenate([inflate(c, np.uint32) for c in table.column("counts").to_pylist()])
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(index, own, len(distinct)).astype(np.int64)
        cuts = np.cumsum([0, *map(len, keys)])
        counts = [deflate(total[index[a:b]]) for a, b in zip(cuts, cuts[1:])]
        known = [int((total > 0).sum())] + [0] * (len(keys) - 1)
        return pa.table([table.column("block"), table.column("kind"), table.column("bucket"), pa.array(counts, pa.binary()), pa.array(known)],
                        ["block", "kind", "bucket", "counts", "known"])

    asked = stored.mapInArrow(ask, "block long, kind int, bucket long, keys binary, counts binary")
    return asked.groupBy("kind", "bucket").applyInArrow(answer, "block long, kind int, bucket long, counts binary, known long")


def with_counts(blocks: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """(block, corpus count of each token, of the token before it, and of the two together)."""
    block = Block(blocks.to_pylist()[0])
    rows = sorted(answers.to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
    word, pair = (np.concatenate([inflate(r["counts"], np.int64) for r in rows if r["kind"] == k]) for k in (1, 2))
    return block, word[block.index], word[block.before], pair[block.pair]


def seen_class(count: np.ndarray) -> np.ndarray:
    """The class of a context's frequency: its power of two."""
    return np.frexp(np.maximum(count, 0).astype(float))[1]


def learn_weights(ratios: list) -> np.ndarray:
    """Weight of the pair estimate per class, by expectation-maximisation on (class, step, n) rows."""
    kind, step, n = np.array(ratios, float).reshape(-1, 3).T
    kind = kind.astype(int)
    ratio = np.where(step > -9999, np.exp2(step / FINE), 0)
    weight, total = np.full(CLASSES, 0.5), np.bincount(kind, n, CLASSES)
    for _ in range(200):
        share = weight[kind] * ratio / (weight[kind] * ratio + 1 - weight[kind])
        weight = np.clip(np.bincount(kind, n * share, CLASSES) / np.maximum(total, 1), 1e-6, 1 - 1e-6)
    return np.where(total > 0, weight, 1e-6)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, tokens, known, train_tokens, base_score, score) of every row, in log10 probabilities.

    The counts come from the rows where ``learn`` holds. The base score uses only each word's
    own smoothed frequency.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-indices")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    rows.mapInArrow(encode_blocks, BLOCKS).write.parquet(path)
    stored = spark.read.parquet(path)
    learned, tokens = stored.agg(F.sum("learned"), F.sum("tokens")).first()
    learned = learned or 0
    counted = scratch_path(spark, "counts")
    count_keys(stored, max(1, math.ceil((tokens or 0) / BUCKET_KEYS))).write.parquet(counted)
    answers = spark.read.parquet(counted)
    distinct = answers.filter("kind = 1").agg(F.sum("known")).first()[0] or 0
    room = learned + 0.5 * (distinct + 1)

    def compare(blocks: pa.Table, found: pa.Table) -> pa.Table:
        block, word, before, pair = with_counts(blocks, found)
        word, before, pair = (x[block.learn] - 1 for x in (word, before, pair))  # each token held out in turn
        use = before > 0
        ratio = pair[use] / before[use] / ((word[use] + 0.5) / room)
        step = np.where(pair[use] > 0, np.round(FINE * np.log2(np.maximum(ratio, 1e-300))), -9999).astype(np.int64)
        both, n = np.unique(np.stack([seen_class(before[use]), step], 1), axis=0, return_counts=True)
        return pa.table({"class": both[:, 0], "step": both[:, 1], "n": n})

    ratios = stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(compare, "class long, step long, n long")
    ratios = ratios.groupBy("class", "step").agg(F.sum("n")).collect()  # classes and steps are few
    weights = learn_weights(sorted(tuple(r) for r in ratios))

    def score(blocks: pa.Table, found: pa.Table) -> pa.Table:
        block, word, before, pair = with_counts(blocks, found)
        alone = (word + 0.5) / room
        weight = np.where(before > 0, weights[seen_class(before)], 0)
        mixed = weight * pair / np.maximum(before, 1) + (1 - weight) * alone
        total = lambda x: np.add.reduceat(x, block.starts)
        return pa.table({
            "id": pa.array(block.ids, pa.int64()), "tokens": block.sizes, "known": total((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.ids), learned), "base_score": total(np.log10(alone)), "score": total(np.log10(mixed)),
        })

    schema = "id long, tokens long, known long, train_tokens long, base_score double, score double"
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
