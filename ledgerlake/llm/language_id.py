"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts of the
bytes that follow them. A byte is coded in the longest context that has seen it; every
context that has not costs an escape. The statistics are frozen after training, so a
text's code length in a language is a sum over its bytes, and the language with the
shortest code wins. A-Z are read as lower case.

Null text and text without a letter are ``und`` with score 0, and so is every text when
nothing could be learned. Ties go to the first language in alphabetical order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import lowest_hashes
from ledgerlake.llm.text import FOLD, STEP, slices, utf8

ORDER = 4
#: Labelled documents that each language's tree is learned from, at most.
DOCUMENTS_PER_LANGUAGE = 500
UNKNOWN = "und"
#: Bytes of text coded at a time.
PART = STEP // 4


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the last ORDER + 1 bytes at each byte of the texts as one integer, start of each text).

    ORDER zero bytes stand before each text.
    """
    data, ends = utf8(column)
    sizes = np.diff(ends)
    padded = np.zeros(len(data) + ORDER * len(sizes), np.uint8)
    place = np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    padded[place] = FOLD[data]
    out = np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        out = (out << np.uint64(8)) | padded[place - back]
    return out, ends


class Lookup:
    """Index of 64-bit keys in a list of distinct ones, by hashing with linear probing."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.index = np.full(1 << bits, -1, np.int32)
        self.keys = np.zeros(1 << bits, np.uint64)
        left, step, self.probes = np.arange(len(keys)), 0, 0
        home = self._home(keys)
        while len(left):
            slot = (home[left] + step) & self.mask
            free = self.index[slot] < 0
            self.index[slot[free]] = left[free]  # of several keys for a slot, the last is placed
            placed = self.index[slot] == left
            self.keys[slot[placed]] = keys[left[placed]]
            left, step = left[~placed], step + 1
        self.probes = max(step, 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index, or -1."""
        home = self._home(keys)
        found = np.where(self.keys[home] == keys, self.index[home], -1)
        left = np.flatnonzero((found < 0) & (self.index[home] >= 0))
        for step in range(1, self.probes):
            slot = (home[left] + step) & self.mask
            hit = (self.keys[slot] == keys[left]) & (self.index[slot] >= 0)
            found[left[hit]] = self.index[slot[hit]]
            left = left[~hit & (self.index[slot] >= 0)]
            if not len(left):
                break
        return found


class ContextTrees:
    """Code lengths in bits of every seen (context, byte) and escape, for all languages at once."""

    def __init__(self, languages: list[str], seen: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.strings, self.bits, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1):
            mask = np.uint64((1 << (8 * (order + 1))) - 1)
            short = [(g & mask, c) for g, c in seen]
            strings = np.unique(np.concatenate([g for g, _ in short]))
            counts = np.stack([np.bincount(np.searchsorted(strings, g), c, len(strings)) for g, c in short], 1)
            contexts, own = np.unique(strings >> np.uint64(8), return_inverse=True)
            total, kinds = (np.stack([np.bincount(own, x[:, i], len(contexts)) for i in range(len(seen))], 1)
                            for x in (counts, counts > 0))
            room = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0)
            if order:
                lower = self.bits[-1][self.strings[-1].find(strings & (mask >> np.uint64(8)))]
            else:
                lower = np.full(counts.shape, 8.0)
            coded = -np.log2(np.maximum(counts, 1) / room[own])
            self.bits.append(np.where(counts > 0, coded, escape[own] + lower).astype(np.float32))
            self.strings.append(Lookup(strings))
            self.contexts.append(Lookup(contexts))
            self.escapes.append(np.concatenate([escape, np.zeros((1, len(seen)))]).astype(np.float32))

    def lengths(self, found: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that each language spends on each position."""
        found = found & np.uint64((1 << (8 * (order + 1))) - 1)
        index = self.strings[order].find(found)
        out = self.bits[order][index]
        missed = np.flatnonzero(index < 0)
        if len(missed):
            rest = found[missed]
            lower = self.lengths(rest, order - 1) if order else np.float32(8)
            out[missed] = self.escapes[order][self.contexts[order].find(rest >> np.uint64(8))] + lower
        return out


def learn(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    documents: int = DOCUMENTS_PER_LANGUAGE,
) -> ContextTrees | None:
    """Context trees from up to ``documents`` documents of each language, picked by hash of the id."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.filter("lang is not null and length(text) > 0")
    picked = lowest_hashes(rows.select("id", "lang"), documents, by="lang")

    def count(table: pa.Table) -> pa.Table:
        found, _ = grams(table.column("text").combine_chunks())
        keys, counts = np.unique(found, return_counts=True)
        return pa.table({"lang": table.column("lang")[:1], "keys": pa.array([keys.tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary())})

    sample = rows.join(F.broadcast(picked), ["id", "lang"])
    found = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, keys binary, counts binary").collect())
    seen = [(np.frombuffer(r.keys, np.uint64), np.frombuffer(r.counts, np.int64)) for r in found]
    return ContextTrees([r.lang for r in found], seen) if found else None


def language_of(text: Column, trees: ContextTrees | None) -> Column:
    """Column of (lang, score) for ``text``; the score is the language's share of probability."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return nothing
    shared = SparkSession.getActiveSession().sparkContext.broadcast(trees)

    def code_lengths(column: pa.Array) -> np.ndarray:
        found, ends = grams(column)
        sums = np.zeros((len(column), len(shared.value.languages)))
        row = np.repeat(np.arange(len(column)), np.diff(ends))
        for at in range(0, len(found), PART):  # a long text is coded in parts
            bits = shared.value.lengths(found[at : at + PART]).astype(np.float64)
            rows, first = np.unique(row[at : at + PART], return_index=True)
            sums[rows] += np.add.reduceat(bits, first)
        return sums

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names = np.array(shared.value.languages, object)
        langs, scores = [], []
        for batch in slices([pa.record_batch([column], ["text"])], "text", PART):
            bits = code_lengths(batch.column("text"))
            langs += names[bits.argmin(1)].tolist()
            scores += (1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predict = predict.asNondeterministic()  # else a filter on the result works it out a second time
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def identify(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang, score) of every row."""
    found = docs.select(F.col(id_col).alias("id"), language_of(F.col(text), trees).alias("found"))
    return found.select("id", "found.lang", "found.score")
