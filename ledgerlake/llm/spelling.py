"""Grouping spelling variants: words one letter apart, and the form that each most likely means.

Comparing every two words of a large vocabulary is out of reach, and so is listing every
neighbour of a word in the full alphabet. Here letters are first hashed to a few symbols.
Words one edit apart have reduced words at most one edit apart, and a reduced word has few
neighbours, so its whole one-edit neighbourhood is generated and joined with the reduced
words that occur. The words behind each match are then verified by their edit distance.

The number of symbols grows slowly with the vocabulary, which keeps few words behind each
reduced word; it changes the work only, never the result. Neighbours are written as hashes
computed from those of the parts before and behind the edit, so even a word of a million
letters costs eight bytes per neighbour. Null texts have no words, and an empty table gives
no rows. Repeated rows count each time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import BASE, mix
from ledgerlake.storage import stable

#: The letters of words: Latin-1 without its symbols.
LETTERS = r"A-Za-zÀ-ÿ"
#: Neighbours handed over at once.
BATCH = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text: str = "text", letters: int = 6, occurrences: int = 5) -> DataFrame:
    """(word, n): words of at least ``letters`` letters that occur at least ``occurrences`` times.

    Words are whole runs of letters, with A-Z in lower case.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    folded = written.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return folded.filter(F.col("n") >= occurrences)


def symbols_for(words: int, letters: int) -> int:
    """How many symbols to hash letters to, so that most reduced words stand for a few words."""
    return max(2, math.ceil(words ** (1 / (letters + 1))))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def reduce_letters(word: str, symbols: int) -> np.ndarray:
    """The word's letters as symbols from 1 to ``symbols``."""
    return np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(symbols) + np.uint64(1)


def reduced_hash(reduced: np.ndarray) -> int:
    """Hash of a reduced word: equal for equal words, whichever task computes it."""
    return int(mix((reduced * _powers(len(reduced) + 1)[:-1]).sum(keepdims=True)).view(np.int64)[0])


def neighbourhood(reduced: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of the reduced word and of all words one inserted, deleted or replaced symbol from it.

    Each neighbour is listed once: of the equal results of editing a run of one symbol, only
    that of editing the run's first place is.
    """
    n = len(reduced)
    power = _powers(n + 2)
    ahead = np.concatenate([[np.uint64(0)], np.cumsum(reduced * power[:n], dtype=np.uint64)])
    total = ahead[-1]
    alphabet = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    previous = np.concatenate([[np.uint64(0)], reduced])
    back = np.uint64(pow(BASE, -1, 1 << 64))

    deleted = (ahead[:-1] + (total - ahead[1:]) * back)[reduced != previous[:-1]]
    replaced = (total + (alphabet - reduced) * power[:n])[alphabet != reduced]
    inserted = (ahead + alphabet * power[: n + 1] + (total - ahead) * np.uint64(BASE))[alphabet != previous]
    return mix(np.concatenate([[total], deleted, replaced, inserted])).view(np.int64)


def _reduced(words: DataFrame, symbols: int) -> DataFrame:
    """``words`` with the hash of their reduced word as ``reduced``."""

    def add(batches):
        for batch in batches:
            found = [reduced_hash(reduce_letters(w, symbols)) for w in batch.column("word").to_pylist()]
            yield batch.append_column("reduced", pa.array(found, pa.int64()))

    return words.mapInArrow(add, "word string, n long, reduced long")


def _neighbours(words: DataFrame, symbols: int) -> DataFrame:
    """(reduced, near): each reduced word's hash with those of its neighbourhood."""

    def generate(batches):
        found, rows = [], 0
        for word in (w for batch in batches for w in batch.column("word").to_pylist()):
            found.append(neighbourhood(reduce_letters(word, symbols), symbols))
            rows += len(found[-1])
            if rows >= BATCH:
                yield table(found)
                found, rows = [], 0
        if found:
            yield table(found)

    def table(found: list[np.ndarray]) -> pa.RecordBatch:
        own = np.repeat([x[0] for x in found], [len(x) for x in found])
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.concatenate(found))], ["reduced", "near"])

    return words.select("word").mapInArrow(generate, "reduced long, near long")


def near_words(words: DataFrame, letters: int = 6) -> DataFrame:
    """(word, n, other, other_n): all pairs of ``words`` exactly one edit apart, in both directions."""
    symbols = symbols_for(words.count(), letters)
    rows = stable(_reduced(words, symbols))
    one_each = rows.groupBy("reduced").agg(F.min("word").alias("word"))
    occurring = rows.select(F.col("reduced").alias("near")).distinct()
    linked = _neighbours(one_each, symbols).join(occurring, "near")
    others = rows.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = rows.join(linked, "reduced").join(others, "near")
    return pairs.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that following forms leads to.

    Every round doubles the steps taken, and forms must not lead in circles.
    """
    at = stable(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next")).filter("root != next")
        moved = at.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = stable(moved)
        at = moved.select("word", "root")
        if moved.filter("next is not null").isEmpty():
            return at


def spelling_variants(words: DataFrame, ratio: int = 5, letters: int = 6) -> DataFrame:
    """(word, n, n_near, form, form_n, root) per row of ``words`` (word, n).

    ``form`` is the most frequent word one edit away (the first in code-point order of several)
    if it occurs at least ``ratio`` times as often. As counts rise from form to form, following
    them ends, at ``root``.
    """
    words = stable(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    found = near_words(words, letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    rows = words.join(found, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    )
    rows = stable(rows)
    return rows.join(follow(rows), "word")
