"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the sorted array of a text's ``SIZE`` smallest distinct shingle hashes.
Since the smallest hashes of a union are among the smallest of its parts, fingerprints
merge without the texts, and since hashes fall evenly, the smallest ones of two texts are a
fair sample of all their shingles. From that sample follow how much two texts resemble each
other, how much of one the other contains, and how many distinct shingles there are. A text
with fewer shingles than ``SIZE`` is kept whole, and its figures are exact.

Words are separated by ASCII white space and compared in lower case. A text with fewer than
``WORDS`` words has one shingle, of all its words. Null, empty and blank texts have none:
their fingerprint is empty, they resemble each other fully and nothing else at all. Repeated
rows get equal fingerprints. Everything here is a column expression or a DataFrame function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept per fingerprint; a resemblance is off by about 0.5 / sqrt(SIZE), or 0.04.
SIZE = 128
#: Successive words per shingle.
WORDS = 5
#: ASCII white space.
SPACES = " \t\n\v\f\r"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def smallest(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct values of an array, in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """One 64-bit hash per run of ``words`` successive words of the text."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACES))
    hashes = F.transform(F.split(trimmed, f"[{SPACES}]+"), lambda word: F.xxhash64(word))

    def runs(h: Column) -> Column:
        first = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        return F.transform(first, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))

    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_bind(hashes, runs))


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The text's fingerprint as an array of bigint."""
    return smallest(shingle_hashes(text, words), size)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts, or of two parts of a corpus, taken together."""
    return smallest(F.concat(one, other), size)


def merge_groups(prints: DataFrame, keys: Sequence[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One merged fingerprint per group of ``keys`` (null is a group); groups can be of any size.

    Equal hashes are folded, and all but a group's smallest dropped, before a group meets in a
    task. A group of empty fingerprints has an empty one.
    """
    hashes = prints.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_hash")))
    kept = hashes.withColumn("_order", order).filter(F.col("_order") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def _share(part: Column, whole: Column, one: Column, other: Column, size: int) -> Column:
    """Size of ``part`` to that of ``whole``, among the hashes up to which both fingerprints are complete."""
    full = [F.when(F.size(x) >= size, F.element_at(x, -1)) for x in (one, other)]
    reach = F.coalesce(F.least(*full), F.lit((1 << 63) - 1))
    within = lambda hashes, last: F.size(F.filter(hashes, lambda h: h <= last))
    return _bind(reach, lambda last: within(part, last) / F.nullif(within(whole, last), F.lit(0)))


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, from 0 to 1."""
    share = _share(F.array_intersect(one, other), F.array_union(one, other), one, other, size)
    return F.coalesce(share, F.lit(1.0))


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    share = _share(F.array_intersect(one, other), one, one, other, size)
    return F.coalesce(share, F.when(F.size(one) == 0, 1.0).otherwise(0.0))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from the largest hash kept."""
    reach = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def as_text(sketch: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
