"""Vectorised access to text columns inside tasks: slices, words, word and n-gram hashes.

Words are runs of bytes other than ASCII white space, with A-Z folded to lower case.
All hashes are 64-bit and depend only on the bytes, so every task computes the same ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one vectorised step works on; a longer text is read in several steps.
STEP = 1 << 20
BASE = 0x9E3779B97F4A7C15

BYTES = np.arange(256)
IS_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
FOLD = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


WEIGHTS = mix(FOLD.astype(np.uint64) + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, STEP + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[name] = np.multiply.accumulate(out)
    return _powers["up"], _powers["down"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, start of each text and the end) of a string column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def return_memory() -> None:
    """Give freed memory back to the system; a Python worker that Spark reuses would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def slices(batches, column: str, limit: int = 4 * STEP) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches of about ``limit`` bytes of text or one row."""
    for batch in batches:
        _, ends = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
        return_memory()


def _hash_block(data: np.ndarray, breaks: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word of ``data``; no word continues across ``breaks``."""
    inside = ~gap[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[breaks] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = fresh[1:]
    last[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & last)
    up, down = _power(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(WEIGHTS[data] * up[: len(data)], out=total[1:])
    return starts, mix((total[ends + 1] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(column: pa.Array, gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each row's first word and the end).

    ``gap`` tells for each byte value whether it separates words.
    """
    data, ends = utf8(column)
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + STEP)
        while stop < len(data) and not gap[data[stop]]:  # a word is never cut
            space = np.flatnonzero(gap[data[stop : stop + STEP]])
            stop = stop + int(space[0]) if len(space) else min(len(data), stop + STEP)
        inner = ends[np.searchsorted(ends, at) : np.searchsorted(ends, stop)] - at
        s, h = _hash_block(data[at:stop], inner, gap)
        starts.append(s + at)
        hashes.append(h)
        at = stop
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """Hash of equally long arrays read as tuples, one tuple per position."""
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        out = mix(out * np.uint64(BASE) + part)
    return out


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of ``n`` successive words, sorted; of all the words if there are fewer."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    return np.unique(chain([hashes[i : len(hashes) - n + 1 + i] for i in range(n)]))
