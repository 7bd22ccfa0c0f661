"""SentencePiece-style encoding: the best split of a text into scored pieces, and back.

A double-array trie holds the pieces; the Viterbi algorithm finds the split with the
highest sum of log scores. A space is part of the piece that follows it, one space is put
before the text, and characters that no piece holds are spelled as bytes. Decoding returns
exactly the text that was encoded, whatever its characters. Null text gives null.
"""

from __future__ import annotations

import functools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm.text import STEP, slices

MARKER = "▁"
#: Distinct words whose pieces a process remembers before it forgets those that did not come again.
REMEMBERED = 150_000


def read_pieces(path: str) -> tuple[list[bytes], list[float], list[int]]:
    """(bytes, log score, id of each byte's piece) of a SentencePiece model file.

    Pieces of a merge-ranked model have ranks for scores; they become logarithms of
    frequencies that fall off with the rank (Zipf's law). Control pieces are empty.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores, of_byte = [], [], [0] * 256
    ranked = all(float(model.get_score(i)).is_integer() for i in range(model.get_piece_size()))
    for i in range(model.get_piece_size()):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
        plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        pieces.append(piece.replace(MARKER, " ").encode() if plain else b"")
        scores.append(-math.log(2 - score) if ranked else score)
    return pieces, scores, of_byte


class DoubleArrayTrie:
    """Child of node ``s`` for byte ``c`` is ``base[s] + c + 1`` if ``check`` there names ``s``."""

    def __init__(self, pieces: list[bytes]):
        self.base, self.check, self.value = [0], [0], [-1]
        order = sorted((p, i) for i, p in enumerate(pieces) if p)
        todo, free, wide = [(0, 0, len(order), 0)], 257, 257
        while todo:
            node, first, last, depth = todo.pop()
            groups: list[tuple[int, int, int]] = []
            for k in range(first, last):
                piece, i = order[k]
                if len(piece) == depth:
                    self.value[node] = i
                elif groups and groups[-1][0] == piece[depth]:
                    groups[-1] = (piece[depth], groups[-1][1], k + 1)
                else:
                    groups.append((piece[depth], k, k + 1))
            if not groups:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = start = free - groups[0][0] - 1 if len(groups) == 1 else wide
            while any(base + c + 1 < len(self.check) and self.check[base + c + 1] >= 0 for c, _, _ in groups):
                base += 1
            if len(groups) > 1 and base > start + 20:
                wide = base  # the slots before are too full for several children
            self.base[node] = base
            grow = base + 257 - len(self.check)
            for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                array.extend([empty] * max(0, grow))
            for c, a, b in groups:
                self.check[base + c + 1] = node
                todo.append((base + c + 1, a, b, depth + 1))


class PieceCodec:
    """Encodes and decodes with one vocabulary; words that come again are looked up."""

    def __init__(self, path: str):
        self.pieces, self.scores, self.of_byte = read_pieces(path)
        self.trie = DoubleArrayTrie(self.pieces)
        self.spelled = min(self.scores) - 10  # score of a byte of an unknown character
        self.spell = [p or b"" for p in self.pieces]
        for byte, piece in enumerate(self.of_byte):
            self.spell[piece] = bytes([byte])
        whole = any(b" " in p.lstrip(b" ") or b"\n" in p for p in self.pieces)
        self.words = re.compile(r"(?s).+" if whole else r"\n| *[^ \n]+| +")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tables = tuple(map(np.array, (self.trie.base, self.trie.check, self.trie.value, self.scores)))

    def best(self, text: bytes) -> list[int]:
        """Ids of the pieces with the highest total score that spell ``text``."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(text)
        total, back = [-math.inf] * (size + 1), [(0, -1)] * (size + 1)
        total[0] = 0.0
        for start in range(size):
            if total[start] == -math.inf or text[start] & 0xC0 == 0x80:
                continue
            node, at, so_far = 0, start, total[start]
            while at < size:
                child = base[node] + text[at] + 1
                if check[child] != node:
                    break
                node, at = child, at + 1
                piece = value[node]
                if piece >= 0 and so_far + scores[piece] > total[at]:
                    total[at], back[at] = so_far + scores[piece], (start, piece)
            after = start + 1
            while after < size and text[after] & 0xC0 == 0x80:
                after += 1
            by_bytes = so_far + self.spelled * (after - start)
            if by_bytes > total[after]:
                total[after], back[after] = by_bytes, (start, -1)
        out, at = [], size
        while at:
            start, piece = back[at]
            out.extend([piece] if piece >= 0 else [self.of_byte[b] for b in reversed(text[start:at])])
            at = start
        return out[::-1]

    def learn(self, words: list[str]) -> None:
        """Remembers the best pieces of ``words``, found for all of them side by side."""
        texts = [w.encode() for w in words]
        size = np.array([len(t) for t in texts])
        width = int(size.max())
        code = np.zeros((len(texts), width), np.int64)  # 0 stands after the end, where no piece goes on
        code[np.arange(width) < size[:, None]] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
        base, check, value, scores = self.tables
        total = np.full((len(texts), width + 1), -np.inf)
        total[:, 0] = 0
        start, piece = np.zeros((2, len(texts), width + 1), np.int64)
        for at in range(width):
            lead = code[:, at] - 1
            rows = np.flatnonzero((total[:, at] > -np.inf) & (lead >= 0))
            node, here = np.zeros(len(rows), np.int64), rows
            for end in range(at, width):
                child = base[node] + code[here, end]
                on = check[child] == node
                node, here = child[on], here[on]
                if not len(here):
                    break
                found = value[node]
                new = total[here, at] + scores[found]
                better = (found >= 0) & (new > total[here, end + 1])
                own = here[better]
                total[own, end + 1], start[own, end + 1], piece[own, end + 1] = new[better], at, found[better]
            length = 1 + (lead[rows] >= 0xC0) + (lead[rows] >= 0xE0) + (lead[rows] >= 0xF0)
            new, after = total[rows, at] + self.spelled * length, at + length
            better = new > total[rows, after]
            own, after = rows[better], after[better]
            total[own, after], start[own, after], piece[own, after] = new[better], at, -1
        place, row, path = size.copy(), np.arange(len(texts)), []
        while place.any():
            path.append(np.where(place > 0, piece[row, place], -2))
            place = start[row, place]
        path = np.stack(path[::-1], 1)
        used = path != -2
        ids, ends = path[used].astype(np.int32).tobytes(), 4 * np.cumsum(used.sum(1))
        spelled = (path == -1).any(1).tolist()
        for word, text, first, last, odd in zip(words, texts, [0, *ends.tolist()], ends.tolist(), spelled):
            self.known[word] = np.array(self.best(text), np.int32).tobytes() if odd else ids[first:last]

    def encode_all(self, texts: list[str | None]) -> list[bytes | None]:
        """Piece ids of each text as native 32-bit integers; null stays null."""
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        split = [None if t is None else self.words.findall(" " + t) for t in texts]
        new = set().union(*[x for x in split if x]) - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        long = [w for w in new if len(w) > 40]
        self.known.update((w, np.array(self.best(w.encode()), np.int32).tobytes()) for w in long)
        short = [w for w in new if len(w) <= 40]
        for at in range(0, len(short), 8192):
            self.learn(short[at : at + 8192])
        ids = [None if x is None else b"".join(map(self.known.__getitem__, x)) for x in split]
        for word in long:  # these may be of any size
            del self.known[word]
        return ids

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spell.__getitem__, ids)).decode()[1:]


@functools.cache
def codec(path: str) -> PieceCodec:
    """The process's codec for a model file."""
    return PieceCodec(path)


def encode_pieces(text, path: str):
    """Column of piece ids for the string column ``text``."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        found = []
        for batch in slices([pa.record_batch([column], ["text"])], "text", STEP):
            found += codec(path).encode_all(batch.column("text").to_pylist())
        ends = np.cumsum([0, *[len(f or b"") // 4 for f in found]]).astype(np.int32)
        gone = pa.array([f is None for f in found] + [False])
        offsets = pa.array(ends, mask=gone.to_numpy(zero_copy_only=False))
        values = pa.array(np.frombuffer(b"".join(f or b"" for f in found), np.int32))
        return pa.ListArray.from_arrays(offsets, values)

    return encode.asNondeterministic()(text)  # else decoding the result encodes a second time


def decode_pieces(ids, path: str):
    """Column of texts for the column ``ids`` of piece ids."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        spell = codec(path).decode
        return pa.array([spell(x.values.to_numpy().tolist()) if x.is_valid else None for x in column], pa.string())

    return decode(ids)
