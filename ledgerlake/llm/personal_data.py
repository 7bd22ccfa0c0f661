"""Personal data in texts: patterns, and a skip-chain conditional random field on top.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. The
words of a text that hold a digit or an at sign are then the nodes of a conditional random
field whose labels are those kinds or none. Neighbouring words share a potential, and so do
distant words with the same letters and digits and numbers with the same last eight digits,
so a number that is personal data in one place also counts as such where it is written
without the marks that its pattern asks for, in other groups or without its country code.
Loopy belief propagation combines them; what a pattern has found stays fixed.

Null text is empty. Positions count characters, ends exclusive. Very long texts are read
whole; the time taken grows in proportion to their length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import lowest_hashes
from ledgerlake.llm.text import STEP, slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
#: Texts whose words the potentials are estimated from, at most; picked by hash of their id.
TRAINING_DOCUMENTS = 4000
#: Probability of a kind from which a word counts as personal data.
CERTAIN = 0.95
ROUNDS = 8
#: Letters and digits that two phrases must have in common to count as the same.
ALIKE = 8

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORTH = re.compile(r"[0-9@]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
PLAIN = re.compile(r"[\W_]+")
GROUPS = re.compile(r"[0-9]++(?:[^\w\n@]{1,3}+[0-9]++)*+")
DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 % 10 + (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each at sign with a domain, and all that can stand before it."""
    done = 0
    while found := DOMAIN.search(text, done):
        start = found.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            done = found.end()
        else:
            done = found.start() + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans found by the patterns, by start and kind."""
    if not WORTH.search(text):
        return []
    out = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(out)


def outside(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a place, given by start and end, touches none of the sorted spans."""
    starts, ends, reach = [s[0] for s in spans], [], 0
    for *_, b in spans:
        reach = max(reach, b)
        ends.append(reach)

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return free


def copies(text: str, spans: list[Span]) -> list[Span]:
    """Groups of digits outside the spans that end like a number found by a pattern.

    A copy takes in all groups before it that continue the number; zeros may stand before them.
    """
    numbers = [PLAIN.sub("", text[a:b]) for a, _, b in spans]
    numbers = {n[-ALIKE:]: n for n in numbers if len(n) >= ALIKE and n.isdigit()}
    out: list[Span] = []
    if not numbers:
        return out
    free = outside(spans)
    for run in GROUPS.finditer(text):
        if run.end() - run.start() < ALIKE:
            continue
        groups = [(m.start(), m.end()) for m in DIGITS.finditer(text, run.start(), run.end())]
        digits = "".join(text[a:b] for a, b in groups)
        cuts = [0]
        for a, b in groups:
            cuts.append(cuts[-1] + b - a)
        last = len(groups) - 1
        while last >= 0:  # from the right, as numbers are compared by how they end
            end, first = cuts[last + 1], last
            number = numbers.get(digits[max(end - ALIKE, 0) : end])
            if number is not None:
                while cuts[first] > end - ALIKE:
                    first -= 1
                while first and end - cuts[first - 1] <= len(number) + 2 and number.endswith(digits[cuts[first - 1] : end].lstrip("0")):
                    first -= 1
                start, stop = groups[first][0], groups[last][1]
                start -= start > 0 and text[start - 1] == "(" and ")" in text[start:stop]
                if free(start, stop):
                    out.append((start, NONE, stop))
                else:
                    first = last
            last = first - 1
    return out


def nodes(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], np.ndarray, list[str], list[str]]:
    """(place, label by pattern, shape, letters and digits) of each phrase that may be personal data.

    A phrase is a span of a pattern, a copy of its number, or a word outside all of them.
    """
    taken = sorted(spans + copies(text, spans))
    free = outside(taken)
    found = [(a, b, k) for a, k, b in taken]
    found += [(m.start(), m.end(), NONE) for m in WORD.finditer(text) if free(m.start(), m.end())]
    found.sort()
    keys = [PLAIN.sub("", text[a:b]).lower() for a, b, _ in found]
    shapes = [f"{'@' in text[a:b]}{min(sum(c.isdigit() for c in k), 20)}{k.isdigit()}" for (a, b, _), k in zip(found, keys)]
    return [(a, b) for a, b, _ in found], np.array([k for *_, k in found], np.int64), shapes, keys


def skips(keys: list[str], labels: np.ndarray) -> np.ndarray:
    """Pairs of phrases with the same letters and digits, or numbers with the same last digits.

    Each is paired with one that a pattern has found, or if there is none, with the one before it.
    """
    names = [k[-ALIKE:] if k.isdigit() else k for k in keys]
    marked: dict[str, int] = {}
    for i in np.flatnonzero(labels != NONE).tolist():
        marked.setdefault(names[i], i)
    last: dict[str, int] = {}
    pairs = []
    for i, name in enumerate(names):
        if len(name) >= ALIKE:
            other = marked.get(name, last.get(name, i))
            if other != i:
                pairs.append((other, i))
            last[name] = i
    return np.array(pairs, np.int64).reshape(-1, 2)


class SkipChain:
    """Potentials estimated piece by piece from the labels that the patterns give."""

    def __init__(self, shapes: Counter, neighbours: Counter):
        prior = np.full(NONE + 1, 1.0)
        for (_, label), n in shapes.items():
            prior[label] += n
        self.prior = np.log(prior / prior.sum())
        self.shapes: dict[str, np.ndarray] = {}
        for (shape, label), n in shapes.items():
            self.shapes.setdefault(shape, np.full(NONE + 1, 0.5))[label] += n
        self.shapes = {s: np.log(c / c.sum()) for s, c in self.shapes.items()}
        joint = np.full((NONE + 1, NONE + 1), 1.0)
        for (a, b), n in neighbours.items():
            joint[a, b] += n
        joint /= joint.sum()
        # Neighbours sway each other by at most a factor of two either way.
        self.next = np.clip(np.log(joint / joint.sum(1, keepdims=True) / joint.sum(0)), -0.7, 0.7)
        # Eight equal digits agree by chance once in a hundred million cases.
        self.same = np.eye(NONE + 1) * np.log(10.0**ALIKE)

    def marginals(self, labels: np.ndarray, shapes: list[str], repeats: np.ndarray) -> np.ndarray:
        """Each phrase's label probabilities by loopy belief propagation."""
        n = len(labels)
        own = np.stack([self.shapes.get(s, self.prior) for s in shapes])
        fixed = labels != NONE
        own[fixed] = -np.inf  # however many copies speak against it
        own[fixed, labels[fixed]] = 0
        chain = np.stack([np.arange(n - 1), np.arange(1, n)], 1)
        edges = np.concatenate([chain, repeats])
        table = np.concatenate([np.repeat(self.next[None], len(chain), 0), np.repeat(self.same[None], len(repeats), 0)])
        sender, receiver = np.concatenate([edges, edges[:, ::-1]]).T
        table = np.concatenate([table, table.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(sender)), len(edges))  # the message the other way
        messages = np.zeros((len(sender), NONE + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, receiver, messages)
            given = (belief[sender] - messages[back])[:, :, None] + table
            top = given.max(1)
            new = top + np.log(np.exp(given - top[:, None, :]).sum(1))
            messages = new - new.max(1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, receiver, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def learn_potentials(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", documents: int = TRAINING_DOCUMENTS
) -> SkipChain:
    """Potentials from the shapes and neighbours of phrases in up to ``documents`` texts with digits or @."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    picked = lowest_hashes(rows.select("id"), documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for t in batch.column("text").to_pylist():
                _, labels, shapes, _ = nodes(t, pattern_spans(t))
                found.update((s, k, -1) for s, k in zip(shapes, labels.tolist()))
                found.update(("", a, b) for a, b in zip(labels[:-1].tolist(), labels[1:].tolist()))
        columns = list(zip(*[(*k, n) for k, n in found.items()])) or [[], [], [], []]
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["shape", "a", "b", "n"])

    counts = rows.join(F.broadcast(picked), "id").select("text").mapInArrow(count, "shape string, a int, b int, n long")
    found = counts.groupBy("shape", "a", "b").agg(F.sum("n").alias("n")).collect()  # shapes and kinds are few
    return SkipChain(Counter({(r.shape, r.a): r.n for r in found if r.b < 0}),
                     Counter({(r.a, r.b): r.n for r in found if r.b >= 0}))


def all_spans(text: str, field: SkipChain) -> tuple[list[Span], list[Span]]:
    """(spans by pattern, those and the ones that the random field adds)."""
    base = pattern_spans(text)
    if not base:  # without a certain case nothing in the text can be consistent with one
        return base, base
    places, labels, shapes, keys = nodes(text, base)
    repeats = skips(keys, labels)
    if not len(repeats):
        return base, base
    chance = field.marginals(labels, shapes, repeats)[:, :NONE]
    best = chance.argmax(1)
    sure = (labels == NONE) & (chance.max(1) >= CERTAIN)
    added = [(places[i][0], int(best[i]), places[i][1]) for i in np.flatnonzero(sure)]
    return base, sorted(base + added)


def find_personal_data(docs: DataFrame, field: SkipChain, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, base, spans) of every row: lists of (start, kind, end) by pattern, and in all."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        shown = lambda spans: [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans]
        for batch in slices(batches, "text", STEP):
            found = [all_spans(t.as_py() or "", field) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array([shown(f[i]) for f in found], kind) for i in (0, 1)]],
                ["id", "base", "spans"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    spans = "array<struct<start:long,kind:string,end:long>>"
    return rows.mapInArrow(find, f"id {dict(rows.dtypes)['id']}, base {spans}, spans {spans}")


def redact(text, field: SkipChain):
    """Column with each span of the string column ``text`` replaced by its kind in angle brackets."""

    def rewrite(t: str | None) -> str | None:
        done, parts = 0, []
        for a, k, b in all_spans(t, field)[1] if t else []:
            if b > done:
                parts += [t[done:a], f"<{KINDS[k]}>"] if a >= done else []
                done = b
        return "".join(parts) + t[done:] if parts else t

    @F.arrow_udf("string")
    def replace(column: pa.Array) -> pa.Array:
        texts = (batch.column("text") for batch in slices([pa.record_batch([column], ["text"])], "text"))
        done = [pa.array([rewrite(t.as_py()) for t in part], pa.string()) for part in texts]
        return pa.concat_arrays(done) if done else column

    return replace(text)
