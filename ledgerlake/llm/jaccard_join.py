"""Exact near-duplicate classes: documents linked by the Jaccard similarity of their shingles.

Candidates come from PartEnum signatures. Sets are put into bands of similar size. In a
band, two sets that are similar enough differ in at most k elements, so when the elements'
domain is cut into more than k partitions, the two agree on whole partitions. The hash of
a set's elements in one partition is a signature, and similar sets always share several.

Texts that quote the same passage share a signature now and then. So the signatures that
each set shares with any other are counted first, and a set with fewer than similar sets
must share has no partner and is left out. The others that share signatures form clusters of candidates, each set linked with one other per
signature and not with all. Within a cluster the similarities are then computed exactly,
and only the links that join something new are kept. A large cluster is cut into blocks,
and each pair of blocks is a task of its own, so memory stays bounded. Identical sets count
as one throughout, however many documents have them.

Words are runs of anything but ASCII white space, A-Z in lower case. Null text, and text
without words, has no shingles and is linked with nothing. Repeated rows keep one id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.text import BASE, STEP, mix, shingles, slices, words
from ledgerlake.storage import stable

#: Sets of a cluster that one task compares with each other.
BLOCK = 2048
#: Sets with the same signature that are paired with each other.
GROUP = 8
#: Signatures that one task groups (16 bytes each, several times over while they are sorted).
BUCKET_SIGNATURES = 1_000_000
#: Largest number of candidate documents whose ids are broadcast (24 bytes each).
BROADCAST_ROWS = 1_000_000
TALLY = ["bucket", "signatures", "slots", "known", "counts"]


def sets_of(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted 64-bit hashes."""
    hashes, ends = words(column)
    return [shingles(hashes[a:b], size) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def set_key(elements: np.ndarray) -> int:
    """A hash of the whole set, as an even signed 64-bit integer."""
    if not len(elements):
        return 0
    total = np.add.reduce(mix(elements)) + np.uint64(len(elements))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0]) & ~1


class PartEnum:
    """Signatures for sets with a Jaccard similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent, self.last = percent, [0]

    def band(self, size: int) -> int:
        """Band i holds the sizes above last[i - 1] and up to last[i]."""
        while self.last[-1] < size:
            self.last.append((self.last[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.last, size))

    def signatures(self, elements: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """(signatures, how many of them any similar set shares) for each of two bands.

        They serve pairs whose larger set is in the set's own band, and in the next.
        """
        own = self.band(len(elements))
        self.band(self.last[own] + 1)
        out = []
        for band in (own, own + 1):
            differ = 2 * (100 - self.percent) * self.last[band] // (100 + self.percent)
            if not differ:
                continue  # only identical sets are similar
            # Similar sets agree on more than ``spare`` partitions. If all of those are empty,
            # both sets have more empty partitions than that; only such sets sign empty ones.
            spare = max(4, -(-differ // 3))
            parts = differ + 1 + spare
            part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            content, part = np.add.reduceat(mix(elements), starts), part[starts]
            shared = max(1, spare + 1 - (parts - len(part)))  # the rest may be partitions empty in both
            if parts - len(part) > spare:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
                content, part = np.concatenate([content, np.zeros(len(empty), np.uint64)]), np.concatenate([part, empty])
            out.append((mix(content + mix(part * np.uint64(BASE) + np.uint64(band))), shared))
        return out


def dealt(signature: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """(buckets in use, each column's values in them as bytes), with signatures dealt out by remainder."""
    bucket = (signature % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    some = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    columns = [x[order] for x in columns]
    return pa.array(some, pa.int32()), [pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in some], pa.binary()) for x in columns]


def shared_by_others(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first, shared): rows sorted by signature, whether each is its group's first, and whether it has company."""
    order = np.argsort(signature, kind="stable")
    first = np.ones(len(order) + 1, bool)
    first[1:-1] = signature[order][1:] != signature[order][:-1]
    return order, first[:-1], ~(first[:-1] & first[1:])


def sum_by(slot: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots and the sum of ``n`` for each."""
    slot, place = np.unique(slot, return_inverse=True)
    return slot, np.bincount(place, n, len(slot)).astype(np.int64)


def possible_sets(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Keys of the sets that share as many signatures with others as similar sets do.

    A set has a slot for each of its two bands: its key, plus one for the next band. A slot
    starts at minus the number needed and gains one for each signature that others have too.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(percent)
        for batch in slices(batches, "text"):
            found = {set_key(s): s for s in sets_of(batch.column("text"), size) if len(s)}
            signed = [(key + i, x, need) for key, s in found.items() for i, (x, need) in enumerate(scheme.signatures(s))]
            if not signed:
                continue
            slots, needs = np.array([x[0] for x in signed], np.int64), np.array([x[2] for x in signed], np.int64)
            signature, slot = np.concatenate([x[1] for x in signed]), np.repeat(slots, [len(x[1]) for x in signed])
            order, first, shared = shared_by_others(signature)
            signature, slot = signature[order], slot[order]
            known = sum_by(np.concatenate([slots, slot[shared]]), np.concatenate([-needs, np.ones(shared.sum(), np.int64)]))
            # One row of each signature goes on; slot 0 stands for sets that are counted here already.
            signature, slot = signature[first], np.where(shared, 0, slot)[first]
            some, parts = dealt(signature, buckets, (signature >> np.uint64(32)).astype(np.uint32), slot)
            none = pa.array([b""] * len(some), pa.binary())
            yield pa.RecordBatch.from_arrays([some, *parts, none, none], TALLY)
            yield pa.RecordBatch.from_arrays(
                [some[:1], none[:1], none[:1], *[pa.array([x.tobytes()], pa.binary()) for x in known]], TALLY
            )

    def tally(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        order, _, shared = shared_by_others(read("signatures", np.uint32))
        slot = read("slots", np.int64)[order][shared]
        slot = slot[slot != 0]
        slot, n = sum_by(
            np.concatenate([read("known", np.int64), slot]), np.concatenate([read("counts", np.int64), np.ones(len(slot), np.int64)])
        )
        return pa.table({"slot": slot, "n": n})

    signed = docs.select("text").mapInArrow(sign, "bucket int, signatures binary, slots binary, known binary, counts binary")
    counted = signed.groupBy("bucket").applyInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return counted.filter("n >= 0").select(F.col("slot").bitwiseAND(F.lit(-2)).alias("key")).distinct()


def candidate_links(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) between set keys such that similar sets are connected, perhaps through others.

    Two sets are linked if they share as many signatures as similar sets do. Only signatures of at
    most GROUP sets are counted pair by pair. A set's common signatures, those of more sets, might
    all be shared with any partner, so they reduce the number that it still needs. Sets that need
    no others are linked with one other set for each of their common signatures.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme = PartEnum(percent)
        for batch in slices(batches, "text"):
            found = {set_key(s): s for s in sets_of(batch.column("text"), size) if len(s)}
            signed = [(x, key + i, need) for key, s in found.items() for i, (x, need) in enumerate(scheme.signatures(s))]
            if not signed:
                continue
            signature, counts = np.concatenate([x[0] for x in signed]), [len(x[0]) for x in signed]
            slot, need = np.array([x[1] for x in signed], np.int64), np.array([x[2] for x in signed], np.int32)
            some, parts = dealt(signature, buckets, signature, np.repeat(slot, counts), np.repeat(need, counts))
            yield pa.RecordBatch.from_arrays([some, *parts], ["bucket", "signatures", "slots", "needs"])

    def pair(table: pa.Table) -> pa.Table:
        """Pairs of slots that share a signature; for a common signature, its slots, with it as b and no need_b."""
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        signature, slot, need = read("signatures", np.int64), read("slots", np.int64), read("needs", np.int32)
        order = np.lexsort((slot, signature))
        signature, slot, need = signature[order], slot[order], need[order]
        _, group, count = np.unique(signature, return_inverse=True, return_counts=True)
        common = count[group] > GROUP
        found = [(slot[common], signature[common], need[common], np.zeros(common.sum(), np.int32))]
        signature, slot, need = signature[~common], slot[~common], need[~common]
        for step in range(1, GROUP):
            one = np.flatnonzero((signature[step:] == signature[:-step]) & (slot[step:] != slot[:-step]))
            found.append((slot[one], slot[one + step], need[one], need[one + step]))
        return pa.table(dict(zip(["a", "b", "need_a", "need_b"], map(np.concatenate, zip(*found)))))

    signed = docs.select("text").mapInArrow(sign, "bucket int, signatures binary, slots binary, needs binary")
    shared = signed.groupBy("bucket").applyInArrow(pair, "a long, b long, need_a int, need_b int")
    common = shared.filter("need_b = 0").select(F.col("a").alias("slot"), F.col("b").alias("signature"), F.col("need_a").alias("need"))
    lowered = stable(common.groupBy("slot").agg((F.first("need") - F.count("*")).alias("need")))
    few = lowered.count() <= BROADCAST_ROWS
    lowered = F.broadcast(lowered) if few else lowered

    pairs = shared.filter("need_b > 0").groupBy("a", "b").agg(
        F.count("*").alias("n"), F.first("need_a").alias("need_a"), F.first("need_b").alias("need_b")
    )
    for end in ("a", "b"):
        pairs = pairs.join(lowered.select(F.col("slot").alias(end), F.col("need").alias(f"less_{end}")), end, "left")
        pairs = pairs.filter(F.col("n") >= F.coalesce(f"less_{end}", f"need_{end}"))
    free = common.join(lowered.filter("need <= 0").select("slot"), "slot", "left_semi")
    centres = free.groupBy("signature").agg(F.min("slot").alias("a"))
    stars = free.join(centres, "signature").select("a", F.col("slot").alias("b"))
    key = lambda c: F.col(c).bitwiseAND(F.lit(-2)).alias(c)
    return pairs.select("a", "b").unionByName(stars).select(key("a"), key("b")).filter("a != b").distinct()


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that similar sets connect, and no more.

    Sets are visited from link to link, and each is compared only with those not yet reached.
    """
    sizes = np.array([len(s) for s in sets])
    left, links, todo = np.arange(len(sets)), [], []
    reached = np.zeros(len(sets), bool)
    indexed = 0
    for start in range(len(sets)):
        if reached[start]:
            continue
        reached[start] = True
        todo.append(start)
        while todo:
            one = todo.pop()
            left = left[~reached[left]]
            if not len(left):
                return links
            if not indexed or len(left) < indexed / 2:  # elements of the sets not yet reached
                indexed = len(left)
                owner = np.repeat(left, sizes[left])
                element = np.concatenate([sets[i] for i in left])
                order = np.argsort(element, kind="stable")
                element, owner = element[order], owner[order]
            low, high = np.searchsorted(element, sets[one]), np.searchsorted(element, sets[one], "right")
            count = high - low
            place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[place], minlength=len(sets))
            near = 100 * common >= percent * (sizes + sizes[one] - common)
            near = np.flatnonzero(near & ~reached & (common > 0))
            reached[near] = True
            links += [(one, int(i)) for i in near]
            todo += near.tolist()
    return links


def verified_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each cluster; members are (id, key, cluster)."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    members = stable(members.join(blocks, "cluster"))
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    rows = docs.join(members, "id").withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "text")

    def verify(table: pa.Table) -> pa.Table:
        key, first = np.unique(table.column("key").to_numpy(), return_index=True)
        links = []
        if len(key) > 1:
            sets = []
            for batch in slices(table.take(pa.array(first)).combine_chunks().to_batches(), "text", STEP):
                sets += sets_of(batch.column("text"), size)
            links = joining_links(sets, percent)
        found = key[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return rows.groupBy("cluster", "i", "j").applyInArrow(verify, "a long, b long")


def having(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the ``ids``, which are broadcast if they are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "id", "left_semi")


def bucket_count(sets: DataFrame, percent: int) -> int:
    """Buckets for the signatures of all ``sets``: about six for every two elements in which a similar set may differ."""
    total = sets.agg(F.sum("shingles")).first()[0] or 0
    return max(1, math.ceil(total * 6 * (100 - percent) / (100 + percent) / BUCKET_SIGNATURES))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, shingles, component) of every row; the component is the smallest id that links reach."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = sets_of(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())],
                ["id", "shingles", "key"],
            )

    kind = dict(rows.dtypes)["id"]
    measured = stable(rows.mapInArrow(measure, f"id {kind}, shingles long, key long"))
    distinct = stable(
        measured.filter("shingles > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("shingles").alias("shingles"))
    )
    possible = possible_sets(having(rows, distinct.select("id")), size, percent, bucket_count(distinct, percent))
    possible = stable(distinct.join(possible, "key", "left_semi"))
    texts = having(rows, possible.select("id"))
    clusters = components(candidate_links(texts, size, percent, bucket_count(possible, percent)))

    members = possible.select("key", "id").join(clusters.withColumnRenamed("node", "key"), "key").withColumnRenamed("root", "cluster")
    found = components(verified_links(rows, members, size, percent)).withColumnRenamed("node", "key")
    rooted = distinct.join(found, "key", "left").select("key", "id", F.coalesce("root", "key").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component"))
    named = stable(rooted.join(smallest, "root").select("key", "component"))
    linked = measured.filter("shingles > 0").join(named, "key").select("id", "shingles", "component")
    return linked.unionByName(measured.filter("shingles = 0").select("id", "shingles", F.col("id").alias("component")))
