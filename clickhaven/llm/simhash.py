"""Near duplicates by SimHash, compared bit plane by bit plane.

Fingerprints within a distance of ``r`` bits agree in at least two of ``r + 2`` blocks of bits,
so each distinct fingerprint is sent once for each pair of blocks and meets there all that it
can be close to.  A task stores one bit of many fingerprints in each machine word, adds up
differing bits with carry-save counters, and drops fingerprints whose partners have all gone
past the distance.  Only enough links to hold a group together leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.operators.graph import connected_components
from clickhaven.session import materialize

SEED = 42
BITS = 64
#: Fingerprints compared at a time; small groups share a block, larger ones are split.
BLOCK, LARGEST = 256, 2048
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if over half of the shingles' hashes have it; no word gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k: k + SHINGLES_AT_ONCE],
                                                                    ends[k: k + SHINGLES_AT_ONCE])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def close_pairs(prints: np.ndarray, most: int) -> np.ndarray:
    """Square matrix of truth: row ``i`` marks the later fingerprints at most ``most`` bits away."""
    n = len(prints)
    width = -(-n // 64) * 64
    bits = np.zeros((BITS, width), np.uint8)
    bits[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    later = np.arange(width)[None, :] > np.arange(n)[:, None]
    later[:, n:] = False
    alive = np.packbits(later, axis=1, bitorder="little").view(np.uint64)
    own = (bits[:, :n].astype(np.uint64) * np.uint64(2**64 - 1))[:, :, None]
    rows = np.arange(n)
    counters = [np.zeros_like(alive) for _ in range(most.bit_length())]
    past = np.zeros_like(alive)
    for plane in range(0, BITS, 2):
        x = planes[plane] ^ own[plane][rows]
        y = planes[plane + 1] ^ own[plane + 1][rows]
        # A full adder takes two planes into the lowest counter; carries ripple up.
        low = counters[0]
        carry = (x & y) | (low & (x ^ y))
        counters[0] = low ^ x ^ y
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        past |= carry
        if plane % 8 == 6:
            alive = alive & ~(past | _above(counters, most))
            left = alive.any(1)
            if not left.all():
                rows, alive, past = rows[left], alive[left], past[left]
                counters = [c[left] for c in counters]
                if not len(rows):
                    break
    out = np.zeros((n, n), bool)
    if len(rows):
        out[rows] = np.unpackbits(alive.view(np.uint8), axis=1, bitorder="little")[:, :n]
    return out


def _above(counters: list[np.ndarray], most: int) -> np.ndarray:
    """Where the number held in the counters, lowest bit first, is larger than ``most``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for k in reversed(range(len(counters))):
        if most >> k & 1:
            equal = equal & counters[k]
        else:
            above, equal = above | (equal & counters[k]), equal & ~counters[k]
    return above


def spanning_links(close: np.ndarray) -> list[tuple[int, int]]:
    """One link from the first member of each connected group to every other."""
    used = np.flatnonzero(close.any(0) | close.any(1))
    close = close[np.ix_(used, used)]
    close = close | close.T
    waiting, links = np.ones(len(used), bool), []
    for first in range(len(used)):
        if waiting[first]:
            group = frontier = np.arange(len(used)) == first
            while frontier.any():
                frontier = close[frontier].any(0) & ~group
                group = group | frontier
            waiting &= ~group
            links += [(int(used[first]), int(k)) for k in used[group] if k != used[first]]
    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """doc_id, fingerprint (a signed long) and component_id of every row.

    Words are lower-cased in A-Z only.  Texts of fewer than ``shingle`` words are one shingle;
    null texts and those without words have fingerprint zero and are linked like any others.
    component_id is the smallest doc_id reachable over links of at most ``most`` differing
    bits.  Rows that repeat an id are kept.  Rows without an id link like any others, and
    component_id is null only where no row of the component has one.  Other columns are ignored.
    """
    if not 1 <= most <= 14:
        raise ValueError("the distance must be 1 to 14 bits")
    prints = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(distinct)
    edges = np.linspace(0, BITS, most + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    # A large group is cut into parts, and every two parts meet in a task of their own.
    large = keyed.groupBy("table", "key").count().where(F.col("count") > LARGEST).select(
        "table", "key", F.ceil(F.col("count") / LARGEST).cast("int").alias("parts"))
    dealt = keyed.join(large, ["table", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    group = ["table", "key", "low", "high"]
    links = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(_link(most), "a long, b long")
    linked = materialize(connected_components(links).withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = linked.join(least, "component").select("fingerprint", "least_id")
    classes = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _fingerprints(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])
    return run


def _link(most: int) -> Callable:
    def linked(prints: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        links = []
        a = 0
        while a < len(edges) - 1:  # whole groups, as many as fit a block
            b = max(a + 1, int(np.searchsorted(edges, edges[a] + BLOCK, "right")) - 1)
            own = slice(edges[a], edges[b])
            if edges[b] - edges[a] > 1:
                names = prints[own].view(np.int64)
                links += [(names[x], names[y]) for x, y in spanning_links(close_pairs(prints[own], most))]
            a = b
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            change = np.zeros(max(0, len(columns[0]) - 1), bool)
            for c in columns[:4]:
                change |= c[1:] != c[:-1]
            edges = np.concatenate(([0], np.flatnonzero(change) + 1))
            # The last group may go on in the next batch.
            yield linked(columns[4].view(np.uint64), edges)
            held = [c[edges[-1]:] for c in columns]
        if held is not None:
            yield linked(held[4].view(np.uint64), np.array([0, len(held[0])]))
    return run
