"""A Bloom filter of logarithmic frequencies, counted over a whole corpus by Spark.

Keys are 64-bit hashes.  A key seen ``c`` times has level ``floor(log2(c)) + 1`` and is put
into the filter once for each level up to its own, as the pair (key, level).  Probing the
levels in turn until one is absent gives back the level; an error can only raise it.

A filter for the whole corpus grows with it up to a stated size, which bounds what is broadcast;
beyond that it finds absent keys more often.  The most frequent keys are also known exactly.

``fill`` makes filters that are as large as their keys need, each for the keys that one reader
asks for, and ``RangedFilter`` reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm.words import mix
from clickhaven.session import materialize

PROBES = 4
#: At most this many insertions per bit: with four probes, about 2% of absent keys are found.
MOST_PER_BIT = 0.12
LEAST_MEGABYTES = 32
SEGMENT_BITS = 9
SEGMENTS = 1 << SEGMENT_BITS
LEVELS = 48
COUNTS_SCHEMA = "segment int, part int, keys binary, counts binary"


def level_of(counts: np.ndarray) -> np.ndarray:
    """floor(log2(count)) + 1; zero for a count of zero."""
    return np.frexp(np.asarray(counts, np.float64))[1]


def pack_counts(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per key range with the distinct keys of a task and the counts over one.

    A row's place gives the leading bits of its keys, so 32 more bits are kept of each; the
    number of ranges grows with the corpus, and the chance that two keys meet does not.
    Keys seen more than once come first.
    """
    bits = SEGMENT_BITS + (parts - 1).bit_length()
    keys, counts = np.unique(keys >> np.uint64(32 - bits), return_counts=True)
    place = (keys >> np.uint64(32)).astype(np.int64)
    order = np.argsort(2 * place + (counts == 1), kind="stable")
    place, counts, low = place[order], counts[order], keys[order].astype(np.uint32)
    full, first = np.unique(place, return_index=True)
    edges = np.concatenate((first, [len(place)]))
    many = np.concatenate(([0], np.cumsum(counts > 1)))
    counts = np.minimum(counts[counts > 1], 2**32 - 1).astype(np.uint32)
    return pa.RecordBatch.from_arrays([
        pa.array(full // parts, pa.int32()), pa.array(full % parts, pa.int32()),
        pa.array([low[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        pa.array([counts[many[a]: many[b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
    ], ["segment", "part", "keys", "counts"])


def unpack(place: int, parts: int, low: bytes) -> np.ndarray:
    """The kept leading bits of a row's keys, the others zero."""
    bits = SEGMENT_BITS + (parts - 1).bit_length()
    return (np.frombuffer(low, np.uint32) | np.uint64(place << 32)) << np.uint64(32 - bits)


class FrequencyFilter:
    """The finished filter; ``levels`` probes many keys at once."""

    def __init__(self, bits: np.ndarray, least: int, parts: int):
        self.bits, self.least, self.parts = bits, least, parts
        self.unused = np.uint64(32 - SEGMENT_BITS - (parts - 1).bit_length())

    @staticmethod
    def positions(keys: np.ndarray, levels: np.ndarray | int, segment_bits: np.ndarray | int) -> Iterator[np.ndarray]:
        """Bit positions within the key's segment, one array per probe."""
        h = mix(keys + np.asarray(levels, np.uint64) * np.uint64(0xA24BAED4963EE407))
        step = (h >> np.uint64(32)) | np.uint64(1)
        for _ in range(PROBES):
            yield ((h & np.uint64(0xFFFFFFFF)) * np.uint64(segment_bits)) >> np.uint64(32)
            h = h + step

    def contains(self, keys: np.ndarray, level: int) -> np.ndarray:
        segment_bits = len(self.bits) * 8 // SEGMENTS
        keys = (keys >> self.unused) << self.unused
        base = (keys >> np.uint64(64 - SEGMENT_BITS)) * np.uint64(segment_bits)
        return self.probe(keys, level, segment_bits, base, np.arange(len(keys)))

    def among(self, keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Which keys are among the frequent ones that ``build`` returned."""
        keys = (keys >> self.unused) << self.unused
        return chosen[np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)] == keys if len(chosen) else np.zeros(len(keys), bool)

    def probe(self, keys: np.ndarray, level: int, segment_bits: np.ndarray | int, base: np.ndarray,
              found: np.ndarray) -> np.ndarray:
        """Which of the keys numbered in ``found`` have all their bits set, counted from ``base``."""
        for at in self.positions(keys, level, segment_bits):
            at = at[found] + base[found]
            found = found[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        out = np.zeros(len(keys), bool)
        out[found] = True
        return out

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; zero for keys that the filter does not hold."""
        out = np.zeros(len(keys), np.int8)
        alive, level = np.arange(len(keys)), self.least
        while len(alive) and level < LEVELS:
            alive = alive[self.contains(keys[alive], level)]
            out[alive] = level
            level += 1
        return out


class RangedFilter(FrequencyFilter):
    """Filters made by ``fill``, one for each key range; a key's range is what lies above its low 32 bits.

    ``misread`` has the keys that they read too high, in ascending order, with their right levels.
    """

    def __init__(self, filters: list[bytes], misread: np.ndarray):
        self.misread = misread
        self.bits, self.least = np.frombuffer(b"".join(filters), np.uint8), 1
        self.sizes = np.array([8 * len(x) for x in filters], np.uint64)
        self.starts = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes

    def contains(self, keys: np.ndarray, level: int) -> np.ndarray:
        place = (keys >> np.uint64(32)).astype(np.int64)
        sizes = self.sizes[place]
        return self.probe(keys, level, sizes, self.starts[place], np.flatnonzero(sizes))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        out = super().levels(keys)
        if len(self.misread):
            at = np.minimum(np.searchsorted(self.misread[:, 0], keys), len(self.misread) - 1)
            wrong = self.misread[at, 0] == keys
            out[wrong] = self.misread[at[wrong], 1]
        return out


def fill(keys: np.ndarray, counts: np.ndarray, group: np.ndarray, groups: int) -> tuple[list[bytes], np.ndarray]:
    """One filter for each group of keys, as large as its own keys need, and which keys it reads too high.

    Counts of zero are left out.
    """
    levels = level_of(counts)
    sizes = np.ceil(np.bincount(group, levels, groups) / (8 * MOST_PER_BIT)).astype(np.int64)
    ends = np.cumsum(sizes)
    bits = np.zeros(8 * int(ends[-1]), bool)
    segment_bits, base = 8 * sizes[group].astype(np.uint64), 8 * (ends - sizes)[group].astype(np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = np.flatnonzero(levels >= level)
        for at in FrequencyFilter.positions(keys[own], level, segment_bits[own]):
            bits[at + base[own]] = True
    # Reading stops at the first absent level, so a key is misread if it seems to have the next one.
    misread = sizes[group] > 0
    asked = np.flatnonzero(misread)
    for at in FrequencyFilter.positions(keys[asked], levels[asked] + 1, segment_bits[asked]):
        misread[asked] &= bits[at + base[asked]]
    packed = np.packbits(bits, bitorder="little").tobytes()
    return [packed[end - size: end] for end, size in zip(ends.tolist(), sizes.tolist())], misread


def parts_for(rows: int) -> int:
    """How many key ranges each segment is counted in, for a corpus of so many documents."""
    return 1 << max(0, (rows // (SEGMENTS * 4096)).bit_length())


def build(packed: DataFrame, most_megabytes: int, parts: int, least: int, frequent: int) -> tuple[FrequencyFilter, np.ndarray]:
    """Add up packed counts per key; a filter of the keys from level ``least`` on, and the frequent keys.

    ``packed`` has the columns of ``COUNTS_SCHEMA``, each task's rows made by
    ``pack_counts``.  Frequent are keys with a count of at least ``frequent``, and of at least a
    millionth of all counts, so there are at most a million.  Of each, the bits that ``unpack`` gives.
    Every key range is summed in its own group, so a frequent key costs one entry per task.
    """
    summed = materialize(packed.groupBy("segment", "part").applyInArrow(
        _sum_counts(parts, least), COUNTS_SCHEMA + ", insertions long, total long"))
    insertions, total = summed.agg(F.coalesce(F.sum("insertions"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    megabytes = LEAST_MEGABYTES
    while megabytes < most_megabytes and insertions > MOST_PER_BIT * megabytes * 2**23:
        megabytes *= 2
    segment_bits = megabytes * 2**23 // SEGMENTS
    rows = (summed.select("segment", "part", "keys", "counts").repartition("segment").sortWithinPartitions("segment")
            .mapInArrow(_segment_writer(segment_bits, parts, least), "segment int, bits binary").toLocalIterator())
    bits = np.zeros(megabytes << 20, np.uint8)
    width = segment_bits // 8
    for row in rows:
        bits[row["segment"] * width: (row["segment"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    often = summed.select("segment", "part", "keys", "counts").mapInArrow(
        _frequent_keys(max(frequent, total // 1_000_000), parts), "key long").toArrow()["key"].to_numpy()
    return FrequencyFilter(bits, least, parts), np.sort(often.view(np.uint64))


def _frequent_keys(frequent: int, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for segment, part, low, counts in zip(*(batch.column(k).to_pylist() for k in range(4))):
                often = np.frombuffer(counts, np.uint32) >= frequent
                if often.any():
                    found.append(unpack(segment * parts + part, parts, low)[often])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["key"])
    return run


def _sum_counts(parts: int, least: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        rows = [(np.frombuffer(k, np.uint32), np.frombuffer(c, np.uint32))
                for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist())]
        keys = np.concatenate([k for k, _ in rows])
        counts = np.concatenate([x for k, c in rows for x in (c, np.ones(len(k) - len(c), np.uint32))])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.minimum(np.add.reduceat(counts, first), 2**32 - 1)
        levels = level_of(counts)
        kept = levels >= least
        return pa.table([
            table["segment"].slice(0, 1), table["part"].slice(0, 1), pa.array([keys[kept].tobytes()], pa.binary()),
            pa.array([counts[kept].astype(np.uint32).tobytes()], pa.binary()),
            # A key is inserted once for each level from the least to its own.
            pa.array([int((levels[kept] - least + 1).sum())]), pa.array([int(counts.sum())]),
        ], ["segment", "part", "keys", "counts", "insertions", "total"])
    return run


def _segment_writer(segment_bits: int, parts: int, least: int) -> Callable:
    def emit(segment: int, bits: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
            ["segment", "bits"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = None, None
        for batch in batches:
            for segment, part, low, counts in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if segment != current:
                    if current is not None:
                        yield emit(current, bits)
                    current, bits = segment, np.zeros(segment_bits, bool)
                keys, levels = unpack(segment * parts + part, parts, low), level_of(np.frombuffer(counts, np.uint32))
                for level in range(least, int(levels.max(initial=0)) + 1):
                    for at in FrequencyFilter.positions(keys[levels >= level], level, segment_bits):
                        bits[at] = True
        if current is not None:
            yield emit(current, bits)

    return write
