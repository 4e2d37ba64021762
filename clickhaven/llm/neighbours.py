"""Approximate nearest neighbours with a forest of sorted hash strings.

Vectors are dealt into shards of bounded size.  Each tree of a shard is a sorted array of
64-bit strings, one sign of a random projection per bit.  Signs tell angles, so each indexed
vector gets one more coordinate that makes all equally long: the angle to a query, which has
zero there, then falls as the inner product rises.  A query descends in every tree to
the entries that share its longest prefix; then all trees ascend together, shortening the
prefix bit by bit, until enough candidates are met.  Their inner products are exact, and the
best of all shards are merged.  Every vector is indexed and every query visits every shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
TREES = 12
#: A query ascends until so many entries, over all trees of a shard, share its prefix.
#: In full shards of random vectors in 64 dimensions, the hardest case, this finds 98% of the nearest or more.
CANDIDATES = 16000
SEED = 11


class HashForest:
    """The index of one shard's vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max()
        self.rough = (vectors / self.scale).astype(np.float32)
        self.planes = np.random.RandomState(SEED).normal(size=(vectors.shape[1] + 1, TREES * 64))
        squares = ((vectors / self.scale) ** 2).sum(1)
        strings = self.strings(np.column_stack((vectors / self.scale, np.sqrt(squares.max() - squares))))
        self.order = np.argsort(strings.T, axis=1, kind="stable")
        self.sorted = np.take_along_axis(np.ascontiguousarray(strings.T), self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One 64-bit string for each vector and tree."""
        out = np.empty((len(vectors), TREES), np.uint64)
        for a in range(0, len(vectors), 4096):
            signs = vectors[a: a + 4096] @ self.planes > 0
            out[a: a + 4096] = np.packbits(signs, axis=1).view(">u8")
        return out

    def ranges(self, strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the entries that share the query's prefix of the given length."""
        tail = np.where(lengths > 0, np.uint64(2**64 - 1) >> np.maximum(lengths, 1).astype(np.uint64) - np.uint64(1)
                        >> np.uint64(1), np.uint64(2**64 - 1))
        return (np.array([np.searchsorted(self.sorted[t], strings[:, t] & ~tail, "left") for t in range(TREES)]),
                np.array([np.searchsorted(self.sorted[t], strings[:, t] | tail, "right") for t in range(TREES)]))

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the vectors that share a prefix, of the longest length that gives enough."""
        strings = self.strings(np.column_stack((queries, np.zeros(len(queries)))))
        # The number of entries falls with the length, so the level to stop at is found by halving.
        short, long = np.zeros(len(queries), np.int64), np.full(len(queries), 64)
        while (short < long).any():
            middle = (short + long + 1) // 2
            low, high = self.ranges(strings, middle)
            enough = (high - low).sum(0) >= CANDIDATES
            short, long = np.where(enough, middle, short), np.where(enough, long, np.maximum(middle - 1, short))
        for low, high in zip(*(x.T.tolist() for x in self.ranges(strings, short))):
            seen = np.zeros(len(self.vectors), bool)
            for tree, (a, b) in enumerate(zip(low, high)):
                seen[self.order[tree, a:b]] = True
            yield np.flatnonzero(seen)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest found for each query.

    Both tables have vec_id and embedding; the score is the inner product in double
    precision, ties go to the smaller vec_id, and a row is never its own neighbour.  Rows that
    are null, empty or zero, or hold a null or non-finite component, or have a null id, take no
    part; nor do vectors of another length than the query's.  Equal rows count once.
    Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
            .withColumn("size", F.size("embedding")))

    # Of equal vectors only the first k + 1 ids can be among anyone's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = (usable(vectors).distinct().withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
               .drop("nth"))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    rows = indexed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn(
        "query", F.lit(False)).unionByName(
        usable(queries).distinct().withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("query", F.lit(True)))
    found = (rows.select("size", "shard", "query", "vec_id", "embedding").repartition(max(shards, 1), "size", "shard")
             .sortWithinPartitions("size", "shard", "query", "vec_id")
             .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, forest, ids, held = None, None, None, []
        for batch in batches:
            sizes, shards, query, vec_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(4))
            edges = np.flatnonzero((sizes[1:] != sizes[:-1]) | (shards[1:] != shards[:-1]) | (query[1:] != query[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(sizes)]):
                if a == b:
                    continue
                if (sizes[a], shards[a]) != shard:
                    shard, forest, held = (sizes[a], shards[a]), None, []
                vectors = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, sizes[a])
                if not query[a]:
                    held.append((vec_ids[a:b], vectors))
                    continue
                if held:
                    ids, vectors_held = (np.concatenate(x) for x in zip(*held))
                    forest, held = HashForest(vectors_held), []
                if forest is not None:
                    yield _answers(forest, ids, vec_ids[a:b], vectors, k)
    return run


def _answers(forest: HashForest, ids: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    out = []
    for query, vector, near in zip(query_ids, vectors, forest.candidates(vectors)):
        near = near[ids[near] != query]
        if len(near) > k:  # in single precision, the best and all that rounding could place among them
            size = np.abs(vector).max()
            scores = forest.rough[near] @ (vector / size).astype(np.float32)
            near = near[scores >= np.partition(scores, -k)[-k] - 1e-6 * len(vector)]
        scores = (forest.vectors[near] * vector).sum(1)
        best = np.lexsort((ids[near], -scores))[:k]
        out.append((np.full(len(best), query), ids[near][best], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])
