"""Cluster vectors around centroids in exact integer arithmetic, over dictionaries of subvectors.

Dimensions are cut into blocks.  Many vectors are stored together as the distinct subvectors of
each block and, for every vector, their numbers, which loses nothing.  A round computes each
centroid's distance to every distinct subvector once; the distance to a vector is the sum of
those that its numbers stand for.  Only sums for each cluster leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.session import materialize

#: Dimensions in a block, and vectors that share a dictionary.
BLOCK, SHARED = 2, 1 << 15
#: Components at or beyond this have squared distances that no long holds.
TOO_LARGE = 1 << 27


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid of every usable vector.

    Usable are vectors in ``embedding`` of exactly ``dimensions`` components, none null or not
    finite; a component x stands for floor(scale * x), which must be less than 2**27.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; repeated rows count
    as vectors of their own, and with fewer vectors than clusters there are fewer clusters.  Each
    round assigns all vectors to the nearest centroid (ties: the smaller number) and moves each
    centroid to the floor of their mean; one without vectors stays.  ``distance`` is squared.
    No usable vector gives no row; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.size("embedding") == dimensions).where(F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < TOO_LARGE), F.lit(False)))).select(
        F.col("vec_id").cast("long"), whole.alias("components"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(rank.asc_nulls_last(), "components").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid array<long>")
    centroids = np.array([row.components for row in first], np.int64)
    encoded = materialize(usable.mapInArrow(
        _encode, "ids array<long>, sizes array<int>, subvectors array<int>, codes array<int>"))
    for _ in range(rounds):
        sums = encoded.mapInArrow(_sums(centroids), "cluster int, place int, total long")
        centroids = centroids.copy()
        found = {(r.cluster, r.place): r.total for r in
                 sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
        for k in {cluster for cluster, _ in found}:  # the count of vectors comes after their components
            centroids[k] = [found[k, place] // found[k, dimensions] for place in range(dimensions)]
    assigned = materialize(encoded.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), centroids[k].tolist()) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many vectors as one row: their ids, and for each block its distinct subvectors and every vector's number."""
    def row(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        components = table["components"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        sizes, subvectors, codes = [], [], []
        for a in range(0, components.shape[1], BLOCK):
            block = components[:, a: a + BLOCK]
            # Components are below 2**27, so that two of them fit one integer.
            packed = block[:, 0] * (1 << 28) + (block[:, 1] if block.shape[1] > 1 else 0)
            _, example, code = np.unique(packed, return_index=True, return_inverse=True)
            sizes.append(len(example))
            subvectors.append(block[example].ravel())
            codes.append(code)
        lists = [table["vec_id"].combine_chunks(), pa.array(sizes, pa.int32()),
                 pa.array(np.concatenate(subvectors), pa.int32()), pa.array(np.concatenate(codes), pa.int32())]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in lists],
                                          ["ids", "sizes", "subvectors", "codes"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= SHARED:
            yield row(held)
            held, n = [], 0
    if n:
        yield row(held)


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """For each stored row: ids, its blocks as (first dimension, subvectors, codes), nearest centroids and distances."""
    dimensions = centroids.shape[1]
    for batch in batches:
        for k in range(len(batch)):
            ids, sizes, subvectors, codes = (column[k].values for column in batch.columns)
            codes, flat = codes.to_numpy().reshape(-1, len(ids)), subvectors.to_numpy()
            spread = int(max(flat.max(), centroids.max())) - int(min(flat.min(), centroids.min()))
            kind = np.int32 if dimensions * spread ** 2 < 2**31 else np.int64
            blocks, at = [], 0
            distances = np.zeros((len(ids), len(centroids)), kind)
            for b, size in enumerate(sizes.to_pylist()):
                width = min(BLOCK, dimensions - b * BLOCK)
                distinct = flat[at: at + size * width].reshape(size, width).astype(np.int64)
                at += size * width
                partial = np.zeros((size, len(centroids)), np.int64)
                for d in range(width):
                    partial += (distinct[:, d, None] - centroids[None, :, b * BLOCK + d]) ** 2
                distances += partial.astype(kind)[codes[b]]
                blocks.append((b * BLOCK, distinct, codes[b]))
            nearest = distances.argmin(1)
            yield ids, blocks, nearest, distances[np.arange(len(ids)), nearest].astype(np.int64)


def _sums(centroids: np.ndarray) -> Callable:
    """Sums of the components of each cluster's vectors, and behind them how many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dimensions = centroids.shape
        totals = np.zeros((count, dimensions + 1), np.int64)
        for _, blocks, nearest, _ in _nearest(batches, centroids):
            totals[:, dimensions] += np.bincount(nearest, minlength=count)
            for first, distinct, codes in blocks:
                size, width = distinct.shape
                held = np.bincount(nearest * size + codes, minlength=count * size).reshape(count, size)
                totals[:, first: first + width] += held @ distinct
        used = np.flatnonzero(totals[:, dimensions])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, dimensions + 1), pa.int32()),
            pa.array(np.tile(np.arange(dimensions + 1), len(used)), pa.int32()), pa.array(totals[used].ravel()),
        ], ["cluster", "place", "total"])
    return run


def _assign(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return run
