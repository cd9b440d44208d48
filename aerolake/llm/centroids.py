"""Clustering around centroids, with Ptolemaic lower bounds in place of most distances.

In Euclidean space any four points x, c, p, s satisfy Ptolemy's inequality, so the distance from a vector x
to a centroid c is at least ``|d(x,p) d(c,s) - d(x,s) d(c,p)| / d(p,s)``.  A few pivot pairs p, s stay fixed over
all rounds.  The distances of every vector to the pivots are worked out once and stored beside it; a
round then needs those of the few centroids only.  A centroid whose bound, less any rounding error, is above a
distance already found cannot be the nearest.  All others are compared exactly.

Vectors are integers, so distances, sums and ties are exact, and do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import finite_vector, stored, vector_matrix

PIVOT_PAIRS = 4
LARGEST = 1 << 27  # components below this keep squared distances of 64 dimensions within 64 bits
_ROUNDING = 2.0 ** -48  # far above the relative error of a product of two square roots


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def pivot_pairs(points: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Pairs of far-apart points, ``2 * pairs`` rows at most; none where all points are equal."""
    chosen, left = [], list(range(len(points)))
    while len(left) > 1 and len(chosen) < 2 * pairs:
        first = left[0]
        distance = squared_distances(points[left], points[first])
        if distance.max() == 0:
            left.remove(first)
            continue
        second = left[int(distance.argmax())]
        chosen += [first, second]
        left = [i for i in left if i not in (first, second)]
    return points[chosen]


def lower_bounds(near: np.ndarray, centre_near: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For every vector and centroid a distance that the true one is not below.

    ``near`` and ``centre_near`` hold their distances to the pivots; ``between`` that of each pair.
    """
    out = np.zeros((len(near), len(centre_near)))
    for k, width in enumerate(between):
        one = near[:, 2 * k, None] * centre_near[:, 2 * k + 1]
        other = near[:, 2 * k + 1, None] * centre_near[:, 2 * k]
        np.maximum(out, (np.abs(one - other) - _ROUNDING * (one + other)) / width, out=out)
    return out * (1 - _ROUNDING)


def nearest_centroids(points: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray):
    """``cluster, squared distance, compared``: the nearest centroid of each point, ties to the smaller number.

    ``compared`` is how many distances to centroids were worked out.
    """
    distances_to = lambda x: np.sqrt(np.stack([squared_distances(x, p) for p in pivots], 1, dtype=np.float64))
    bounds = np.zeros((len(points), len(centroids)))
    if len(pivots):
        between = np.sqrt(np.einsum("ij,ij->i", *[(pivots[0::2] - pivots[1::2])] * 2).astype(np.float64))
        bounds = lower_bounds(near, distances_to(centroids), between)
    cluster = bounds.argmin(axis=1)
    gap = points - centroids[cluster]
    best = np.einsum("ij,ij->i", gap, gap)
    compared = len(points)
    guessed = cluster.copy()
    for c, centre in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, c] <= np.sqrt(best.astype(np.float64))) & (guessed != c))
        distance = squared_distances(points[open_], centre)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (c < cluster[open_]))
        cluster[open_[closer]], best[open_[closer]] = c, distance[closer]
        compared += len(open_)
    return cluster, best, compared


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector of ``dims`` components.

    Components are first multiplied by ``scale`` and rounded down.  The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256, in that order.  Each round assigns every vector to the nearest
    centroid and moves each centroid to the mean of its vectors, rounded down; one without vectors stays.
    ``distance`` is squared; the inertias are its sums over the cluster and over all rows.

    Vectors that are null, of another length, or hold a null, non-finite or huge component (``scale``
    times it is 2**27 or more) take no part.  Rows that repeat an id are vectors of their own, and those without an
    id become centroids last.  With fewer vectors than clusters each starts one; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    points = (vectors.where((F.size("embedding") == dims) & finite_vector(values, LARGEST / scale))
              .select("vec_id", F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("point")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()  # `clusters` rows
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not starts:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.point for r in starts], dtype=np.int64)
    pivots = pivot_pairs(centroids)

    def with_pivot_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vector_matrix(batch.column(1), np.int64)
            near = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], 1).astype(np.float64)) if len(pivots) else np.zeros((len(x), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float64()))], ["vec_id", "point", "near"])

    cached = stored(points.mapInArrow(with_pivot_distances, "vec_id long, point array<int>, near array<double>"), "pivots")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        for batch in batches:
            if len(batch):
                x = vector_matrix(batch.column(1), np.int64)
                near = vector_matrix(batch.column(2), np.float64)
                yield batch, x, *nearest_centroids(x, near, centroids, pivots)[:2]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            for _, x, cluster, _ in assigned(batches, centroids):
                found = np.unique(cluster)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array([int((cluster == c).sum()) for c in found], pa.int64()),
                     pa.array([x[cluster == c].sum(axis=0) for c in found], pa.list_(pa.int64()))], ["cluster", "n", "total"])

        totals = cached.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dims)]).alias("total"))
        centroids = centroids.copy()
        for r in totals.collect():  # one row per cluster
            centroids[r.cluster] = np.array(r.total, dtype=np.int64) // r.n

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    done = stored(cached.mapInArrow(nearest, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in done.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return done.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
