"""Clustering with Ptolemaic bounds against plain integer clustering."""

import hashlib

import numpy as np

from aerolake.llm.centroids import cluster_vectors, lower_bounds, nearest_centroids, pivot_pairs, squared_distances

VECTORS = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(made, clusters, rounds, scale):
    """Every distance worked out in whole numbers: ``{row: (cluster, distance)}`` and the centroids."""
    points = [[int(np.floor(scale * c)) for c in v] for _, v in made]
    order = sorted(range(len(made)), key=lambda i: (hashlib.sha256(f"1:{made[i][0]}".encode()).hexdigest(), points[i]))
    centres = [list(points[i]) for i in order[:clusters]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres)) for p in points]
        if turn < rounds:
            for k in range(len(centres)):
                own = [p for p, (_, j) in zip(points, found) if j == k]
                if own:
                    centres[k] = [sum(x) // len(own) for x in zip(*own)]
    return found, centres


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(2)
    middles = rng.standard_normal((5, 8))
    for made in ([(i, (middles[i % 5] + 0.1 * rng.standard_normal(8)).tolist()) for i in range(400)],
                 [(i, rng.integers(-2, 3, 8).astype(float).tolist()) for i in range(300)],  # many ties
                 [(i, [0.5] * 8) for i in range(30)], [(3, [1.0] * 8), (1, [-1.0] * 8)]):
        odd = [(900, None), (901, [1.0] * 7), (902, [None] * 8), (903, [float("inf")] * 8), (904, [float("nan")] * 8), (905, [1e200] * 8)]
        df = spark.createDataFrame([(*r, "x") for r in made + odd], VECTORS)
        got = {r.vec_id: r for r in cluster_vectors(df, clusters=6, dims=8).collect()}
        found, centres = plain_clusters(made, 6, 3, 64)
        assert {i: (r.distance, r.cluster) for i, r in got.items()} == {i: f for (i, _), f in zip(made, found)}
        for r in got.values():
            assert r.centroid == centres[r.cluster] and r.inertia == sum(d for d, _ in found)
            assert r.cluster_inertia == sum(d for d, k in found if k == r.cluster)


def test_repeated_and_missing_ids_and_no_rows(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0], ""), (1, [0.0, 1.0], ""), (1, [5.0, 1.0], ""), (None, [9.0, 9.0], "")], VECTORS)
    rows = cluster_vectors(df, clusters=2, dims=2).collect()
    assert len(rows) == 4 and sum(r.vec_id is None for r in rows) == 1
    assert cluster_vectors(df.where("vec_id = 7")).count() == 0


def test_bounds_never_exceed_distances_and_spare_most():
    rng = np.random.default_rng(3)
    middles = rng.integers(-200, 200, (16, 64))
    points = middles[rng.integers(0, 16, 5000)] + rng.integers(-9, 10, (5000, 64))
    pivots = pivot_pairs(middles)
    near = np.sqrt(np.stack([squared_distances(points, p) for p in pivots], 1).astype(float))
    centre_near = np.sqrt(np.stack([squared_distances(middles, p) for p in pivots], 1).astype(float))
    between = np.sqrt(((pivots[0::2] - pivots[1::2]) ** 2).sum(axis=1).astype(float))
    true = np.stack([squared_distances(points, c) for c in middles], 1)
    assert (lower_bounds(near, centre_near, between) <= np.sqrt(true.astype(float))).all()
    cluster, distance, compared = nearest_centroids(points, near, middles, pivots)
    assert (cluster == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
    assert compared < 0.25 * true.size
