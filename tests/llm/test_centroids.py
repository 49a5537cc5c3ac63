"""Centroid clusters against a comparison of each vector with all centroids."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from peakline.llm import centroids


def test_nearest_centroid_equals_a_full_comparison():
    rng = np.random.default_rng(4)
    for dims, count, high in ((1, 9, 30), (3, 40, 6), (5, 1, 9), (8, 25, 1000), (2, 6, 2)):
        vectors, middle = rng.integers(-high, high, (700, dims)), rng.integers(-high, high, (count, dims))
        distances = ((vectors[:, None] - middle) ** 2).sum(2)
        which, best = centroids.nearest_centroids(vectors, middle)
        assert (which == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_clusters(rows: list[tuple[int, list[float]]], count: int, rounds: int):
    x = np.array([np.floor(np.array(v, np.float64) * 256) for _, v in rows]).astype(int)
    first = sorted(range(len(rows)), key=lambda i: (sha256(f"2:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    middle = x[first[:count]].tolist()
    for last in range(rounds + 1):
        distances = np.array([[int(((v - np.array(c)) ** 2).sum()) for c in middle] for v in x])
        cluster = distances.argmin(1)
        if last < rounds:
            for k in set(cluster.tolist()):
                own = x[cluster == k]
                middle[k] = [int(s) // len(own) for s in own.sum(0)]
    return sorted((rows[i][0], int(c), int(distances[i, c])) for i, c in enumerate(cluster)), middle


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(300)] + [(300 + i, [0.5] * 4) for i in range(150)]
    rows += rows[:5]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("-inf")] * 4)]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found, middle = centroids.cluster_vectors(table, clusters=12, rounds=3, dims=4)
    expected, plain = plain_clusters(rows, 12, 3)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert middle.tolist() == plain


def test_totals_and_hashes(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(60)] + [(60, [1e300] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = centroids.centroid_clusters(table).collect()
    assert len(found) == 61 and len({r.centroid_sha256 for r in found}) == len({r.cluster for r in found})
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(s.distance for s in found if s.cluster == r.cluster)


def test_empty_and_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.centroid_clusters(spark.createDataFrame([], schema)).count() == 0
    one = centroids.centroid_clusters(spark.createDataFrame([(None, [0.25] * 64)], schema)).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in one] == [(None, 0, 0)]
