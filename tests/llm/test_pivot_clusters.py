"""Clusters by pivot bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shoplens.llm import pivot_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def brute(rows, k, rounds, size):
    rows = [(i, x) for i, x, _ in rows if x is not None and len(x) == size and all(c is not None and np.isfinite(c) for c in x)]
    vectors = np.floor(64 * np.array([x for _, x in rows])).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:k]
    centroids = vectors[first].copy()
    for last in range(rounds + 1):
        squares = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if last < rounds:
            for c in set(nearest.tolist()):
                mine = vectors[nearest == c]
                centroids[c] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    return {i: (int(c), int(s[c])) for (i, _), c, s in zip(rows, nearest, squares)}, centroids


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 8)) * 3
    found = [(i, (centres[i % 5] + rng.normal(size=8) * 0.4).tolist(), "clash") for i in range(300)]
    found += [(300 + i, found[7][1], None) for i in range(40)]  # many copies of one vector
    odd = [None, [], [1.0] * 7, [1.0] * 9, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8, [-0.001] * 8]
    return found + [(400 + i, x, None) for i, x in enumerate(odd)]


def test_clusters_match_brute_force(spark, rows):
    want, centroids = brute(rows, 6, 3, 8)
    found = pivot_clusters.clusters(spark.createDataFrame(rows, SCHEMA), k=6, rounds=3, size=8)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.assigned.collect()} == want
    assert np.array_equal(found.centroids, centroids)


def test_fewer_vectors_than_centroids_and_none(spark, rows):
    few = rows[:3] + rows[-2:-1] * 2
    found = pivot_clusters.clusters(spark.createDataFrame(few, SCHEMA), k=16, rounds=2, size=8)
    assert [r["distance"] for r in found.assigned.collect()] == [0] * 5
    for empty in (rows[340:347], []):
        assert pivot_clusters.clusters(spark.createDataFrame(empty, SCHEMA), k=4, rounds=2, size=8).assigned.count() == 0


def test_bounds_never_exceed_distances_and_rule_out_far_centroids():
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, size=(12, 16))
    vectors = centres[rng.integers(0, 12, 2000)] + rng.integers(-30, 30, size=(2000, 16))
    centroids = centres + rng.integers(-9, 9, size=centres.shape)
    squares = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
    distances = np.sqrt(np.square(vectors[:, None] - centres[None]).sum(axis=2).astype(float))
    bounds = pivot_clusters.Bounds(centres, centroids)
    assert (bounds.squared(distances) <= squares).all()
    cluster, best, computed = pivot_clusters.nearest(vectors, distances, centroids, bounds)
    assert np.array_equal(cluster, squares.argmin(axis=1)) and np.array_equal(best, squares.min(axis=1))
    assert computed < 0.2 * squares.size
