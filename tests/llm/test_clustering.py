"""Clusters of vectors against plain k-means in Python's integers."""

import hashlib
import math

import numpy as np
import pytest

from lakestrata.llm import clustering


def plain_nearest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))


def plain_clusters(rows, k, rounds):
    starts = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    centroids = [v for _, v in starts[:k]]
    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, v in rows:
            held[plain_nearest(v, centroids)[1]].append(v)
        centroids = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, centroids)]
    longest = 2**63 - 1
    found = [(i, c, min(d, longest)) for i, v in rows for d, c in [plain_nearest(v, centroids)]]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = min(sum(d for _, _, d in found), longest)
    return sorted(((i, c, d, min(sum(x[2] for x in found if x[1] == c), longest), total, digests[c]) for i, c, d in found), key=str)


@pytest.mark.parametrize("size", [1.0, 1e5, 1e7])
def test_clusters_of_odd_vectors(spark, size):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(200, 6)) + rng.integers(0, 3, size=(200, 1)) * 2) * size
    values[10], values[11:15] = 0, values[20]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [rows[3], rows[3], (None, rows[4][1])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [-math.inf] * 6), (904, [1.0] * 5), (905, [])]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    for k in (4, 300):
        got = clustering.cluster_vectors(df, clusters=k, rounds=3, width=6).collect()
        assert sorted(map(tuple, got), key=str) == plain_clusters(whole, k, 3)


def test_pruned_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(4)
    vectors, centroids = rng.integers(-9, 9, (3000, 4)), rng.integers(-9, 9, (60, 4))
    number, distance = clustering.nearest_centroids(vectors, centroids)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clustering.cluster_vectors(none).count() == 0
    nameless = spark.createDataFrame([(None, [1.0] * 64)], "vec_id long, embedding array<double>")
    assert clustering.cluster_vectors(nameless).count() == 0
