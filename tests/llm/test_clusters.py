"""Integer clustering against a plain loop over all distances."""

import hashlib

import numpy as np
import pytest

from tickforge.llm.clusters import cluster_vectors

EMBEDDINGS = "vec_id long, embedding array<float>"


def _slow_clusters(rows, clusters, rounds):
    whole = [(i, np.floor(1024 * np.array(v, np.float32).astype(np.float64)).astype(np.int64)) for i, v in rows]
    whole.sort(key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    data = np.array([v for _, v in whole])
    centroids = data[:clusters].copy()
    nearest = lambda: ((data[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        for k in range(len(centroids)):
            if (own == k).any():
                centroids[k] = data[own == k].sum(axis=0) // (own == k).sum()
    gaps = nearest()
    own, gap = gaps.argmin(axis=1), gaps.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(k), int(d), int(gap[own == k].sum()), int(gap.sum()), digest[k]) for (i, _), k, d in zip(whole, own, gap))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 6))
    rows = [(k, (centres[k % 5] + rng.normal(size=6) / 3).tolist()) for k in range(400)]
    rows += [(1000 + k, rows[0][1]) for k in range(50)]
    found = cluster_vectors(spark.createDataFrame(rows, EMBEDDINGS), clusters=4, rounds=5, width=6)
    assert sorted(map(tuple, found.collect())) == _slow_clusters(rows, 4, 5)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [-0.0001, 0.0]), (2, [-0.0001, 0.0]), (3, [1.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0, float("inf")]), (8, [])]
    vectors = spark.createDataFrame(rows, EMBEDDINGS).selectExpr("*", "'x' AS cluster", "1 AS vector", "2 AS near")
    found = sorted(map(tuple, cluster_vectors(vectors, clusters=8, rounds=3, width=2).collect()))
    assert found == _slow_clusters(rows[:3], 8, 3) and [row[0] for row in found] == [1, 2, 2]
    assert cluster_vectors(vectors.limit(0), width=2).count() == 0
    without_id = cluster_vectors(spark.createDataFrame([(None, [1.0, 1.0]), (9, [5.0, 5.0])], EMBEDDINGS), clusters=1, rounds=0, width=2)
    assert {row.vec_id: row.distance for row in without_id.collect()} == {9: 0, None: 2 * 4096 ** 2}


def test_vectors_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="would not fit a long"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], EMBEDDINGS), width=2).count()
