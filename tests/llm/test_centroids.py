"""Clusters and centroids against a search of all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from roadpulse.llm.centroids import CentroidSearch, centroid_digests, cluster_vectors

COLUMNS = "vec_id long, embedding array<float>, cluster string, distance string, values string"


def brute_force(rows, clusters, rounds, dims, scale, seed):
    kept = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    named = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None]
    centroids = [v for _, v in sorted(named)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((str(i), nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def check(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "c", "d", "v") for i, v in rows], COLUMNS).repartition(3)
    assigned, centroids = cluster_vectors(table, **options)
    want, middle = brute_force(rows, **options)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in assigned.collect()) == want
    assert centroids.tolist() == middle
    return assigned, centroids


def test_clusters_equal_a_search_of_all_centroids(spark):
    draw = random.Random(3)
    vectors = lambda n, at: [[draw.gauss(at, 0.3) for _ in range(8)] for _ in range(n)]
    rows = list(enumerate(vectors(60, 0) + vectors(40, 1) + vectors(30, -2)))
    # Repeated rows, equal vectors, and vectors that take no part.
    rows += [rows[0], (900, rows[0][1]), (901, [0.0] * 8), (902, [0.0] * 8), (None, [0.1] * 8)]
    rows += [(903, None), (904, []), (905, [1.0] * 7), (906, [1.0] * 7 + [None]), (907, [1.0] * 7 + [math.nan]), (908, [math.inf] * 8)]
    check(spark, rows, clusters=6, rounds=3, dims=8, scale=16, seed=1)
    check(spark, rows, clusters=6, rounds=0, dims=8, scale=1, seed=2)


def test_fewer_vectors_than_centroids_and_none(spark):
    check(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.0])], clusters=5, rounds=2, dims=2, scale=4, seed=1)
    assigned, centroids = cluster_vectors(spark.createDataFrame([], COLUMNS), clusters=3)
    assert assigned.collect() == [] and len(centroids) == 0


def test_enormous_components_have_a_result(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 0.0])]
    assigned, _ = cluster_vectors(spark.createDataFrame([(i, v, "", "", "") for i, v in rows], COLUMNS), clusters=3, dims=2)
    assert [r.distance for r in assigned.collect()] == [0, 0, 0]


def test_few_distances_are_computed():
    draw = np.random.default_rng(4)
    centroids = draw.integers(-50, 50, (256, 1)) + draw.integers(-3, 4, (256, 16))
    vectors = draw.integers(-50, 50, (2000, 1)) + draw.integers(-3, 4, (2000, 16))
    cluster, distance, computed = CentroidSearch(centroids).nearest(vectors)
    apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
    assert computed < apart.size / 5


def test_a_centroid_is_digested_in_decimal(spark):
    digests = centroid_digests(np.array([[1, -2], [3, 4]]))
    assert spark.range(1).select(digests).first()[0] == {
        0: hashlib.sha256(b"1,-2").hexdigest(),
        1: hashlib.sha256(b"3,4").hexdigest(),
    }
