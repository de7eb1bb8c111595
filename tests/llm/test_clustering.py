"""Clusters of vectors against a plain search through all centroids."""

import hashlib
import random

import numpy as np
import pytest

from ridelake.llm import clustering


@pytest.mark.parametrize("size", [3, 1 << 10, 1 << 20])
def test_nearest_equals_full_search(size):
    r = np.random.default_rng(size)
    points, centroids = r.integers(-size, size, (300, 64)), r.integers(-size, size, (9, 64))
    centroids[7] = centroids[2]
    points[:9] = centroids
    squares = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    cluster, distance = clustering.nearest(points, centroids)
    assert cluster.tolist() == squares.argmin(axis=1).tolist()
    assert distance.tolist() == squares.min(axis=1).tolist()


def by_hand(rows, clusters, rounds):
    """Lloyd's rounds in Python integers."""
    kept = [(k, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for k, v in rows
            if v and len(v) == 64 and all(x is not None and abs(x) < float("inf") for x in v)]
    order = sorted(kept, key=lambda p: (hashlib.sha256(f"2:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((far(v, c), i) for i, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            mine = [v for (_, v), (_, j) in zip(kept, found) if j == i]
            if mine:
                centroids[i] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((k is not None, k or 0, i, d) for (k, _), (d, i) in zip(kept, assign())), centroids


def test_clusters_equal_plain_rounds(spark):
    r = random.Random(4)
    rows = [(i, [r.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(150)]
    odd = [(150, None), (151, []), (152, [0.5] * 63), (153, [0.5] * 63 + [None]), (154, [0.5] * 63 + [float("nan")]),
           (155, [0.5] * 63 + [float("inf")]), (None, [0.25] * 64), (3, rows[3][1]), (3, rows[3][1])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id bigint, embedding array<float>, cluster string")
    members, centroids = clustering.cluster_vectors(table, 7, 3, "2")
    expected, points = by_hand(rows + odd, 7, 3)
    assert sorted((m.vec_id is not None, m.vec_id or 0, m.cluster, m.distance) for m in members.collect()) == expected
    assert [c.point for c in centroids.orderBy("cluster").collect()] == points


def test_no_vectors_and_few(spark):
    table = spark.createDataFrame([(1, [0.5] * 64)], "vec_id bigint, embedding array<float>")
    assert clustering.cluster_vectors(table.limit(0), 7, 3, "2")[0].count() == 0
    assert [tuple(m) for m in clustering.cluster_vectors(table, 7, 3, "2")[0].collect()] == [(1, 0, 0)]
