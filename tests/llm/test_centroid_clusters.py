"""Clusters against plain rounds that compare every vector with every centroid."""

import hashlib
import math

import numpy as np

from marketlake.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_rounds(rows, centroids, rounds, scale=64, seed=1):
    points = {i: [math.floor(scale * x) for x in np.float32(v).astype(float)] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:centroids]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for point in points.values():
            groups.setdefault(nearest(point)[1], []).append(point)
        for n, group in groups.items():
            centres[n] = [sum(xs) // len(group) for xs in zip(*group, strict=True)]
    return {i: (*nearest(p)[::-1], centres[nearest(p)[1]]) for i, p in points.items()}


def clusters(spark, rows, **options):
    return cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), **options).collect()


def test_same_clusters_as_plain_rounds(spark):
    pick = np.random.default_rng(3)
    middles = pick.normal(size=(9, 8))
    rows = [(i, (middles[i % 9] + pick.normal(size=8) * 0.4).tolist()) for i in range(500)]
    rows += [(i, [0.25] * 8) for i in range(500, 540)]  # equal vectors, so equal first centroids can occur
    for rounds, count in ((0, 5), (1, 12), (6, 30)):
        got = clusters(spark, rows, components=8, centroids=count, rounds=rounds)
        want = plain_rounds(rows, count, rounds)
        assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want and len(got) == len(rows)
        assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
        for r in got:
            assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_ties_and_few_vectors(spark):
    got = clusters(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], components=2)
    assert len(got) == 4 and all(r.distance == 0 for r in got)
    assert len({r.cluster for r in got if r.vec_id < 3}) == 1
    assert [r.cluster for r in clusters(spark, [(7, [0.1, 0.2])], components=2)] == [0]


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0, 3e38]]
    assert clusters(spark, list(enumerate(odd)), components=2) == []
    got = clusters(spark, [*enumerate(odd), (20, [1.0, 1.0]), (None, [1.0, 2.0])], components=2)
    assert sorted((r.vec_id or 0, r.cluster) for r in got) == [(0, 0), (20, 0)]
