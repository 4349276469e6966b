"""Graph search against exact cosines of all pairs."""

import numpy as np

from marketlake.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<double>, score string"


def exact(rows, query, k):
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    found = sorted((-float(unit[i] @ unit[query]), i) for i in unit if i != query)
    return [(i, -s) for s, i in found[:k]]


def test_recall_scores_and_order(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + pick.normal(size=16) * 0.6).tolist()) for i in range(1500)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [float("inf")] * 16)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    hits = 0
    for query, found in got.items():
        best = exact(rows, query, 5)
        hits += len({i for i, _ in found} & {i for i, _ in best})
        every = dict(exact(rows, query, len(rows)))
        assert len(found) == 5 and all(abs(every[i] - s) < 1e-12 for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 5 * len(got)


def test_equal_vectors_and_few_candidates(spark):
    same = [(i, [1.0, 2.0], "x") for i in range(9)]
    vectors = spark.createDataFrame([*same, (20, [1.0, 2.0, 3.0], "x"), (21, [3.0, 2.0, 1.0], "x")], SCHEMA)
    got = nearest(vectors, vectors.where("vec_id in (2, 20)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(2, 1, 0), (2, 2, 1), (2, 3, 3), (2, 4, 4), (2, 5, 5), (20, 1, 21)]
    none = vectors.limit(0)
    assert nearest(none, none).count() == 0


def test_many_results(spark):
    pick = np.random.default_rng(8)
    rows = [(i, pick.normal(size=8).tolist(), "x") for i in range(600)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 100 = 0"), k=100).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {query: {i for i, _ in exact([r[:2] for r in rows], query, 100)} for query in found}
    assert len(found) == 6 and all(len(some) == 100 for some in found.values())
    assert sum(len(found[q] & best[q]) for q in found) >= 0.9 * 600
