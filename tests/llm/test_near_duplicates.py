"""Near-duplicate classes against exact similarities of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlake.llm.near_duplicates import SLOTS, components, near_duplicate_classes, shingles, sketch


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """Smallest id of each row's class, by comparing all pairs."""
    sets, root = [grams(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                root[find(i)] = find(j)
    return [min(rows[j][0] for j in range(len(rows)) if find(j) == find(i)) for i in range(len(rows))]


def test_classes_match_brute_force(spark):
    pick = random.Random(5)
    rows = []
    for group in range(25):
        base = [f"w{pick.randint(0, 4000)}" for _ in range(pick.choice([3, 6, 80, 300]))]
        for _ in range(pick.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(pick.randint(0, len(words) // 40)):
                words[pick.randrange(len(words))] = f"n{pick.random()}"
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " "), rows[4], (903, rows[4][1] + "\n")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = sorted((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect())
    assert got == sorted((r[0], c) for r, c in zip(rows, brute_force(rows), strict=True))


def test_copies_that_repeat_a_line_differently(spark):
    rows = []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(204)]
        line = " ".join(f"g{group}line{i}" for i in range(10))
        rows += [(2 * group, " ".join(words)), (2 * group + 1, " ".join(words) + f" {line}" * 40)]
        assert len(grams(rows[-2][1]) & grams(rows[-1][1])) > 0.9 * len(grams(rows[-1][1]))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_sketch_estimates_probability_jaccard():
    left = " ".join(f"a{i}" for i in range(300))
    right = " ".join(f"a{i}" for i in range(40, 300)) + " a40 a41 a42 a43 a44" * 9
    text, hashes, counts = shingles(pa.array([left, None, right]))
    slots = sketch(text, hashes, counts.astype(float), 3)
    weights = [dict(zip(hashes[text == t].tolist(), counts[text == t].tolist(), strict=True)) for t in (0, 2)]
    x, y = weights
    exact = sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys()
    )
    assert abs((slots[0] == slots[2]).mean() - exact) < 4 * np.sqrt(0.25 / SLOTS)
    assert not slots[1].any() and slots[0].all()


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_size_estimates_of_long_chains_stay_small(spark):
    links = spark.range(500).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    roots = components(links)
    assert len({r.root for r in roots.collect()}) == 1 and roots.count() == 501
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40
