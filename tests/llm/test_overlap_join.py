"""Linked documents against exact similarities of all pairs."""

import random

import numpy as np

from marketlake.llm import overlap_join
from marketlake.llm.overlap_join import Sets, linked_documents, search_tree

SCHEMA = "doc_id long, text string, node string, id int"


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_links(rows):
    sets, root = [grams(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    return [(rows[i][0], len(a), min(rows[j][0] for j in range(len(rows)) if find(j) == find(i))) for i, a in enumerate(sets)]


def made_up(seed):
    """Groups of copies with changed words, around and beyond the limit, and one passage in many texts."""
    pick = random.Random(seed)
    common = [f"c{i}" for i in range(40)]
    rows = []
    for group in range(30):
        base = [f"w{pick.randint(0, 5000)}" for _ in range(pick.choice([3, 6, 30, 90, 600]))]
        if group % 3 == 0:
            base += common
        for _ in range(pick.choice([1, 2, 3, 14])):
            words = list(base)
            for _ in range(pick.randint(0, max(1, len(words) // 25))):
                words[pick.randrange(len(words))] = f"N{pick.random()}"
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " "), rows[4], (903, rows[4][1].upper() + "\n"), (904, "one"), (905, "One")]


def test_same_links_as_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
        assert sorted(map(tuple, linked_documents(docs).collect())) == sorted(plain_links(rows))


def test_large_buckets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "CELL_SETS", 4)
    rows = made_up(3)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, linked_documents(docs).collect())) == sorted(plain_links(rows))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "CROWD", 2)
    rows = made_up(4)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, linked_documents(docs).collect())) == sorted(plain_links(rows))


def test_candidates_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    """Copies of one text with changed words, made up so that many pairs are just below the limit."""
    pick = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(600):
        words = list(base)
        for _ in range(pick.choice([1, 2, 3, 4])):
            words[pick.randrange(len(words))] = f"N{pick.random()}"
        rows.append((i, " ".join(words)))
    compared, similar = [], overlap_join.similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(overlap_join, "similar", counted)
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert sorted(map(tuple, linked_documents(docs).collect())) == sorted(plain_links(rows))
    assert sum(compared) < 20 * len(rows), compared


def test_tree_finds_all_pairs_within_the_bound():
    pick = np.random.default_rng(1)
    n = 700
    points = pick.poisson(3, (n, 16)).astype(np.uint16)
    points[n // 2 :] = np.maximum(points[: n - n // 2].astype(int) - (pick.random((n - n // 2, 16)) < 0.3), 0)
    cells, sizes = np.tile(pick.integers(0, 5, n // 2), 2), points.sum(axis=1).astype(np.int64)
    order = np.lexsort((sizes, cells))
    sets = Sets(points[order], cells[order], sizes[order], pick.integers(0, 300, n), np.arange(n))
    found = {tuple(p) for part in search_tree(sets, sets, 80) for p in part.T.tolist()}
    shared = np.minimum(sets.points[:, None], sets.points[None]).sum(axis=2)
    near = shared * 180 >= (sets.sizes[:, None] + sets.sizes) * 80
    near &= (sets.cells[:, None] == sets.cells) & (sets.roots[:, None] != sets.roots)
    assert found == {tuple(p) for p in np.argwhere(near).tolist()} and len(found) > 100


def test_odd_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text, "", 0), (None, text + " x", "", 0), (7, text + " y", "", 0), (None, None, "", 0)], SCHEMA)
    got = sorted(((r.n_shingles, r.component_id) for r in linked_documents(docs).collect()), key=str)
    assert got == [(0, None), (46, 7), (47, 7), (47, 7)]
    assert linked_documents(docs.limit(0)).count() == 0
