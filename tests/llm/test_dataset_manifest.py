"""Manifests against a tree that is hashed level by level in one place."""

import hashlib

import pytest

from marketlake.llm.dataset_manifest import manifest, settle

SCHEMA = "doc_id long, source string, text string, received string, tree string, place int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """Root, and for each leaf the digests beside its way to the root."""
    ways, level = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 3):
            run = level[start : start + 3]
            for place, (_, leaves) in enumerate(run):
                for i in leaves:
                    ways[i].append(([d for d, _ in run[:place]], [d for d, _ in run[place + 1 :]]))
            above.append((h("".join(d for d, _ in run)), [i for _, leaves in run for i in leaves]))
        level = above
    return level[0][0], ways


def plain_manifest(rows):
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[group] = members, *plain_tree([leaf(*r[:3]) for r in members])
    root, upper = plain_tree([trees[g][1] for g in groups])
    out = []
    for group, way in zip(groups, upper, strict=True):
        members, subroot, ways = trees[group]
        for row, own in zip(members, ways, strict=True):
            folded = leaf(*row[:2], row[3])
            for left, right in own + way:
                folded = h("".join([*left, folded, *right]))
            siblings = h("".join(d for left, right in own + way for d in left + right))
            out.append((row[0], leaf(*row[:3]), subroot, root, siblings, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_same_digests_as_a_plain_tree(spark, levels):
    rows = [(i * 7 % 101, "b" if i % 3 else "é", f"text\n{i}", f"text\n{i}" if i % 2 else f"text{i}") for i in range(101)]
    rows += [(200, None, None, None), (201, "", "", "x"), (None, "z", "a", "a"), (5, "Z", "a\n", "a")]
    rows += [(300 + i, f"s{i}", "x", "x") for i in range(5)]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA)
    got = manifest(docs, ["doc_id", "source", "text"], received={"text": "received"}, block_levels=levels)
    assert sorted(map(tuple, got.collect()), key=str) == plain_manifest(rows)


def test_repeated_single_and_no_rows(spark):
    same = spark.createDataFrame([(1, "s", "x", "x", "", 0)] * 5, SCHEMA)
    got = manifest(same, ["doc_id", "text"]).collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    (only,) = manifest(same.limit(1), ["doc_id", "text"]).collect()
    assert only.root == only.subroot == only.leaf == leaf(1, "x") and only.proof_sha256 == h("")
    assert manifest(same.limit(0), ["doc_id"]).count() == 0


def test_single_last_nodes_are_hashed_again():
    assert settle(["a"], 2)[0] == h(h("a"))
