"""Passage removal against a brute-force version on texts full of repeats."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.repeated_passages import WINDOW, Block, directory, joined_words, remove_repeats


def brute_force(rows):
    """Expected (words, kept text) of each row, window by window."""
    split = [(i if i is not None else float("inf"), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for doc_id, words in split:
        for s in range(len(words) - WINDOW + 1):
            window = tuple(words[s : s + WINDOW])
            first[window] = min(first.get(window, (doc_id, s)), (doc_id, s))
    out = []
    for doc_id, words in split:
        gone = set()
        for s in range(len(words) - WINDOW + 1):
            if first[tuple(words[s : s + WINDOW])] < (doc_id, s):
                gone.update(range(s, s + WINDOW))
        out.append((len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows(seed):
    pick = random.Random(seed)
    vocabulary = ["a", "b", "é", "the", "of"] if seed % 2 else [f"w{i}" for i in range(300)]
    passages = [pick.choices(vocabulary, k=k) for k in (19, 20, 21, 35, 90)] + [["x"] * 50, ["p", "q"] * 30, ["a", "a", "b"] * 20]
    rows = []
    for i in range(120):
        words = []
        for _ in range(pick.randint(0, 4)):
            words += pick.choices(vocabulary, k=pick.randint(0, 30)) + pick.choice(passages)
        rows.append((pick.choice([i, i, i, i // 2]), pick.choice([" ", "\n", "\t ", "  "]).join(words)))
    return [*rows, rows[5], (None, rows[7][1]), (None, None), (500, None), (501, ""), (502, " \n")]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, n, "x") for n, r in enumerate(rows)], "doc_id long, text string, row long, n_words string")
    got = remove_repeats(docs, block_bytes=4000).orderBy("row").collect()
    want = brute_force(rows)
    assert [(r.n_words, r.kept_text) for r in got] == want
    assert all(r.n_removed == n - len(kept.split()) for r, (n, kept) in zip(got, want, strict=True))
    assert sum(r.n_removed for r in got) > 1000


def test_large_ids_beside_a_null_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(2**62 + 1, passage, 5), (2**62, passage, 6), (None, passage, 7)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, block int")).collect()
    assert {(r.doc_id, r.block, r.n_removed) for r in got} == {(2**62, 6, 0), (2**62 + 1, 5, 60), (None, 7, 60)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_block_takes_little_memory_for_its_text():
    pick = random.Random(3)
    passage = " ".join(f"word{pick.randint(0, 999)}" for _ in range(1000))
    texts = [passage] * 1000  # made up: every window has copies, so all of them are looked up
    size = sum(map(len, texts))
    rows = pa.table({"id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        block = Block(rows, "id", "text", 1)
        answers = directory(1)(block.packed(0, block.edge_names, np.uint32))
        block.find_windows(answers)
        kept = joined_words(block.words, ~block.covered(answers))[0]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert kept.to_pylist() == [passage] + [""] * 999
    assert peak < 11 * size
