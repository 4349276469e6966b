"""Leaks against a brute-force search of all windows."""

import random
from collections import Counter

from marketlake.llm.decontamination import find_leaks


def grams(words):
    width = min(5, len(words))
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def test_a_column_named_found_passes(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", "mine")], "doc_id long, text string, found string")
    bench = spark.createDataFrame([(4, "one two three four five six")], "item_id long, text string")
    row = find_leaks(docs, bench).first()
    assert row.found == "mine" and [leak.item_id for leak in row.leaks] == [4]


def test_matches_brute_force(spark):
    pick = random.Random(8)
    word = lambda: f"w{pick.randint(0, 500)}"
    items = [(i, [word() for _ in range(n)]) for i, n in enumerate([1, 3, 5, 16, 38, 38, 59, 44])]
    docs = []
    for i in range(150):
        words = [word() for _ in range(pick.randint(0, 80))]
        if i % 3:
            leak = list(pick.choice(items)[1])
            for _ in range(pick.randint(0, 2)):
                leak[pick.choice([0, -1, len(leak) // 2])] = "changed"
            at = pick.randint(0, len(words))
            words[at:at] = leak
        docs.append((i, " ".join(words)))
    want = set()
    for doc_id, text in docs:
        words = text.split()
        for item_id, item in items:
            n = len(item)
            if any(similarity(grams(words[s : s + n]), grams(item)) >= 0.8 for s in range(len(words) - n + 1)):
                want.add((doc_id, item_id))
    docs += [(900, None), (901, "")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(70, None), (71, ""), (3, " ".join(items[3][1]))], "item_id long, text string")
    for part_bytes in (1 << 20, 400):
        got = find_leaks(frame, bench, part_bytes=part_bytes).collect()
        assert {(r.doc_id, leak.item_id) for r in got for leak in r.leaks} == want and len(got) == len(docs)
    assert find_leaks(frame, bench.limit(0)).selectExpr("max(size(leaks)) n").first().n == 0
    assert find_leaks(frame.limit(0), bench).count() == 0
