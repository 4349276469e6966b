"""Toxicity scores on a vocabulary made up for the test."""

import random

from marketlake.llm.toxicity import REJECTED, learn_toxicity, score_toxicity

PLAIN = [f"plain{a}{b}" for a in "bcdfgklmnp" for b in "aeiou"] + "you are the and with from river house paper".split()
HARSH = ["zorgling", "vexbrute", "krudnak", "snivlot"]


def documents(count, first, pick):
    rows = []
    for i in range(first, first + count):
        toxic = int(i % 5 == 0)
        words = pick.choices(PLAIN, k=60) + (pick.choices(HARSH, k=5) if toxic else [])
        pick.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    pick = random.Random(8)
    known = documents(600, 0, pick)
    docs = spark.createDataFrame([*((i, t) for i, t, _ in known), (9001, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, x) for i, _, x in known), (9001, 1), (9002, 0), (9003, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    new = [*documents(200, 1000, pick), (2000, None, 0), (2001, "", 0), (2002, " ".join(PLAIN * 2000), 0)]
    rows = spark.createDataFrame(new, "doc_id long, text string, wanted int").selectExpr("*", "'x' as toxicity")
    got = score_toxicity(rows, model).collect()
    assert len(got) == len(new)
    assert all((r.toxicity >= REJECTED) == bool(r.wanted) for r in got)


def test_without_one_of_the_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert all(r.toxicity < REJECTED for r in score_toxicity(docs, model).collect())
