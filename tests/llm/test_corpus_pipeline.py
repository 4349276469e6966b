"""All stages in a row, on tables written for the test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, items):
    rows = [(i, t, "en", "made up", len(t) if t is not None else None) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_copies_and_leaks_go_and_clean_documents_stay(spark, tmp_path):
    pick = random.Random(2)
    words = lambda n: " ".join(f"w{pick.randint(0, 9999)}" for _ in range(n))
    clean = [(i, words(120)) for i in range(10)]
    item = words(40)
    shared = words(60)
    passages = [(20, words(100) + " " + shared), (21, words(100) + " " + shared)]
    copies = [(30, clean[0][1]), (31, clean[1][1] + " more")]
    odd = [(40, None), (41, ""), (42, " \n")]
    write(spark, tmp_path, [*clean, *passages, *copies, *odd, (50, words(30) + " " + item)], [(1, item), (2, None)])
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(10), 20, 21, 40, 41, 42}
    assert got[21] < 0.8 * got[20]  # the shared passage stays in one of the two


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
