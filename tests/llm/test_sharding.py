"""Shards hold every row once, in a random order, with equal counts."""

from marketlake.llm.sharding import write_shards


def shard_rows(spark, rows, folder, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    return write_shards(docs, f"file://{folder}", **options).toPandas()


def test_rows_are_spread_evenly_and_whole(spark, tmp_path):
    rows = [(i % 90, None if i % 7 == 0 else "copy" * (i % 5), "x") for i in range(100)]
    got = shard_rows(spark, rows, tmp_path / "a", shards=7, bucket_bytes=600)
    assert sorted(zip(got.doc_id, got.text.fillna("-"))) == sorted((i, t or ("-" if t is None else "")) for i, t, _ in rows)
    counts = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(counts) == 7 and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["max"] == counts["count"] - 1).all() and (counts["nunique"] == counts["count"]).all()
    order = got.sort_values(["shard", "slot"]).doc_id.tolist()
    assert order != sorted(order)


def test_columns_named_like_places_pass(spark, tmp_path):
    rows = spark.createDataFrame([(i, -i, "b") for i in range(50)], "rank long, first long, bucket string")
    got = write_shards(rows, f"file://{tmp_path / 'd'}", shards=3, bucket_bytes=400).collect()
    assert sorted((r["rank"], r["first"], r["bucket"]) for r in got) == [(i, -i, "b") for i in range(50)]
    assert len({(r.shard, r.slot) for r in got}) == 50 and max(r.slot for r in got) == 16


def test_empty_table_and_fewer_rows_than_shards(spark, tmp_path):
    assert len(shard_rows(spark, [], tmp_path / "b")) == 0
    got = shard_rows(spark, [(None, None, None), (1, "a", "b")], tmp_path / "c", shards=5)
    assert len(got) == 2 and set(got.slot) == {0}
