"""Checked broadcasts: hints only for sides that fit; slices cover a large side exactly."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators.joins import broadcast_if_small, fits_broadcast, slices


def test_fits_broadcast_counts_past_the_limit_only(spark):
    df = spark.range(10)
    assert fits_broadcast(df, 10)
    assert not fits_broadcast(df, 9)


def test_hint_only_when_small(spark):
    df = spark.range(5)
    assert "broadcast" in broadcast_if_small(df, 5)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in broadcast_if_small(df, 4)._jdf.queryExecution().logical().toString()


def test_range_join_over_slices_equals_brute_force(spark):
    t0 = dt.datetime(2025, 11, 27, 14, 0)
    polls = [("AAA", t0 + dt.timedelta(minutes=m)) for m in (0, 5, 5, 30, 90)]
    polls += [("BBB", t0 + dt.timedelta(minutes=m)) for m in (10, 200)]
    polls += [("CCC", None)]
    targets = [(i, t0 + dt.timedelta(minutes=7 * i)) for i in range(12)]
    keys = spark.createDataFrame(polls, "symbol string, polled_at timestamp")
    tdf = spark.createDataFrame(targets, "target int, at timestamp")
    parts = slices(tdf, max_rows=3)
    assert len(parts) > 1
    joined = [keys.join(p, F.col("polled_at") <= F.col("at")) for p in parts]
    out = joined[0]
    for more in joined[1:]:
        out = out.unionByName(more)
    got = sorted((r["symbol"], r["polled_at"], r["target"]) for r in out.collect())
    want = sorted((s, p, t) for s, p in polls for t, a in targets if p is not None and p <= a)
    assert got == want
