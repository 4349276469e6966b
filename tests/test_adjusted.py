import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators import adjusted, merge
from marketlake.operators.bars import append_after_watermark
from marketlake.operators.master import securities_merge

DAY = dt.date(2025, 11, 20)
NAN = float("nan")


def _securities(spark, symbols):
    return spark.createDataFrame([(i + 1, s, True) for i, s in enumerate(symbols)],
                                 "security_id bigint, yf_ticker string, is_active boolean")


def test_adjustment_factor_cases(spark):
    feed = spark.createDataFrame([
        ("A", DAY, 100.0, 98.0, 12.9), ("B", DAY, 3.0, 1.0, None), ("C", DAY, -2.0, -1.0, 5.0),
        ("D", DAY, 0.0, 1.0, 5.0), ("E", DAY, 100.0, None, 5.0), ("ZZ", DAY, 1.0, 1.0, 1.0)],
        "symbol string, date date, close double, adj_close double, volume double")
    out = {r.security_id: r for r in adjusted.adjustment_factors(
        feed, _securities(spark, ["A", "B", "C", "D", "E"])).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].adj_factor == Decimal("0.9800000000") and out[1].volume == 12
    assert out[2].adj_factor == Decimal("0.3333333333") and out[2].volume is None
    assert out[3].adj_factor == Decimal("0.5000000000") and out[3].volume == 5


def test_corporate_action_cases(spark):
    rows = [(1, DAY + dt.timedelta(i), f) for i, f in enumerate(
        ["1.0", "1.01", None, "0.505", "0.52015"])]
    df = spark.createDataFrame(rows, "security_id bigint, date date, adj_factor string") \
        .withColumn("adj_factor", F.col("adj_factor").cast("decimal(18,10)"))
    acts = {r.action_date: r for r in adjusted.corporate_actions(df).collect()}
    assert sorted(acts) == [DAY + dt.timedelta(3), DAY + dt.timedelta(4)]
    split = acts[DAY + dt.timedelta(3)]
    assert split.action_type == "split_adjustment" and split.factor == Decimal("0.5")
    assert split.description == \
        "Factor decreased from 1.0100000000 to 0.5050000000 (ratio 0.500000)"
    div = acts[DAY + dt.timedelta(4)]
    assert div.action_type == "dividend_adjustment" and div.factor == Decimal("1.03")
    assert div.description == \
        "Factor increased from 0.5050000000 to 0.5201500000 (ratio 1.030000)"


def test_factor_jump_beyond_the_type_is_logged_without_factor(spark):
    df = spark.createDataFrame([(1, DAY, "0.0000000001"), (1, DAY + dt.timedelta(1), "1.0")],
                               "security_id bigint, date date, adj_factor string") \
        .withColumn("adj_factor", F.col("adj_factor").cast("decimal(18,10)"))
    [action] = adjusted.corporate_actions(df).collect()
    assert action.action_type == "dividend_adjustment" and action.factor is None


def test_merges(spark):
    t = spark.createDataFrame([("close", DAY, "a", 1), ("close", DAY, "b", None)],
                              "field string, date date, symbol string, value int")
    s = spark.createDataFrame([("close", DAY, "a", 2), ("close", DAY, "b", 3)], t.schema)
    assert sorted(merge.merge_insert_only(t, s, ["field", "date", "symbol"]).collect()) == \
        sorted(t.collect())
    s2 = spark.createDataFrame([("close", DAY, "a", 5), ("close", DAY, "b", None)], t.schema)
    assert sorted(merge.merge_overwrite(t, s2, ["field", "date"]).collect()) == sorted(s2.collect())
    again = merge.merge_overwrite(merge.merge_overwrite(t, s2, ["field", "date"]), s2,
                                  ["field", "date"])
    assert sorted(again.collect()) == sorted(s2.collect())


def test_partial_merge_keeps_raw_close(spark):
    cols = "security_id bigint, date date, raw_close int, adj_factor double, adj_close int, volume int"
    target = spark.createDataFrame([(1, DAY, 100, 0.98, 98, 10)], cols)
    source = spark.createDataFrame([(1, DAY, 110, 0.9, 99, None), (2, DAY, 5, 1.0, 5, 1)], cols)
    out = {r.security_id: r for r in merge.merge_partial(
        target, source, ["security_id", "date"], ["adj_factor", "adj_close", "volume"]).collect()}
    assert (out[1].raw_close, out[1].adj_close, out[1].adj_factor, out[1].volume) == \
        (100, 99, 0.9, None)
    assert out[2].raw_close == 5


def test_master_merge(spark):
    # Made-up symbols and names for the test.
    universe = spark.createDataFrame([(2, " OLD\t", "OLD"), (3, "NEW", "NEW"), (4, "NEW", "NEW")],
                                     "line_no bigint, yf_ticker string, ticker string")
    profiles = spark.createDataFrame([("OLD", None, None, "Y")],
                                     "symbol string, long_name string, short_name string, "
                                     "exchange string")
    stored = spark.createDataFrame(
        [(7, "OLD", "stale", "Old", "X", True)],
        "security_id bigint, yf_ticker string, column_name string, company_name string, "
        "exchange string, is_active boolean")
    for c in ("listed_date", "delisted_date"):
        stored = stored.withColumn(c, F.lit(None).cast("date"))
    stored = (stored.withColumn("notes", F.lit(None).cast("string"))
              .withColumn("created_at", F.current_timestamp())
              .withColumn("updated_at", F.current_timestamp()))
    new, report = securities_merge(universe, profiles, stored)
    got = {r.yf_ticker: r for r in new.collect()}
    assert (got["OLD"].security_id, got["OLD"].company_name, got["OLD"].exchange,
            got["OLD"].column_name) == (7, "Old", "Y", "old")
    assert got["NEW"].security_id == 8 and got["NEW"].is_active
    r = report.first()
    assert (r.inserted, r.updated, r.failed_info) == (1, 1, 1)


def test_watermark_cases(spark):
    def ts(h, m):
        return dt.datetime(2025, 11, 20, h, m)
    stored = spark.createDataFrame(
        [("A", "5m", ts(15, 0), 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, interval string, ts timestamp, open double, high double, low double, "
        "close double, volume long")
    poll = ts(15, 7)
    polls = spark.createDataFrame(
        [("A", "5m", ts(14, 55), 1.0, 1.0, 1.0, 1.0, 1.0, poll),
         ("A", "5m", ts(15, 0), 2.0, 2.0, 2.0, 2.0, 1.0, poll),
         ("A", "5m", ts(15, 5), 3.0, 3.0, 3.0, 3.0, None, poll),
         ("B", "5m", ts(14, 0), 4.0, 4.0, 4.0, 4.0, 2.0, poll)],
        "symbol string, interval string, ts timestamp, open double, high double, low double, "
        "close double, volume double, polled_at timestamp")
    out = sorted((r.symbol, r.ts, r.volume) for r in append_after_watermark(polls, stored).collect())
    assert out == [("A", ts(15, 5), 0), ("B", ts(14, 0), 2)]


def test_watermark_over_many_polls_and_days_matches_brute_force(spark):
    # Polls over three days, several a day, some going back in time; one poll
    # repeats a bar and one row lacks a close (dropped before the marks).
    base = dt.datetime(2025, 11, 18, 15, 0)
    raw = []
    for day in range(3):
        for k, back in enumerate((0, 40, 5, 90)):
            poll = base + dt.timedelta(days=day, minutes=10 * k)
            for lag in (0, 3, 6):
                t = poll - dt.timedelta(minutes=back + lag)
                raw.append(("A", "1m", t, 1.0, 1.0, 1.0, 1.0, 1.0, poll))
    raw.append(raw[0])
    raw.append(("A", "1m", base + dt.timedelta(days=5), 1.0, 1.0, 1.0, None, 1.0,
                base + dt.timedelta(days=5)))
    stored_ts = base - dt.timedelta(minutes=50)
    stored = spark.createDataFrame(
        [("A", "1m", stored_ts, 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, interval string, ts timestamp, open double, high double, low double, "
        "close double, volume long")
    polls = spark.createDataFrame(
        raw, "symbol string, interval string, ts timestamp, open double, high double, "
             "low double, close double, volume double, polled_at timestamp")
    got = sorted(r.ts for r in append_after_watermark(polls, stored).collect())
    kept = [r for r in raw if r[6] is not None]
    poll_max = {}
    for r in kept:
        poll_max[r[8]] = max(poll_max.get(r[8], r[2]), r[2])
    want = set()
    for r in kept:
        mark = max([stored_ts] + [m for p, m in poll_max.items() if p < r[8]])
        if r[2] > mark:
            want.add((r[2], r[8]))
    assert got == sorted(t for t, _ in want)
