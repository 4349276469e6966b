"""Streams give the batch result whatever the batch split, and restarts change nothing."""

import uuid

import pytest

from marketlake.operators.bars import append_after_watermark
from marketlake.schemas import INTERVAL_POLLS, conform
from marketlake.session import scratch_folder
from marketlake.sources.tables import load
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import bars as bar_stream


def test_bar_stream_equals_batch_and_survives_restart(spark, small):
    base = scratch_folder(spark, f"test-stream-{uuid.uuid4().hex[:6]}")
    polls = conform(load(spark, small, "interval_bars"), INTERVAL_POLLS)
    daily = polls.filter("interval = '1d'")
    daily.repartition(6, "polled_at").write.parquet(f"{base}/landing")
    store = Warehouse(spark, f"{base}/tables", seed_folder=small)
    first = bar_stream.stream_bars(store, f"{base}/landing", f"{base}/ckpt",
                                   max_files_per_trigger=2)
    first_rows = sorted(first.collect())
    stored = load(spark, small, "bars")
    want = stored.unionByName(append_after_watermark(daily, stored).select(*stored.columns))
    assert first_rows == sorted(want.collect())
    again = bar_stream.stream_bars(store, f"{base}/landing", f"{base}/ckpt")
    assert sorted(again.collect()) == first_rows


def _land(spark, small, base, files):
    from marketlake.schemas import DAILY_POLLS
    polls = conform(load(spark, small, "daily_bars"), DAILY_POLLS)
    polls.repartition(files, "polled_at").write.parquet(f"{base}/landing")
    return f"{base}/landing"


def test_adjusted_stream_split_independent_and_restartable(spark, small):
    from marketlake.streaming import adjusted_prices as adj_stream

    results = []
    for files, per_batch in ((1, None), (8, 2)):
        base = scratch_folder(spark, f"test-adj-{uuid.uuid4().hex[:6]}")
        landing = _land(spark, small, base, files)
        store = Warehouse(spark, f"{base}/tables", seed_folder=small)
        out = adj_stream.stream_adjusted_prices(store, landing, f"{base}/ckpt",
                                                "2025-11-28 22:00:00",
                                                max_files_per_trigger=per_batch)
        results.append(sorted(out.collect()))
    assert results[0] == results[1] and results[0]
    again = adj_stream.stream_adjusted_prices(store, landing, f"{base}/ckpt",
                                              "2025-11-28 22:00:00")
    assert sorted(again.collect()) == results[1]


def test_live_price_stream_split_independent(spark, small):
    from marketlake.streaming import wide_prices

    results = []
    # Files are cut by a hash of the poll time, so later batches bring older polls.
    for files, per_batch in ((1, None), (6, 2), (12, 1)):
        base = scratch_folder(spark, f"test-wide-{uuid.uuid4().hex[:6]}")
        landing = _land(spark, small, base, files)
        store = Warehouse(spark, f"{base}/tables", seed_folder=small)
        out = wide_prices.stream_wide_prices(store, load(spark, small, "universe"), landing,
                                             f"{base}/ckpt", max_files_per_trigger=per_batch)
        results.append(sorted(out.collect()))
    assert results[0] and all(r == results[0] for r in results[1:])


def test_bar_stream_keeps_bars_written_earlier(spark, small):
    # Prices made up for the test.
    bar = "'A' symbol, '1d' interval, timestamp'2025-11-2{} 05:00:00' ts, 1D open, 1D high, 1D low, 1D close, {} volume"
    for seed in (None, small):
        base = scratch_folder(spark, f"test-kept-{uuid.uuid4().hex[:6]}")
        store = Warehouse(spark, f"{base}/tables", seed_folder=seed)
        before = store.read("bars").count()
        store.append("bars", spark.sql(f"SELECT {bar.format(4, '5L')} UNION ALL SELECT {bar.format(5, '5L')}"))
        polls = spark.sql(f"SELECT {bar.format(6, '7D')}, timestamp'2025-11-26 22:00:00' polled_at")
        conform(polls, INTERVAL_POLLS).write.parquet(f"{base}/landing")
        out = bar_stream.stream_bars(store, f"{base}/landing", f"{base}/ckpt")
        assert out.count() == before + 3
        assert [r.ts.day for r in out.filter("symbol = 'A'").orderBy("ts").collect()] == [24, 25, 26]


def test_damaged_table_is_an_error(spark, tmp_path):
    (tmp_path / "prices.parquet").write_bytes(b"not a table")  # deliberately damaged
    store = Warehouse(spark, f"file://{tmp_path}/store", seed_folder=f"file://{tmp_path}")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        store.read("prices").count()
    assert store.read("slopes").count() == 0


def _bar(ts, close, polled_at):
    """A made-up daily bar as a poll returns it."""
    return f"SELECT 'A' symbol, '1d' interval, timestamp'{ts}' ts, {close}D open, {close}D high, {close}D low, {close}D close, 1D volume, timestamp'{polled_at}' polled_at"


def _poll(spark, landing, *rows):
    conform(spark.sql(" UNION ALL ".join(rows)), INTERVAL_POLLS).coalesce(1).write.mode("append").parquet(landing)


def test_bar_stream_leaves_bars_of_other_jobs_alone(spark):
    base = scratch_folder(spark, "test-other")
    store, landing = Warehouse(spark, f"{base}/tables"), f"{base}/landing"
    _poll(spark, landing, _bar("2025-11-24 15:00:00", 1, "2025-11-24 15:00:30"))
    bar_stream.stream_bars(store, landing, f"{base}/ckpt")
    other = spark.sql(_bar("2025-11-24 15:05:00", 2, "2025-11-24 15:05:30"))
    store.append("bars", other)
    _poll(spark, landing, _bar("2025-11-24 15:05:00", 9, "2025-11-24 15:10:30"), _bar("2025-11-24 15:10:00", 3, "2025-11-24 15:10:30"))
    rows = bar_stream.stream_bars(store, landing, f"{base}/ckpt").orderBy("ts").collect()
    assert [(r.ts.minute, int(r.close)) for r in rows] == [(0, 1), (5, 2), (10, 3)]


def test_late_poll_takes_back_overtaken_bars(spark):
    base = scratch_folder(spark, "test-late")
    store, landing = Warehouse(spark, f"{base}/tables"), f"{base}/landing"
    late = [_bar("2025-11-24 15:00:00", 1, "2025-11-24 15:06:00"), _bar("2025-11-24 15:05:00", 1, "2025-11-24 15:06:00")]
    newer = [_bar(f"2025-11-24 15:0{m}:00", 2, "2025-11-25 15:09:00") for m in (0, 3, 5, 8)]
    _poll(spark, landing, *newer)
    bar_stream.stream_bars(store, landing, f"{base}/ckpt")
    _poll(spark, landing, *late)
    rows = bar_stream.stream_bars(store, landing, f"{base}/ckpt").orderBy("ts").collect()
    assert [(r.ts.minute, int(r.close)) for r in rows] == [(0, 1), (5, 1), (8, 2)]
    runs = {r.polled_at.day: (r.new_bars, r.late_bars, r.rejected) for r in store.read("bar_runs").collect()}
    assert runs == {24: (2, 0, 0), 25: (4, 0, 0)}


def test_adjusted_stream_takes_the_newest_day_of_the_whole_poll(spark):
    from marketlake.schemas import DAILY_POLLS
    from marketlake.streaming import adjusted_prices as adj_stream

    base = scratch_folder(spark, "test-parts")
    store, landing = Warehouse(spark, f"{base}/tables"), f"{base}/landing"
    store.overwrite("securities", spark.sql("SELECT 1L security_id, 'A' yf_ticker, 'a' column_name, true is_active"))
    stored = "1L security_id, 7.0 raw_close, 1.0 adj_factor, 7.0 adj_close, 1L volume, timestamp'2025-11-21 22:00:00' created_at, timestamp'2025-11-21 22:00:00' updated_at"
    store.overwrite("adjusted_prices", spark.sql(f"SELECT date'2025-11-21' date, {stored}"))
    # Made-up polls: the first brings the older day alone, then its newer day lands.
    row = "SELECT 'A' symbol, date'2025-11-{}' date, {}D close, {}D adj_close, 1D volume, timestamp'2025-11-24 15:00:00' polled_at"
    for day, close in ((21, 8), (24, 9)):
        conform(spark.sql(row.format(day, close, close)), DAILY_POLLS).write.mode("append").parquet(landing)
        out = adj_stream.stream_adjusted_prices(store, landing, f"{base}/ckpt", "2025-11-24 22:00:00")
    assert [(r.date.day, int(r.adj_close)) for r in out.collect()] == [(24, 9)]
    table = {r.date.day: (int(r.raw_close), int(r.adj_close)) for r in store.read("adjusted_prices").collect()}
    assert table == {21: (7, 7), 24: (9, 9)}


def test_workbook_in_two_parts_is_loaded_whole(spark, small):
    from marketlake.streaming import snapshots

    base = scratch_folder(spark, "test-book")
    store, landing = Warehouse(spark, f"{base}/tables"), f"{base}/landing"
    rows = load(spark, small, "workbook_rows").where("filename = 'Muestra_251031.xlsx'")
    for part in ("row_no % 2 = 0", "row_no % 2 = 1"):
        rows.where(part).write.mode("append").parquet(landing)
        got = snapshots.stream_snapshots(store, landing, rows.schema, f"{base}/ckpt", "2025-11-28 22:00:00")
    # A newer copy of a loaded workbook is skipped.
    rows.selectExpr("* except (modified_at, pe)", "modified_at + interval 1 day modified_at", "'77' pe").write.mode("append").parquet(landing)
    got = snapshots.stream_snapshots(store, landing, rows.schema, f"{base}/ckpt", "2025-11-29 22:00:00")
    once = Warehouse(spark, f"{base}/once")
    from marketlake.plans.snapshots import snapshot_ingest
    want, ledger, _ = snapshot_ingest(once, rows, "2025-11-28 22:00:00")
    assert want.count() > 1 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert store.read("files_processed").first().rows_ingested == ledger.first().rows_ingested


def test_cut_off_bar_stream_ends_like_an_uninterrupted_one(spark, small):
    from pyspark.errors import StreamingQueryException

    def stop(number):
        if number == 1:
            raise RuntimeError("cut off for the test")

    base = scratch_folder(spark, "test-cut")
    polls = conform(load(spark, small, "interval_bars"), INTERVAL_POLLS).where("interval <> '1d'")
    polls.repartition(3, "polled_at").write.parquet(f"{base}/landing")
    results = []
    for name in ("cut", "whole"):
        store = Warehouse(spark, f"{base}/{name}", seed_folder=small)
        if name == "cut":
            with pytest.raises(StreamingQueryException):
                bar_stream.stream_bars(store, f"{base}/landing", f"{base}/ckpt-{name}", max_files_per_trigger=1, after_batch=stop)
        results.append(sorted(bar_stream.stream_bars(store, f"{base}/landing", f"{base}/ckpt-{name}", max_files_per_trigger=1).collect()))
    assert results[0] == results[1]


def test_bar_stream_only_adds_to_what_it_has_read(spark):
    base = scratch_folder(spark, "test-adds")
    store, landing = Warehouse(spark, f"{base}/tables"), f"{base}/landing"
    files = []
    for minute in (0, 5):
        # Each poll repeats the bars of the one before.
        at = f"2025-11-24 15:0{minute}:30"
        _poll(spark, landing, *[_bar(f"2025-11-24 15:0{m}:00", 1, at) for m in range(minute + 1)])
        bar_stream.stream_bars(store, landing, f"{base}/ckpt")
        files.append(set(store.read("polled_bars").inputFiles()))
    assert files[0] < files[1]
    assert store.read("polled_bars").count() == store.read("bars").count() == 6
