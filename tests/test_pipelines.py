"""Pipelines over the small tables: idempotent writes and reruns that add nothing."""

import uuid

from pyspark.sql import functions as F

from marketlake.plans import adjusted as adj_plans
from marketlake.plans import snapshots as snap_plans
from marketlake.plans import wide as wide_plans
from marketlake.session import scratch_folder
from marketlake.sources.tables import load
from marketlake.sources.warehouse import Warehouse


def _store(spark, folder):
    return Warehouse(spark, scratch_folder(spark, f"test-{uuid.uuid4().hex[:6]}"), folder)


def test_adjusted_gap_fill_twice(spark, small):
    store = _store(spark, small)
    bars = load(spark, small, "daily_bars")
    first, _ = adj_plans.adjusted_gap_fill(store, bars)
    n_first = first.count()
    second, _ = adj_plans.adjusted_gap_fill(store, bars)
    assert second.count() == 0
    keys = store.read("adjusted_prices").groupBy("security_id", "date").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert n_first >= 0


def test_latest_upsert_returns_stored_rows_without_valid_feed_rows(spark, small):
    store = _store(spark, small)
    bars = load(spark, small, "daily_bars")
    before, _ = adj_plans.adjusted_latest_upsert(store, bars)
    stored = sorted((r.security_id, r.date, r.raw_close) for r in before.collect())
    invalid = bars.withColumn("close", F.lit(None).cast("double"))
    after, _ = adj_plans.adjusted_latest_upsert(store, invalid)
    assert stored and sorted((r.security_id, r.date, r.raw_close) for r in after.collect()) == stored


def test_wide_from_bars_keeps_large_closes_and_breaks_ties(spark, small):
    store = _store(spark, small)
    universe = load(spark, small, "universe")
    symbol = universe.selectExpr("trim(yf_ticker) s").where("s <> ''").first().s
    # Made-up closes of two bars that start together.
    bars = spark.createDataFrame(
        [(symbol, "1h", "2031-01-02 15:00:00", "98765432109.123457"), (symbol, "15m", "2031-01-02 15:00:00", "5")],
        "symbol string, interval string, ts string, close string",
    ).selectExpr("symbol", "interval", "cast(ts as timestamp) ts", "cast(close as decimal(18,6)) close")
    table, _ = wide_plans.wide_from_bars(store, bars, universe)
    values = {str(r.value) for r in table.where("date = '2031-01-02' and value is not null").collect()}
    assert values == {"98765432109.123457"}


def test_wide_gap_fill_twice(spark, small):
    store = _store(spark, small)
    bars, universe = load(spark, small, "daily_bars"), load(spark, small, "universe")
    wide_plans.wide_gap_fill(store, bars, universe)
    again, _ = wide_plans.wide_gap_fill(store, bars, universe)
    assert again.count() == 0


def test_backfill_is_insert_only(spark, small):
    store = _store(spark, small)
    before = store.read("adjusted_prices").select("security_id", "date", "raw_close").collect()
    adj_plans.adjusted_backfill(store, load(spark, small, "daily_bars"))
    after = {(r.security_id, r.date): r.raw_close for r in store.read("adjusted_prices").collect()}
    for r in before:
        assert after[(r.security_id, r.date)] == r.raw_close
    rerun, _ = adj_plans.adjusted_backfill(store, load(spark, small, "daily_bars"))
    assert rerun.count() == 0


def test_snapshot_last_duplicate_wins_and_loads_once(spark, tmp_path):
    # Made-up workbook rows: AAA twice and a blank ticker in between.
    cell = "struct<number: double, text: string>"
    rows = [("Muestra_251119.xlsx", 2, "AAA", "10"), ("Muestra_251119.xlsx", 3, " ", "11"),
            ("Muestra_251119.xlsx", 4, "AAA", "12"), ("Muestra_251340.xlsx", 2, "BBB", "1")]
    df = spark.createDataFrame(rows, "filename string, row_no int, ticker string, pe string")
    for c in ("isin", "name", "currency", "gics_sector", "gics_ind", "gics_subind", "cap_class",
              "sic", "market_cap", "shares_outstanding", "best_target", "total_buy", "total_hold",
              "total_sell", "div_yield", "ev_ebitda", "pb"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("in_dji", "in_sp500", "in_nasdaq100"):
        df = df.withColumn(c, F.lit(None).cast(cell))
    df = df.withColumn("modified_at", F.current_timestamp())
    store = Warehouse(spark, str(tmp_path / "tables"))
    loaded, ledger, quarantined = snap_plans.snapshot_ingest(store, df, "2025-11-20 00:00:00")
    got = loaded.collect()
    assert len(got) == 1 and got[0].ticker == "AAA" and float(got[0].pe) == 12.0
    assert [(r.filename, r.rows_ingested) for r in ledger.collect()] == [("Muestra_251119.xlsx", 3)]
    assert [r.filename for r in quarantined.collect()] == ["Muestra_251340.xlsx"]
    again, ledger2, _ = snap_plans.snapshot_ingest(store, df, "2025-11-21 00:00:00")
    assert again.count() == 0 and ledger2.count() == 0


def test_live_upsert_refuses_days_before_today(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "past_day_test"), seed_folder=small)
    inputs = load(spark, small, "daily_bars"), load(spark, small, "universe")
    rows, report = wide_plans.wide_live_upsert(store, *inputs, at="2025-11-28 21:00:00")
    assert rows.isEmpty() and report.first().status == "blocked_historical"
