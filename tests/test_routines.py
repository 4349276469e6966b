"""Turning trends, price versions and whole routines, on small made-up rows and the smallest tables."""

import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.revisions import price_revisions
from marketlake.operators.slopes import trend_reversals
from marketlake.plans import routines
from marketlake.session import scratch_folder
from marketlake.sources.tables import load
from marketlake.sources.warehouse import Warehouse


def test_trend_turns_past_zero_and_missing_slopes(spark):
    slopes = [0.5, 0.0, None, -0.2, 1e-12, -0.1, 0.3]
    rows = spark.createDataFrame([(10, 1, f"2025-01-0{i + 1}", s) for i, s in enumerate(slopes)],
                                 "lookback int, security_id long, date string, slope double")
    got = sorted((r.date, r.direction, r.slope, r.previous_slope) for r in trend_reversals(rows).collect())
    assert got == [("2025-01-04", "down", -0.2, 0.5), ("2025-01-07", "up", 0.3, -0.1)]


def test_a_value_that_returns_is_a_new_version(spark):
    closes = [5.0, 5.0, float("nan"), None, 5.0]
    rows = [("A", "2025-01-02", c, f"2025-01-0{i + 3} 10:00:00") for i, c in enumerate(closes)]
    bars = spark.createDataFrame([*rows, rows[0]], "symbol string, date string, close double, polled_at string")
    bars = bars.withColumns({c: F.lit(1.0) for c in ("open", "high", "low", "adj_close", "volume")})
    got = sorted((r.version, r.close, r.polls, r.valid_to and r.valid_to.day) for r in price_revisions(bars).collect())
    assert got == [(1, 5.0, 2, 5), (2, None, 2, 7), (3, 5.0, 1, None)]


def test_day_end_repeats_and_covers_every_active_security(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "day_end_test"), seed_folder=small)
    inputs = load(spark, small, "daily_bars"), load(spark, small, "universe")
    first = sorted(map(tuple, routines.day_end(store, *inputs).collect()))
    assert sorted(map(tuple, routines.day_end(store, *inputs).collect())) == first
    assert [r[0] for r in first] == [r[0] for r in jobs.active_securities(spark, small).select("security_id").collect()]
    assert len({r[2] for r in first}) == 1 and any(r[6] is not None for r in first)


def test_weekly_refresh_restates_once(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "refresh_test"), seed_folder=small)
    bars = load(spark, small, "daily_bars")
    first = {tuple(r)[:3]: r.slope for r in routines.weekly_refresh(store, bars).collect()}
    again = routines.weekly_refresh(store, bars).collect()
    assert {tuple(r)[:3]: r.slope for r in again} == first
    assert all(r.slope == r.previous_slope for r in again)
    runs = store.read("refresh_runs").collect()
    assert [(r.inserted, r.actions_logged, r.slopes) for r in runs] == [(0, 0, len(first))]


def test_first_setup_repeats_and_numbers_securities_in_list_order(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "first_setup_test"))
    inputs = [load(spark, small, n) for n in ("universe", "profiles", "daily_bars")]
    first = sorted(map(tuple, routines.first_setup(store, *inputs).collect()), key=lambda r: r[:2])
    assert sorted(map(tuple, routines.first_setup(store, *inputs).collect()), key=lambda r: r[:2]) == first
    listed = [r.yf_ticker for r in jobs.universe_load(spark, small).orderBy("ordinal").collect()]
    assert {r[0]: r[2] for r in first} == dict(enumerate(dict.fromkeys(listed), 1))
    newest = [r for r in first if str(r[1]) == "2025-11-28"]
    assert newest and all(r[4] is None and r[7] is not None for r in newest)


def test_a_load_that_lost_rows_fails(spark):
    store = Warehouse(spark, scratch_folder(spark, "lost_rows_test"))
    rows = spark.createDataFrame([(1, "2025-01-02"), (2, "2025-01-02")], "security_id long, date string")
    rows = rows.withColumn("date", F.col("date").cast("date"))
    store.append("adjusted_prices", rows)
    routines.require_loaded(store, "adjusted_prices", rows)
    with pytest.raises(RuntimeError, match="adjusted_prices holds"):
        routines.require_loaded(store, "adjusted_prices", rows.where("security_id = 1"))
