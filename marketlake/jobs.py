"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the landed inputs and stored tables of the folder, runs the
library's operators and plans, and returns its result DataFrame.  Jobs that
change stored tables write them to a fresh folder under the session's
shared work root (the folder's tables are the state before the run) and
return what the run produced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import identifiers as ident
from marketlake.functions.dates import as_timestamp
from marketlake.functions.numbers import strip
from marketlake.operators import adjusted as adj_ops
from marketlake.operators import analytics
from marketlake.operators import bars as bar_ops
from marketlake.operators import calendar as cal_ops
from marketlake.operators import master
from marketlake.operators import merge as merge_ops
from marketlake.operators import reports
from marketlake.operators import reshape
from marketlake.operators import returns
from marketlake.operators import revisions
from marketlake.operators import screen
from marketlake.operators import slopes as slope_ops
from marketlake.operators import snapshots as snap
from marketlake.plans import adjusted as adj_plans
from marketlake.plans import bars as bar_plans
from marketlake.plans import gaps
from marketlake.plans import load_runs as load_log
from marketlake.plans import routines
from marketlake.plans import slopes as slope_plans
from marketlake.plans import snapshots as snap_plans
from marketlake.plans import wide as wide_plans
from marketlake.session import scratch_folder
from marketlake.sources import feeds
from marketlake.sources import jdbc
from marketlake.sources.sink import table_sink as sink_tables
from marketlake.sources.sql import sql_query as run_sql
from marketlake.sources.tables import load
from marketlake.sources.universe import universe_load as load_universe
from marketlake.sources.warehouse import Warehouse

AS_OF = "2025-11-28"
# Fixed audit timestamp for rows written by the jobs, so reruns are reproducible.
RUN_AT = "2025-11-28 22:00:00"
ADJ_COLS = adj_ops.ADJUSTED_COLUMNS


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)


def _store(spark: SparkSession, folder: str, label: str) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, label), seed_folder=folder)


def _first_listed(spark: SparkSession, folder: str, column: str = "yf_ticker") -> str:
    row = load_universe(_t(spark, folder, "universe")).orderBy("ordinal").select(column).first()
    if row is None:
        raise ValueError("the symbol list is empty")
    return row[0]


# ------------------------------------------------------------------ trends

def security_trends(spark: SparkSession, folder: str, days: int = 252,
                    lookbacks=(20, 50, 200)) -> DataFrame:
    """Each active security's 20, 50 and 200-day trends over the latest 252 trading days."""
    adjusted = _t(spark, folder, "adjusted_prices")
    securities = _t(spark, folder, "securities")
    calendar = cal_ops.trading_calendar(adjusted).checkpoint(eager=True)
    n_days, _ = cal_ops.calendar_bounds(calendar)
    wide = slope_ops.rolling_slopes(adjusted, securities, lookbacks, "positional",
                                    first_output_idx=n_days - days, calendar=calendar,
                                    calendar_size=n_days)
    names = securities.select("security_id", "yf_ticker")
    return wide.join(names, "security_id").select(
        F.col("security_id").cast("long"), "yf_ticker", "date",
        *[F.col(f"slope_{n}") for n in lookbacks])


def trading_calendar(spark, folder, days_back=None, as_of=AS_OF):
    return cal_ops.trading_calendar(_t(spark, folder, "adjusted_prices"), days_back, as_of)


def ols_slope(spark, folder, start=None, end=None):
    return slope_ops.ols_slope(_t(spark, folder, "adjusted_prices"), start=start, end=end)


def rolling_slope(spark, folder, lookbacks=slope_ops.LOOKBACKS):
    return slope_ops.rolling_slope(_t(spark, folder, "adjusted_prices"),
                                   _t(spark, folder, "securities"), lookbacks, "positional")


def rolling_slope_compact(spark, folder, lookbacks=slope_ops.LOOKBACKS):
    return slope_ops.rolling_slope(_t(spark, folder, "adjusted_prices"),
                                   _t(spark, folder, "securities"), lookbacks, "compact")


def calendar_align(spark, folder, target=None, lookback: int = 20):
    adjusted = _t(spark, folder, "adjusted_prices")
    cal = cal_ops.trading_calendar(adjusted).checkpoint(eager=True)
    n_days, _ = cal_ops.calendar_bounds(cal)
    return analytics.calendar_align(adjusted, _t(spark, folder, "securities"), cal, n_days,
                                    target, lookback)


def slope_backfill(spark, folder):
    """Compact slopes for all lookbacks, written to the slope table."""
    rows, _ = slope_plans.slope_backfill(_store(spark, folder, "slope_backfill"))
    return rows


def slope_latest_update(spark, folder):
    rows, _ = slope_plans.slope_latest_update(_store(spark, folder, "slope_latest_update"))
    return rows


def slope_status(spark, folder):
    return slope_plans.slope_status(_t(spark, folder, "adjusted_prices"))


def slope_compare(spark, folder, yf_ticker=None, lookbacks=(20, 50, 200), n: int = 252):
    """Stored slopes of one security side by side (slope table built by the backfill)."""
    store = _store(spark, folder, "slope_compare")
    slope_plans.slope_backfill(store)
    ticker = yf_ticker if yf_ticker is not None else _first_listed(spark, folder)
    return analytics.slope_compare(store.read("slopes"), _t(spark, folder, "securities"),
                                   ticker, lookbacks, n)


# ------------------------------------------------------------------ master and adjusted

def universe_load(spark, folder):
    return load_universe(_t(spark, folder, "universe"))


def symbol_identifiers(spark, folder):
    aliases = (_t(spark, folder, "universe").select(strip(F.col("ticker")).alias("alias"))
               .filter(F.col("alias").isNotNull() & (F.col("alias") != "")).distinct())
    a = F.col("alias")
    return aliases.select("alias", ident.table_style(a).alias("table_style"),
                          ident.column_style(a).alias("column_style"),
                          ident.slope_style(a).alias("slope_style"),
                          ident.snapshot_style(a).alias("snapshot_style"))


def securities_merge(spark, folder):
    store = _store(spark, folder, "securities_merge")
    new, _ = master.securities_merge(_t(spark, folder, "universe"), _t(spark, folder, "profiles"),
                                     store.read("securities"), F.lit(as_timestamp(RUN_AT)))
    written = store.overwrite("securities", new)
    return written.select("security_id", "yf_ticker", "column_name", "company_name", "exchange",
                          "is_active")


def active_securities(spark, folder):
    return master.active_securities(_t(spark, folder, "securities"))


def attach_security_id(spark, folder):
    feed = _t(spark, folder, "daily_bars").select("symbol", "date", "polled_at", "close")
    return master.attach_security_id(feed, _t(spark, folder, "securities")).select(
        "security_id", "symbol", "date", "polled_at", "close")


def adjustment_factors(spark, folder):
    feed = feeds.daily_feed(_t(spark, folder, "daily_bars"))
    return adj_ops.adjustment_factors(feed, _t(spark, folder, "securities"))


def price_rounding(spark, folder):
    return adj_ops.price_rounding(_t(spark, folder, "daily_bars"))


def adjusted_backfill(spark, folder, as_of=AS_OF):
    rows, _ = adj_plans.adjusted_backfill(_store(spark, folder, "adjusted_backfill"),
                                          _t(spark, folder, "daily_bars"), as_of, run_at=RUN_AT)
    return rows


def adjusted_latest_upsert(spark, folder, at="2025-11-28 20:58:00"):
    rows, _ = adj_plans.adjusted_latest_upsert(_store(spark, folder, "adjusted_latest_upsert"),
                                               _t(spark, folder, "daily_bars"), at, run_at=RUN_AT)
    return rows


def adjusted_refresh(spark, folder, as_of=AS_OF):
    table, _ = adj_plans.adjusted_refresh(_store(spark, folder, "adjusted_refresh"),
                                          _t(spark, folder, "daily_bars"), as_of, run_at=RUN_AT)
    return table


def adjusted_gap_fill(spark, folder, as_of=AS_OF, days_back: int = 30):
    rows, _ = adj_plans.adjusted_gap_fill(_store(spark, folder, "adjusted_gap_fill"),
                                          _t(spark, folder, "daily_bars"), as_of, days_back,
                                          run_at=RUN_AT)
    return rows


def adjusted_initial_load(spark, folder, as_of=AS_OF):
    table, _ = adj_plans.adjusted_initial_load(
        _store(spark, folder, "adjusted_initial_load"), _t(spark, folder, "universe"),
        _t(spark, folder, "profiles"), _t(spark, folder, "daily_bars"), as_of, run_at=RUN_AT)
    return table


def corporate_actions_log(spark, folder, as_of=AS_OF, runs: int = 2):
    """The corporate-action log after the weekly factor refresh ran ``runs`` times.

    Actions are keyed by (security_id, action_date), so reruns log nothing new.
    """
    store = _store(spark, folder, "corporate_actions_log")
    bars = _t(spark, folder, "daily_bars")
    for _ in range(runs):
        adj_plans.adjusted_refresh(store, bars, as_of, run_at=RUN_AT)
    return store.read("corporate_actions").select(
        "security_id", "action_date", "action_type", "factor", "description")


def corporate_actions(spark, folder, threshold: float = 0.01):
    return adj_ops.corporate_actions(_t(spark, folder, "adjusted_prices"), threshold)


def action_description(spark, folder):
    return adj_ops.action_description(_t(spark, folder, "adjusted_prices"))


def adjusted_history(spark, folder, yf_ticker=None, n: int = 252):
    ticker = yf_ticker if yf_ticker is not None else _first_listed(spark, folder)
    return analytics.adjusted_history(_t(spark, folder, "adjusted_prices"),
                                      _t(spark, folder, "securities"), ticker, n)


def adjusted_range(spark, folder, start="2025-10-01", end="2025-11-21"):
    return analytics.adjusted_range(_t(spark, folder, "adjusted_prices"), start, end)


def latest_rows(spark, folder, k: int = 5):
    return analytics.latest_rows(_t(spark, folder, "adjusted_prices"),
                                 _t(spark, folder, "securities"), k)


def latest_day_slice(spark, folder, at="2025-11-28 20:58:00"):
    download = feeds.download_at(_t(spark, folder, "daily_bars"), at)
    return adj_ops.latest_day_slice(download).select("symbol", "date", "close", "adj_close",
                                                     "volume")


def merge_insert_only(spark, folder):
    rows = adjustment_factors(spark, folder)
    target = _t(spark, folder, "adjusted_prices").select(*ADJ_COLS)
    store = _store(spark, folder, "merge_insert_only")
    new = merge_ops.insert_only(target, rows, ["security_id", "date"])
    store.append("adjusted_prices", new.withColumn("created_at", F.lit(as_timestamp(RUN_AT)))
                 .withColumn("updated_at", F.lit(as_timestamp(RUN_AT))))
    return store.read("adjusted_prices").select(*ADJ_COLS)


def merge_partial(spark, folder, since="2025-11-17"):
    rows = adjustment_factors(spark, folder).filter(F.col("date") >= F.lit(since).cast("date"))
    store = _store(spark, folder, "merge_partial")
    adj_plans._merge_partial_into(store, rows, F.lit(as_timestamp(RUN_AT)))
    return store.read("adjusted_prices").select(*ADJ_COLS)


def merge_overwrite(spark, folder, first="2025-11-17", last="2025-11-28"):
    rows = wide_plans.close_rows_for_range(_t(spark, folder, "daily_bars"),
                                           _t(spark, folder, "universe"), first, last)
    return wide_plans.overwrite_dates(_store(spark, folder, "merge_overwrite"), rows)


# ------------------------------------------------------------------ wide prices

def wide_backfill(spark, folder, as_of=AS_OF, start=None):
    table, _ = wide_plans.wide_backfill(_store(spark, folder, "wide_backfill"),
                                        _t(spark, folder, "daily_bars"),
                                        _t(spark, folder, "universe"), as_of, start)
    return table


def wide_initial_load(spark, folder, as_of=AS_OF):
    table, _ = wide_plans.wide_initial_load(_store(spark, folder, "wide_initial_load"),
                                            _t(spark, folder, "daily_bars"),
                                            _t(spark, folder, "universe"), as_of)
    return table


def wide_live_upsert(spark, folder, at="2025-11-28 21:00:00", run_date=AS_OF):
    rows, _ = wide_plans.wide_live_upsert(_store(spark, folder, "wide_live_upsert"),
                                          _t(spark, folder, "daily_bars"),
                                          _t(spark, folder, "universe"), at, run_date)
    return rows


def wide_from_bars(spark, folder, limit_days=None):
    table, _ = wide_plans.wide_from_bars(_store(spark, folder, "wide_from_bars"),
                                         _t(spark, folder, "bars"), _t(spark, folder, "universe"),
                                         limit_days)
    return table


def wide_gap_fill(spark, folder, as_of=AS_OF, days_back: int = 30):
    rows, _ = wide_plans.wide_gap_fill(_store(spark, folder, "wide_gap_fill"),
                                       _t(spark, folder, "daily_bars"),
                                       _t(spark, folder, "universe"), as_of, days_back)
    return rows


def latest_price_asof(spark, folder, as_of=AS_OF):
    uni = load_universe(_t(spark, folder, "universe"))
    return analytics.latest_price_asof(_t(spark, folder, "daily_bars"), uni, as_of)


def ingest_coverage(spark, folder, at="2025-11-28 21:00:00"):
    uni = load_universe(_t(spark, folder, "universe"))
    download = feeds.download_at(_t(spark, folder, "daily_bars"), at)
    return reports.coverage(download, uni)


def pivot_wide(spark, folder, field: str = "close"):
    uni = load_universe(_t(spark, folder, "universe"))
    return reshape.pivot_wide(_t(spark, folder, "prices"), uni, field)


def unpivot_long(spark, folder):
    return reshape.unpivot_long(pivot_wide(spark, folder, "close"))


def recent_closes(spark, folder, symbols=None, n: int = 252):
    return analytics.recent_closes(_t(spark, folder, "prices"), symbols, n)


def rebase_100(spark, folder, symbols=None, n: int = 252):
    return analytics.rebase_100(_t(spark, folder, "prices"), symbols, n)


def daily_range(spark, folder, symbol=None, n: int = 60):
    """High minus low of one symbol (default: the first listed symbol with stored prices)."""
    prices = _t(spark, folder, "prices")
    sym = symbol
    if sym is None:
        stored = prices.select(F.col("symbol").alias("column_name")).distinct()
        row = (load_universe(_t(spark, folder, "universe")).join(stored, "column_name")
               .orderBy("ordinal").select("column_name").first())
        sym = row[0] if row is not None else _first_listed(spark, folder, "column_name")
    return analytics.daily_range(prices, sym, n)


def table_stats(spark, folder):
    return reports.table_stats(_t(spark, folder, "prices"), _t(spark, folder, "adjusted_prices"))


def integrity_check(spark, folder):
    return reports.integrity_check(*[_t(spark, folder, n) for n in (
        "securities", "adjusted_prices", "prices", "bars", "files_processed")])


def history_guard(spark, folder, mode: str = "live", as_of=AS_OF):
    return analytics.history_guard(_t(spark, folder, "daily_bars"), mode, as_of)


def daily_bars_scan(spark, folder, symbols=None, as_of=AS_OF, period="1y"):
    return feeds.daily_bars_scan(_t(spark, folder, "daily_bars"), symbols, as_of, period)


def interval_bars_scan(spark, folder, symbols=None, interval="1m",
                       as_of="2025-11-28 23:59:59", period_days: int = 1):
    return feeds.interval_bars_scan(_t(spark, folder, "interval_bars"), symbols, interval,
                                    as_of, period_days)


# ------------------------------------------------------------------ run reports

def live_price_runs(spark, folder):
    """The log of live price runs, kept in the store's ``price_runs``."""
    store = _store(spark, folder, "live_price_runs")
    runs = reports.price_runs(*[_t(spark, folder, n) for n in ("daily_bars", "universe", "securities")])
    store.replace_groups("price_runs", runs, ["polled_at", "table_name"])
    return store.read("price_runs")


def live_bar_runs(spark, folder):
    """The log of bar polls, kept in the store's ``bar_runs``."""
    store = _store(spark, folder, "live_bar_runs")
    runs = bar_ops.poll_log(bar_ops.counted_polls(_t(spark, folder, "interval_bars")), store.read("bars"))
    store.replace_groups("bar_runs", runs, ["symbol", "interval", "polled_at"])
    return store.read("bar_runs")


def slope_table_stats(spark, folder, lookbacks=slope_ops.LOOKBACKS):
    """What the slope table holds per lookback after the backfill."""
    store = _store(spark, folder, "slope_table_stats")
    slope_plans.slope_backfill(store, lookbacks)
    return reports.slope_table_stats(store.read("slopes"), lookbacks)


def newest_wide_row(spark, folder, symbols=None):
    return analytics.newest_wide_row(_t(spark, folder, "prices"), symbols)


def performance_summary(spark, folder, n: int = 252):
    return analytics.performance_summary(_t(spark, folder, "adjusted_prices"), _t(spark, folder, "securities"), n)


def market_beta(spark, folder, market: str = "^GSPC", days: int = 252):
    return returns.market_beta(_t(spark, folder, "adjusted_prices"), _t(spark, folder, "securities"), market, days)


def sector_performance(spark, folder):
    return returns.sector_performance(_t(spark, folder, "adjusted_prices"), _t(spark, folder, "securities"),
                                      load_universe(_t(spark, folder, "universe")), _t(spark, folder, "workbook_rows"))


def similar_securities(spark, folder, days: int = 252, most: int = 10):
    return returns.similar_securities(_t(spark, folder, "adjusted_prices"), _t(spark, folder, "securities"), days, most)


def security_screen(spark, folder):
    return screen.security_screen(_t(spark, folder, "adjusted_prices"), _t(spark, folder, "securities"),
                                  load_universe(_t(spark, folder, "universe")), _t(spark, folder, "workbook_rows"))


def close_reconciliation(spark, folder, threshold: str = "0.01"):
    return reports.close_reconciliation(
        _t(spark, folder, "daily_bars"), load_universe(_t(spark, folder, "universe")),
        *[_t(spark, folder, n) for n in ("securities", "prices", "adjusted_prices")], threshold)


def load_runs(spark, folder, as_of=AS_OF):
    """The log of batch loads, kept in the store's ``load_runs``."""
    tables = [_t(spark, folder, n) for n in ("universe", "profiles", "daily_bars", "interval_bars")]
    return load_log.load_runs(_store(spark, folder, "load_runs"), *tables, as_of)


def trend_reversals(spark, folder):
    return slope_ops.trend_reversals(rolling_slope(spark, folder))


def price_revisions(spark, folder):
    return revisions.price_revisions(_t(spark, folder, "daily_bars"))


def rejected_input(spark, folder):
    """The quarantine, kept in the store's ``rejected_input``."""
    store = _store(spark, folder, "rejected_input")
    tables = [_t(spark, folder, n) for n in ("daily_bars", "interval_bars", "workbook_rows", "securities")]
    return store.overwrite("rejected_input", revisions.rejected_input(*tables))


# ------------------------------------------------------------------ routines

def slope_table_after_update(spark, folder):
    return routines.slope_table_after_update(_store(spark, folder, "slope_table_after_update"))


def first_setup_run(spark, folder, as_of=AS_OF):
    """The first setup of a new, empty store from the landed inputs alone."""
    store = Warehouse(spark, scratch_folder(spark, "first_setup_run"))
    tables = [_t(spark, folder, n) for n in ("universe", "profiles", "daily_bars")]
    return routines.first_setup(store, *tables, as_of, run_at=RUN_AT)


def weekly_refresh_run(spark, folder, as_of=AS_OF):
    store = _store(spark, folder, "weekly_refresh_run")
    return routines.weekly_refresh(store, _t(spark, folder, "daily_bars"), as_of, run_at=RUN_AT)


def day_end_run(spark, folder, at="2025-11-28 21:00:00"):
    store = _store(spark, folder, "day_end_run")
    return routines.day_end(store, _t(spark, folder, "daily_bars"), _t(spark, folder, "universe"), at, run_at=RUN_AT)


# ------------------------------------------------------------------ gaps

def proxy_calendar(spark, folder, as_of=AS_OF, days_back: int = 30, proxy="SPY"):
    return cal_ops.proxy_calendar(_t(spark, folder, "daily_bars"), as_of, days_back, proxy)


def missing_dates(spark, folder, as_of=AS_OF, days_back: int = 30):
    return gaps.missing_dates(_t(spark, folder, "daily_bars"), _t(spark, folder, "prices"),
                              _t(spark, folder, "adjusted_prices"), as_of, days_back)


def rows_for_missing_dates(spark, folder, as_of=AS_OF):
    missing = missing_dates(spark, folder, as_of)
    return gaps.rows_for_missing_dates(_t(spark, folder, "daily_bars"), missing, as_of)


def gap_report(spark, folder, as_of=AS_OF, days_back: int = 30):
    return gaps.gap_report(_t(spark, folder, "daily_bars"), _t(spark, folder, "universe"),
                           _t(spark, folder, "prices"), _t(spark, folder, "adjusted_prices"),
                           _t(spark, folder, "securities"), as_of, days_back)


# ------------------------------------------------------------------ bars

def bars_normalize(spark, folder):
    return bar_ops.bars_normalize(_t(spark, folder, "interval_bars"))


def market_hours_filter(spark, folder):
    return bar_ops.market_hours_filter(_t(spark, folder, "interval_bars")).select(
        "symbol", "interval", "ts", "close", "polled_at")


def append_after_watermark(spark, folder):
    return bar_ops.append_after_watermark(_t(spark, folder, "interval_bars"),
                                          _t(spark, folder, "bars"))


def bars_ingest(spark, folder):
    table, _ = bar_plans.bars_ingest(_store(spark, folder, "bars_ingest"),
                                     _t(spark, folder, "interval_bars"),
                                     _t(spark, folder, "universe"),
                                     _t(spark, folder, "workbook_rows"))
    return table


def half_hour_bars(spark, folder):
    """Half-hour bars of all stored bars and those that the polls add."""
    bars = _t(spark, folder, "bars").select(*bar_ops.BAR_COLUMNS)
    return bar_ops.half_hour_bars(bars.unionByName(append_after_watermark(spark, folder).select(*bar_ops.BAR_COLUMNS)))


def bar_metadata(spark, folder):
    store = _store(spark, folder, "bar_metadata")
    meta = bar_ops.bar_metadata(_t(spark, folder, "interval_bars"), _t(spark, folder, "universe"),
                                _t(spark, folder, "workbook_rows"))
    bar_plans.upsert_bar_metadata(store, meta)
    return store.read("names").join(store.read("sources"), "symbol", "full_outer")


def display_names(spark, folder):
    return bar_ops.display_names(_t(spark, folder, "universe"), _t(spark, folder, "workbook_rows"))


def daily_last_close(spark, folder, limit_days=None):
    return bar_ops.daily_last_close(_t(spark, folder, "bars"), limit_days)


def union_symbol_tables(spark, folder):
    rows, _ = bar_ops.union_symbol_tables(_t(spark, folder, "bars"), _t(spark, folder, "universe"))
    return rows


def date_windows(spark, folder):
    return bar_ops.date_windows(_t(spark, folder, "interval_bars"))


# ------------------------------------------------------------------ snapshots

def membership_changes(spark, folder):
    return snap.membership_changes(_t(spark, folder, "workbook_rows"))


def workbook_scan(spark, folder):
    return snap.workbook_scan(_t(spark, folder, "workbook_rows")).select(
        "filename", "modified_at", F.col("row_no").cast("int"), "ticker")


def snapshot_date(spark, folder):
    return snap.snapshot_dates(_t(spark, folder, "workbook_rows"))


def coerce_numeric(spark, folder):
    return snap.numeric_texts(_t(spark, folder, "workbook_rows"))


def membership_flags(spark, folder):
    return snap.membership_flags(_t(spark, folder, "workbook_rows"))


def snapshot_normalize(spark, folder):
    return snap.snapshot_normalize(_t(spark, folder, "workbook_rows")).select(
        "filename", "row_no", "date", "ticker", "isin", "name", "in_sp500", "in_dji",
        "in_nasdaq100", "market_cap", "pe", "pb")


def unprocessed_files(spark, folder):
    return snap.unprocessed_files(_t(spark, folder, "workbook_rows"),
                                  _t(spark, folder, "files_processed")).orderBy("filename")


def snapshot_ingest(spark, folder):
    rows, _, _ = snap_plans.snapshot_ingest(_store(spark, folder, "snapshot_ingest"),
                                            _t(spark, folder, "workbook_rows"), RUN_AT)
    return rows


# ------------------------------------------------------------------ SQL, sinks, JDBC

ANALYST_SQL = """
SELECT s.yf_ticker, count(*) AS days, min(a.date) AS first_date, max(a.date) AS last_date,
       max(a.adj_close) AS max_adj_close
FROM adjusted_prices a JOIN securities s ON a.security_id = s.security_id
WHERE a.date BETWEEN :start AND :end AND s.is_active = :active
GROUP BY s.yf_ticker
"""


def sql_query(spark, folder, text: str = ANALYST_SQL, args=None):
    tables = {n: _t(spark, folder, n) for n in ("prices", "adjusted_prices", "securities", "bars")}
    bound = args if args is not None else {
        "start": dt.date(2025, 1, 1), "end": dt.date.fromisoformat(AS_OF), "active": True}
    return run_sql(spark, tables, text, bound)


def table_sink(spark, folder):
    store = Warehouse(spark, scratch_folder(spark, "table_sink"))
    tables = {n: _t(spark, folder, n) for n in ("prices", "adjusted_prices", "securities", "bars")}
    return sink_tables(store, tables)


def jdbc_roundtrip(spark, folder, url: str | None = None):
    """Write securities and adjusted prices over JDBC and read a join back.

    Without a URL an in-memory embedded Derby database is used; it lives in
    the Spark driver JVM, so it serves single-process sessions only.
    """
    target = url or f"jdbc:derby:memory:marketlake_{uuid.uuid4().hex[:8]};create=true"
    securities = _t(spark, folder, "securities").select(
        "security_id", "yf_ticker", "column_name", "company_name", "is_active")
    adjusted = _t(spark, folder, "adjusted_prices").select(*ADJ_COLS)
    jdbc.write_table(securities, target, "SECURITIES")
    jdbc.write_table(adjusted, target, "ADJUSTED_PRICES")
    return jdbc.read_query(
        spark, target,
        'SELECT s."yf_ticker", a."date", a."adj_close", a."volume" FROM ADJUSTED_PRICES a '
        'JOIN SECURITIES s ON a."security_id" = s."security_id"')
