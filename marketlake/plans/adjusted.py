"""Adjusted-price pipelines: backfill, latest-day upsert, factor refresh, gap fill."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, as_timestamp
from marketlake.operators import adjusted as adj_ops
from marketlake.operators import merge as merge_ops
from marketlake.operators.calendar import missing_days, proxy_calendar, require_calendar
from marketlake.operators.master import securities_merge
from marketlake.operators.reports import table_stats_adjusted
from marketlake.schemas import ADJUSTED_PRICES
from marketlake.sources.feeds import daily_feed, download_at
from marketlake.sources.warehouse import Warehouse

KEYS = list(ADJUSTED_PRICES.key)
UPDATED = ["adj_factor", "adj_close", "volume"]


def _now(run_at) -> Column:
    return F.lit(as_timestamp(run_at)) if run_at is not None else F.current_timestamp()


def year_of_rows(daily_bars: DataFrame, securities: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Adjusted rows for [as_of - months, as_of] from polls known by the end of as_of."""
    day = as_date(as_of)
    feed = daily_feed(daily_bars, as_of=day).filter(
        (F.col("date") >= F.add_months(F.lit(day), -months)) & (F.col("date") <= F.lit(day)))
    return adj_ops.adjustment_factors(feed, securities)


def _stamped(rows: DataFrame, now: Column) -> DataFrame:
    return rows.withColumn("created_at", now).withColumn("updated_at", now)


def adjusted_backfill(store: Warehouse, daily_bars: DataFrame, as_of="2025-11-28",
                      months: int = 12, run_at=None) -> tuple[DataFrame, DataFrame]:
    """Insert-only load of a year of adjusted rows, today included.

    Returns (inserted rows, report with attempted, inserted, first and last date).
    """
    rows = year_of_rows(daily_bars, store.read("securities"), as_of, months)
    target = store.read("adjusted_prices")
    new = _stamped(merge_ops.insert_only(target, rows, KEYS), _now(run_at))
    written = store.append("adjusted_prices", new)
    attempted = rows.count()
    report = written.agg(F.lit(attempted).cast("long").alias("attempted"),
                         F.count("*").alias("inserted"),
                         F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return written.select(*adj_ops.ADJUSTED_COLUMNS), report


def _merge_partial_into(store: Warehouse, rows: DataFrame, now: Column) -> DataFrame:
    """Partial upsert of ``rows`` into the months they touch; returns those months' new rows."""
    source = _stamped(rows, now)
    target = store.partitions_of("adjusted_prices", source)
    merged = merge_ops.merge_partial(target, source.select(*target.columns), KEYS, UPDATED,
                                     updated_at=now)
    return store.replace_partitions("adjusted_prices", merged)


def adjusted_latest_upsert(store: Warehouse, daily_bars: DataFrame,
                           at="2025-11-28 20:58:00", run_at=None) -> tuple[DataFrame, DataFrame]:
    """Upsert the newest day of the download seen at ``at``.

    Existing rows get the new factor, adjusted close and volume but keep
    their first raw close.  Returns (rows of the newest day after the run,
    report of fetched, failed and success rate over the master's symbols).
    """
    securities = store.read("securities")
    day_rows = adj_ops.latest_day_slice(download_at(daily_bars, at))
    rows = adj_ops.adjustment_factors(day_rows, securities)
    newest = day_rows.agg(F.max("date").alias("date"))
    _merge_partial_into(store, rows, _now(run_at))
    # Read back, since stored rows of the day count even if nothing was merged.
    result = store.partitions_of("adjusted_prices", newest).join(F.broadcast(newest), "date", "left_semi")
    listed = securities.select(F.col("yf_ticker").alias("symbol")).distinct()
    fetched = rows.select("security_id").distinct().count()
    total = listed.count()
    report = store.spark.createDataFrame(
        [(fetched, total - fetched, round(100.0 * fetched / total, 2) if total else None)],
        "fetched long, failed long, success_rate double")
    return result.select(*adj_ops.ADJUSTED_COLUMNS), report


def log_corporate_actions(store: Warehouse, adjusted: DataFrame, threshold: float = 0.01,
                          run_at=None) -> DataFrame:
    """Insert actions not yet logged for their (security_id, action_date)."""
    now = _now(run_at)
    actions = adj_ops.corporate_actions(adjusted, threshold)
    logged = store.read("corporate_actions")
    new = merge_ops.insert_only(logged, actions, ["security_id", "action_date"])
    return store.append("corporate_actions",
                        new.withColumn("detected_at", now).withColumn("created_at", now))


def adjusted_refresh(store: Warehouse, daily_bars: DataFrame, as_of="2025-11-28",
                     months: int = 12, threshold: float = 0.01,
                     run_at=None) -> tuple[DataFrame, DataFrame]:
    """Restate a year of factors, insert absent rows, then log corporate actions.

    Returns (full new adjusted table, report of updated, inserted and actions logged).
    """
    securities = store.read("securities")
    rows = year_of_rows(daily_bars, securities, as_of, months)
    before = store.read("adjusted_prices").select(*KEYS)
    stats = (rows.join(before.withColumn("_old", F.lit(True)), KEYS, "left")
             .agg(F.count_if(F.col("_old").isNotNull()).alias("updated"),
                  F.count_if(F.col("_old").isNull()).alias("inserted"))).first()
    _merge_partial_into(store, rows, _now(run_at))
    table = store.read("adjusted_prices")
    logged = log_corporate_actions(store, table, threshold, run_at)
    report = store.spark.createDataFrame(
        [(int(stats["updated"]), int(stats["inserted"]), logged.count())],
        "updated long, inserted long, actions_logged long")
    return table.select(*adj_ops.ADJUSTED_COLUMNS), report


def adjusted_gap_fill(store: Warehouse, daily_bars: DataFrame, as_of="2025-11-28",
                      days_back: int = 30, proxy: str = "SPY",
                      run_at=None) -> tuple[DataFrame, DataFrame]:
    """Insert feed rows for expected trading days the adjusted table lacks entirely.

    Returns (inserted rows, report of missing days and security-days filled).
    """
    expected = require_calendar(proxy_calendar(daily_bars, as_of, days_back, proxy))
    target = store.read("adjusted_prices")
    missing = missing_days(expected, target).checkpoint(eager=True)
    feed = daily_feed(daily_bars, as_of=as_of).join(F.broadcast(missing), "date", "left_semi")
    rows = adj_ops.adjustment_factors(feed, store.read("securities"))
    new = _stamped(merge_ops.insert_only(target, rows, KEYS), _now(run_at))
    written = store.append("adjusted_prices", new)
    report = store.spark.createDataFrame(
        [(missing.count(), written.count())], "missing_days long, filled long")
    return written.select(*adj_ops.ADJUSTED_COLUMNS), report


def adjusted_initial_load(store: Warehouse, universe: DataFrame, profiles: DataFrame,
                          daily_bars: DataFrame, as_of="2025-11-28",
                          run_at=None) -> tuple[DataFrame, DataFrame]:
    """Create the tables if absent, rebuild the master, backfill a year, verify.

    Returns (full adjusted table afterwards, verification counts per table).
    """
    for name in ("securities", "adjusted_prices", "corporate_actions"):
        store.create_if_absent(name)
    master, _ = securities_merge(universe, profiles, store.read("securities"), _now(run_at))
    store.overwrite("securities", master)
    adjusted_backfill(store, daily_bars, as_of, run_at=run_at)
    table = store.read("adjusted_prices")
    return table.select(*adj_ops.ADJUSTED_COLUMNS), table_stats_adjusted(table)


