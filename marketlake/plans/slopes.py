"""Slope table upkeep: full backfill, newest-date update and gap fill.

The slope table is long: (lookback, date, security_id, slope), partitioned
by lookback and month, with slopes stored as DECIMAL(18,10).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date
from marketlake.operators import slopes as slope_ops
from marketlake.operators.calendar import calendar_bounds, trading_calendar
from marketlake.sources.warehouse import Warehouse

SLOPE_COLUMNS = ["lookback", "date", "security_id", "slope"]


def stored_form(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slope", F.round(F.col("slope"), 10).try_cast("decimal(18,10)"))


def replace_slope_dates(store: Warehouse, rows: DataFrame) -> None:
    """Replace whole (lookback, date) groups of the slope table with ``rows``."""
    store.replace_groups("slopes", stored_form(rows), ["lookback", "date"])


def slope_backfill(store: Warehouse, lookbacks=slope_ops.LOOKBACKS) -> tuple[DataFrame, DataFrame]:
    """Compact-mode slopes for every date past warm-up and every lookback.

    Lookbacks longer than the calendar write nothing and keep stored rows.
    Returns (rows written with double slopes, verification per lookback).
    """
    adjusted, securities = store.read("adjusted_prices"), store.read("securities")
    rows = slope_ops.rolling_slope(adjusted, securities, lookbacks, "compact")
    rows = rows.checkpoint(eager=True)
    replace_slope_dates(store, rows)
    stored = store.read("slopes")
    verify = (stored.groupBy("lookback").agg(F.count("*").alias("rows"),
                                             F.min("date").alias("first_date"),
                                             F.max("date").alias("last_date")))
    return rows.select(*SLOPE_COLUMNS), verify


def slope_status(adjusted: DataFrame, lookbacks=slope_ops.LOOKBACKS) -> DataFrame:
    """Per lookback: 'success' when the calendar holds at least N days, else 'skipped'."""
    n_days, last = calendar_bounds(trading_calendar(adjusted))
    spark = adjusted.sparkSession
    rows = [(int(n), "success" if n_days >= n else "skipped", int(n_days), last)
            for n in lookbacks]
    return spark.createDataFrame(rows, "lookback int, status string, calendar_days long, "
                                       "target_date date")


def slope_latest_update(store: Warehouse,
                        lookbacks=slope_ops.LOOKBACKS) -> tuple[DataFrame, DataFrame]:
    """Positional slopes of every lookback for the newest stored date.

    Only the last ``max(lookbacks)`` trading days are read.  Returns (rows
    of the target date, status per lookback).
    """
    adjusted, securities = store.read("adjusted_prices"), store.read("securities")
    cal = trading_calendar(adjusted).checkpoint(eager=True)
    n_days, _ = calendar_bounds(cal)
    runnable = [n for n in lookbacks if n_days >= n]
    status = slope_status(adjusted, lookbacks)
    if not runnable:
        empty = store.spark.createDataFrame([], "lookback int, date date, security_id bigint, "
                                                "slope double")
        return empty, status
    wide = slope_ops.rolling_slopes(adjusted, securities, runnable, "positional",
                                    first_output_idx=n_days - 1, calendar=cal,
                                    calendar_size=n_days)
    rows = slope_ops.to_long(wide, runnable).checkpoint(eager=True)
    replace_slope_dates(store, rows)
    return rows.select(*SLOPE_COLUMNS), status


def missing_slope_dates(adjusted: DataFrame, slopes: DataFrame, as_of="2025-11-28",
                        days_back: int = 30, lookbacks=slope_ops.LOOKBACKS) -> DataFrame:
    """Per lookback, recent calendar days past warm-up with no stored slope row."""
    cal = trading_calendar(adjusted)
    recent = cal.filter(F.col("date") >= F.lit(as_date(as_of) - dt.timedelta(days=days_back)))
    pairs = (recent.withColumn("lookback", F.explode(F.array(*[F.lit(int(n)) for n in lookbacks])))
             .filter(F.col("day_idx") >= F.col("lookback") - 1))
    have = slopes.select(F.col("lookback").cast("int"), "date").distinct()
    return pairs.join(have, ["lookback", "date"], "left_anti").select(
        F.col("lookback").cast("int"), "date", "day_idx")


def slope_gap_fill(store: Warehouse, as_of="2025-11-28", days_back: int = 30,
                   lookbacks=slope_ops.LOOKBACKS) -> tuple[DataFrame, DataFrame]:
    """Positional slopes for missing recent (lookback, date) pairs only.

    Run after the adjusted gap fill.  Returns (rows added, report of missing
    and filled dates per lookback).
    """
    adjusted, securities = store.read("adjusted_prices"), store.read("securities")
    missing = missing_slope_dates(adjusted, store.read("slopes"), as_of, days_back,
                                  lookbacks).checkpoint(eager=True)
    first = missing.agg(F.min("day_idx")).first()[0]
    if first is None:
        empty = store.spark.createDataFrame([], "lookback int, date date, security_id bigint, "
                                                "slope double")
        report = store.spark.createDataFrame([], "lookback int, missing long, filled long")
        return empty, report
    wanted = sorted({r["lookback"] for r in missing.select("lookback").distinct().collect()})
    wide = slope_ops.rolling_slopes(adjusted, securities, wanted, "positional",
                                    first_output_idx=int(first))
    rows = (slope_ops.to_long(wide, wanted)
            .join(F.broadcast(missing.select("lookback", "date")), ["lookback", "date"],
                  "left_semi")
            .checkpoint(eager=True))
    store.append("slopes", stored_form(rows))
    report = (missing.groupBy("lookback").agg(F.count("*").alias("missing"))
              .join(rows.groupBy("lookback").agg(F.count_distinct("date").alias("filled")),
                    "lookback", "left").fillna(0, ["filled"]))
    return rows.select(*SLOPE_COLUMNS), report
