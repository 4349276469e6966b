"""Missing trading days: detection, reporting and the daily repair job.

Expected days come from the proxy symbol's daily bars.  A day is missing
from a table only when the table has no row at all on it; one row (even
all-NULL) makes it present.  Repair is insert-only, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import adjusted as adj_ops
from marketlake.operators.calendar import missing_days, proxy_calendar, require_calendar
from marketlake.operators.merge import insert_only
from marketlake.operators.reports import WIDE_TABLES
from marketlake.operators.slopes import LOOKBACKS
from marketlake.plans import adjusted as adj_plans
from marketlake.plans import slopes as slope_plans
from marketlake.plans import wide as wide_plans
from marketlake.sources.feeds import daily_feed
from marketlake.sources.universe import universe_load
from marketlake.sources.warehouse import Warehouse

SUMMARY_SCHEMA = "family string, table_name string, missing long, filled long"


def missing_dates(daily_bars: DataFrame, prices: DataFrame, adjusted: DataFrame,
                  as_of="2025-11-28", days_back: int = 30, proxy: str = "SPY") -> DataFrame:
    """(table_name, date) for every expected day a stored price table lacks."""
    expected = require_calendar(proxy_calendar(daily_bars, as_of, days_back, proxy))
    expected = expected.checkpoint(eager=True)
    parts = []
    for table, field in WIDE_TABLES.items():
        present = prices.filter(F.col("field") == field)
        parts.append(missing_days(expected, present).select(F.lit(table).alias("table_name"),
                                                             "date"))
    parts.append(missing_days(expected, adjusted).select(F.lit("adjusted_prices").alias("table_name"),
                                                         "date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_for_missing_dates(daily_bars: DataFrame, missing: DataFrame,
                           as_of="2025-11-28") -> DataFrame:
    """Feed rows (all symbols, newest poll) dated on the adjusted table's missing days."""
    days = missing.filter(F.col("table_name") == "adjusted_prices").select("date")
    feed = daily_feed(daily_bars, as_of=as_of)
    return feed.join(F.broadcast(days), "date", "left_semi").select(
        "symbol", "date", "close", "adj_close", "volume")


def gap_report(daily_bars: DataFrame, universe: DataFrame, prices: DataFrame,
               adjusted: DataFrame, securities: DataFrame, as_of="2025-11-28",
               days_back: int = 30) -> DataFrame:
    """Missing and fillable days per table, per family and overall (a rollup)."""
    missing = missing_dates(daily_bars, prices, adjusted, as_of, days_back).checkpoint(eager=True)
    uni = universe_load(universe)
    feed = daily_feed(daily_bars, as_of=as_of)
    listed_days = wide_plans.listed_feed(feed, uni).select("date").distinct()
    wide = missing.filter(F.col("table_name") != "adjusted_prices")
    wide_counts = (wide.join(listed_days.withColumn("_fillable", F.lit(1)), "date", "left")
                   .groupBy("table_name").agg(F.count("*").alias("missing"),
                                              F.count("_fillable").alias("fillable")))
    adj_missing = missing.filter(F.col("table_name") == "adjusted_prices").select("date")
    adj_rows = adj_ops.adjustment_factors(
        feed.join(F.broadcast(adj_missing), "date", "left_semi"), securities)
    fill_adj = insert_only(adjusted, adj_rows, ["security_id", "date"]).count()
    adj_counts = adj_missing.agg(F.lit("adjusted_prices").alias("table_name"),
                                 F.count("*").alias("missing"),
                                 F.lit(fill_adj).cast("long").alias("fillable"))
    names = prices.sparkSession.createDataFrame(
        [(t, "wide") for t in WIDE_TABLES] + [("adjusted_prices", "adjusted")],
        "table_name string, family string")
    per_table = (names.join(wide_counts.unionByName(adj_counts), "table_name", "left")
                 .fillna(0, ["missing", "fillable"]))
    return per_table.rollup("family", "table_name").agg(
        F.sum("missing").cast("long").alias("missing"),
        F.sum("fillable").cast("long").alias("fillable"))


def summarize(rows: list[tuple[str, str, int, int]], spark) -> DataFrame:
    per_table = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return per_table.rollup("family", "table_name").agg(
        F.sum("missing").cast("long").alias("missing"),
        F.sum("filled").cast("long").alias("filled"))


def gap_repair_run(store: Warehouse, daily_bars: DataFrame, universe: DataFrame,
                   as_of="2025-11-28", days_back: int = 30,
                   lookbacks=LOOKBACKS) -> DataFrame:
    """Refill wide and adjusted prices, then slopes (after the adjusted fill),
    and summarise per table, family and overall the days missing before the
    run and the days (adjusted: security-days) filled."""
    spark = store.spark
    rows: list[tuple[str, str, int, int]] = []
    # Slope gaps as they stand before any fill (the adjusted fill adds days).
    slope_missing = {int(r["lookback"]): int(r["missing"]) for r in slope_plans.missing_slope_dates(
        store.read("adjusted_prices"), store.read("slopes"), as_of, days_back, lookbacks)
        .groupBy("lookback").agg(F.count("*").alias("missing")).collect()}
    _, wide_report = wide_plans.wide_gap_fill(store, daily_bars, universe, as_of, days_back)
    by_field = {r["field"]: r for r in wide_report.collect()}
    for table, field in WIDE_TABLES.items():
        r = by_field.get(field)
        rows.append(("wide", table, int(r["missing"]) if r else 0, int(r["filled"]) if r else 0))
    _, adj_report = adj_plans.adjusted_gap_fill(store, daily_bars, as_of, days_back)
    a = adj_report.first()
    rows.append(("adjusted", "adjusted_prices", int(a["missing_days"]), int(a["filled"])))
    _, slope_report = slope_plans.slope_gap_fill(store, as_of, days_back, lookbacks)
    by_lb = {int(r["lookback"]): r for r in slope_report.collect()}
    for n in lookbacks:
        r = by_lb.get(int(n))
        rows.append(("slope", f"slope_{n}", slope_missing.get(int(n), 0),
                     int(r["filled"]) if r else 0))
    return summarize(rows, spark)
