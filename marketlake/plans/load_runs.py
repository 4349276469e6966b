"""The log of batch loads: what each had to write, and what became of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators import bars as bar_ops
from marketlake.operators.reports import WIDE_TABLES
from marketlake.plans.adjusted import year_of_rows
from marketlake.plans.wide import backfill_feed
from marketlake.sources.universe import universe_load
from marketlake.sources.warehouse import Warehouse


def load_run(job: str, table_name: str, offered: DataFrame, stored: Column, updates: bool, day: Column | None = None,
             failed: Column | None = None) -> DataFrame:
    """One log row: ``stored`` tells which offered items the table had; a load updates these or leaves them alone."""
    day = F.lit(None).cast("date") if day is None else day
    counts = offered.agg(F.count("*").alias("offered"), F.count_if(~stored).alias("inserted"), F.count_if(stored).alias("known"),
                         F.lit(None).cast("long").alias("failed") if failed is None else F.count_if(failed).alias("failed"),
                         F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    none = F.lit(0).cast("long")
    return counts.select(F.lit(job).alias("job"), F.lit(table_name).alias("table_name"), "offered", "inserted",
                         (F.col("known") if updates else none).alias("updated"),
                         (none if updates else F.col("known")).alias("skipped"), "failed", "first_date", "last_date")


def marked(offered: DataFrame, stored: DataFrame, keys: list[str], name: str = "stored") -> DataFrame:
    """``offered`` with a flag that says whether ``stored`` has its keys."""
    known = stored.select(*keys).distinct().withColumn("_known", F.lit(True))
    return offered.join(known, keys, "left").withColumn(name, F.col("_known").isNotNull()).drop("_known")


def load_runs(store: Warehouse, universe: DataFrame, profiles: DataFrame, daily_bars: DataFrame, interval_bars: DataFrame,
              as_of="2025-11-28") -> DataFrame:
    """Log what each batch load does on the tables as they are stored, each by itself; kept in ``load_runs``.

    Items are symbols for the master, dates for the close, high and low tables,
    rows for adjusted prices, and polled bars. ``failed`` counts listed symbols
    without a profile. A load that is offered nothing has a row of zeros.
    """
    uni, securities = universe_load(universe), store.read("securities")
    flag, day = F.col("stored"), F.col("date")
    symbols = marked(uni.select("yf_ticker").distinct(), securities, ["yf_ticker"])
    symbols = marked(symbols, profiles.withColumnRenamed("symbol", "yf_ticker"), ["yf_ticker"], "profiled")
    runs = [load_run("securities_merge", "securities", symbols, flag, True, failed=~F.col("profiled"))]

    dates = backfill_feed(daily_bars, uni, as_of).select("date").distinct().checkpoint()  # a year of days
    prices = store.read("prices").select("field", "date").distinct().checkpoint()
    runs += [load_run("wide_backfill", table, marked(dates, prices.where(F.col("field") == field), ["date"]), flag, False, day)
             for table, field in WIDE_TABLES.items()]

    adjusted = marked(year_of_rows(daily_bars, securities, as_of).select("security_id", "date"),
                      store.read("adjusted_prices"), ["security_id", "date"]).checkpoint()
    runs += [load_run(job, "adjusted_prices", adjusted, flag, updates, day)
             for job, updates in (("adjusted_backfill", False), ("adjusted_refresh", True))]

    keys = ["symbol", "interval", "polled_at", "ts"]
    polled = bar_ops.bars_normalize(interval_bars).select(*keys).distinct()
    added = bar_ops.new_bars(interval_bars, store.read("bars"))
    runs.append(load_run("bars_ingest", "bars", marked(polled, added, keys, "added"), ~F.col("added"), False, F.to_date("ts")))
    return store.overwrite("load_runs", reduce(DataFrame.unionByName, runs))
