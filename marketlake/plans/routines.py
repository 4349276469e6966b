"""Whole routines: several loads in order, each on the tables its predecessors left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_timestamp
from marketlake.operators import slopes as slope_ops
from marketlake.operators.master import active_securities
from marketlake.operators.reshape import universe_grid
from marketlake.plans import adjusted as adj_plans
from marketlake.plans import slopes as slope_plans
from marketlake.plans import wide as wide_plans
from marketlake.schemas import STORED_TABLES
from marketlake.sources.universe import universe_load
from marketlake.sources.warehouse import Warehouse

SHEET_LOOKBACKS = (20, 50, 200)
SLOPE_KEY = ["lookback", "date", "security_id"]


def slope_table_after_update(store: Warehouse) -> DataFrame:
    """The stored slopes after the historical backfill and the update of the newest date."""
    slope_plans.slope_backfill(store)
    slope_plans.slope_latest_update(store)
    return store.read("slopes").withColumn("slope", F.col("slope").cast("double"))


def weekly_refresh(store: Warehouse, daily_bars: DataFrame, as_of="2025-11-28", run_at=None) -> DataFrame:
    """Restate a year of factors, log corporate actions, then recompute every slope.

    Returns each slope beside the one that the closes before the run give. What
    the run changed is kept in the store's ``refresh_runs``, one row per day.
    """
    before = slope_ops.rolling_slope(store.read("adjusted_prices"), store.read("securities"), gaps="compact")
    before = before.withColumnRenamed("slope", "previous_slope").checkpoint()  # the refresh replaces its input
    _, report = adj_plans.adjusted_refresh(store, daily_bars, as_of, run_at=run_at)
    slopes, _ = slope_plans.slope_backfill(store)
    store.replace_groups("refresh_runs", report.select(
        F.lit(as_of).cast("date").alias("as_of"), "*", F.lit(slopes.count()).alias("slopes")), ["as_of"])
    return slopes.join(before, SLOPE_KEY, "left").select(*SLOPE_KEY, "slope", "previous_slope")


def day_end(store: Warehouse, daily_bars: DataFrame, universe: DataFrame, at="2025-11-28 21:00:00", run_at=None) -> DataFrame:
    """Write the day's prices, repair recent gaps, store the newest slopes and return the market sheet.

    The sheet has one row per active security for the newest stored day; values
    that the day lacks are NULL. A second run changes no value.
    """
    as_of = as_timestamp(at).date()
    wide_plans.wide_live_upsert(store, daily_bars, universe, at, run_date=as_of)
    adj_plans.adjusted_latest_upsert(store, daily_bars, at, run_at=run_at)
    wide_plans.wide_gap_fill(store, daily_bars, universe, as_of)
    adj_plans.adjusted_gap_fill(store, daily_bars, as_of, run_at=run_at)
    slopes, _ = slope_plans.slope_latest_update(store)

    adjusted = store.read("adjusted_prices")
    day = adjusted.agg(F.max("date")).first()[0]
    on_day = F.col("date") == F.lit(day).cast("date")
    trends = slopes.where(on_day).groupBy("security_id").agg(
        *[F.max(F.when(F.col("lookback") == n, F.col("slope"))).alias(f"slope_{n}") for n in SHEET_LOOKBACKS])
    prices = store.read("prices").where(on_day).groupBy(F.col("symbol").alias("column_name")).agg(
        *[F.max(F.when(F.col("field") == field, F.col("value"))).alias(field) for field in wide_plans.FIELDS])
    names = universe_load(universe).groupBy("yf_ticker").agg(F.min_by("column_name", "ordinal").alias("column_name"))
    listed = active_securities(store.read("securities")).select("security_id", "yf_ticker")
    return (listed.join(names, "yf_ticker", "left").join(prices, "column_name", "left")
            .join(adjusted.where(on_day).drop("date"), "security_id", "left").join(trends, "security_id", "left")
            .select("security_id", "yf_ticker", F.lit(day).cast("date").alias("date"), "close", "high", "low", "adj_close",
                    "adj_factor", "volume", *[f"slope_{n}" for n in SHEET_LOOKBACKS]))


def require_loaded(store: Warehouse, name: str, expected: DataFrame) -> None:
    """Fail unless the stored table has as many rows as ``expected``, over the same dates."""
    found, wanted = (tuple(rows.agg(F.count("*"), F.min("date"), F.max("date")).first()) for rows in (store.read(name), expected))
    if found != wanted:
        raise RuntimeError(f"{name} holds (rows, first date, last date) {found} instead of {wanted}")


def first_setup(store: Warehouse, universe: DataFrame, profiles: DataFrame, daily_bars: DataFrame, as_of="2025-11-28",
                run_at=None) -> DataFrame:
    """Set up an empty store: master, a year of prices and every slope, ready for daily use.

    Each table is checked after its load. Returns one row per security and date
    with an adjusted price or a row in the close, high or low table; what the day
    lacks is NULL. A second run changes no value.
    """
    for name in STORED_TABLES:
        store.create_if_absent(name)
    prices, _ = wide_plans.wide_initial_load(store, daily_bars, universe, as_of)
    adj_plans.adjusted_initial_load(store, universe, profiles, daily_bars, as_of, run_at=run_at)
    slopes, _ = slope_plans.slope_backfill(store)
    uni, securities = universe_load(universe), store.read("securities")
    days = wide_plans.backfill_feed(daily_bars, uni, as_of).select("date").distinct()
    fields = F.explode(F.array(*[F.lit(field) for field in wide_plans.FIELDS])).alias("field")
    require_loaded(store, "prices", universe_grid(days.select("date", fields), uni))
    require_loaded(store, "adjusted_prices", adj_plans.year_of_rows(daily_bars, securities, as_of))
    require_loaded(store, "slopes", slopes)

    by_field = [F.max(F.when(F.col("field") == field, F.col("value"))).alias(field) for field in wide_plans.FIELDS]
    names = securities.select("security_id", "yf_ticker", "column_name")
    wide = prices.groupBy(F.col("symbol").alias("column_name"), "date").agg(*by_field).join(
        names.select("security_id", "column_name"), "column_name").drop("column_name")
    trends = slopes.where(F.col("lookback").isin(*SHEET_LOOKBACKS)).groupBy("security_id", "date").agg(
        *[F.max(F.when(F.col("lookback") == n, F.col("slope"))).alias(f"slope_{n}") for n in SHEET_LOOKBACKS])
    adjusted = store.read("adjusted_prices").select(*adj_plans.adj_ops.ADJUSTED_COLUMNS)
    key = ["security_id", "date"]
    return wide.join(adjusted, key, "full_outer").join(trends, key, "left").join(names, "security_id").select(
        *key, "yf_ticker", "column_name", *wide_plans.FIELDS, "raw_close", "adj_factor", "adj_close", "volume",
        *[f"slope_{n}" for n in SHEET_LOOKBACKS])
