"""Long-form price table (field, date, symbol, value) for close, high and low.

A date in a wide table is one row with a cell per listed symbol; in the
long layout that is one row per (field, date, listed symbol), NULL where
the symbol had no price, so "this date exists" keeps its meaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, as_timestamp, start_of_day
from marketlake.operators.adjusted import round_price_column
from marketlake.operators.calendar import proxy_calendar, require_calendar
from marketlake.operators.reshape import universe_grid
from marketlake.sources.feeds import daily_feed, download_at, nan_as_null
from marketlake.sources.tables import typed_daily_bars
from marketlake.sources.universe import universe_load
from marketlake.sources.warehouse import Warehouse

FIELDS = ("close", "high", "low")
PRICE_COLUMNS = ["field", "date", "symbol", "value"]


def _field_value(field_col: str = "field") -> object:
    f = F.col(field_col)
    return (F.when(f == "close", F.col("close")).when(f == "high", F.col("high"))
            .when(f == "low", F.col("low")))


def listed_feed(feed: DataFrame, uni: DataFrame) -> DataFrame:
    """Feed rows of listed symbols, keyed by provider symbol."""
    return feed.join(uni.select(F.col("yf_ticker").alias("symbol")), "symbol", "left_semi")


def price_rows(field_dates: DataFrame, feed: DataFrame, uni: DataFrame,
               rounding=round_price_column) -> DataFrame:
    """One row per (field, date) key and listed symbol with the rounded value."""
    grid = universe_grid(field_dates.select("field", "date"), uni)
    vals = feed.select(F.col("symbol").alias("yf_ticker"), "date", "close", "high", "low")
    joined = grid.join(vals, ["yf_ticker", "date"], "left")
    return joined.select("field", "date", F.col("column_name").alias("symbol"),
                         rounding(_field_value()).alias("value"))


def backfill_feed(daily_bars: DataFrame, uni: DataFrame, as_of, start=None) -> DataFrame:
    """Listed feed rows dated ``start`` (default: a year before) to the day before ``as_of``, polled before that day."""
    day = as_date(as_of)
    first = F.lit(as_date(start)) if start is not None else F.add_months(F.lit(day), -12)
    feed = listed_feed(daily_feed(daily_bars, polled_until=start_of_day(day)), uni)
    return feed.filter((F.col("date") < F.lit(day)) & (F.col("date") >= first))


def wide_backfill(store: Warehouse, daily_bars: DataFrame, universe: DataFrame,
                  as_of="2025-11-28", start=None, fields=FIELDS) -> tuple[DataFrame, DataFrame]:
    """Load past dates, leaving every (field, date) that already exists untouched.

    Only polls before ``as_of`` 00:00 UTC count, and only dates in
    [start, as_of) are written.  Returns (full new price table, report of
    rows attempted and inserted per field).  One feed read serves all fields.
    """
    uni = universe_load(universe)
    feed = backfill_feed(daily_bars, uni, as_of, start).checkpoint(eager=True)
    cand = (feed.select("date").distinct()
            .withColumn("field", F.explode(F.array(*[F.lit(f) for f in fields]))))
    existing = store.read("prices").select("field", "date").distinct()
    todo = cand.join(existing, ["field", "date"], "left_anti")
    rows = price_rows(todo, feed, uni)
    written = store.append("prices", rows)
    attempted = cand.groupBy("field").agg(F.count("*").alias("dates_attempted"))
    inserted = written.groupBy("field").agg(F.count("*").alias("rows_inserted"),
                                            F.count_distinct("date").alias("dates_inserted"))
    report = attempted.join(inserted, "field", "left").fillna(0)
    return store.read("prices"), report


def wide_initial_load(store: Warehouse, daily_bars: DataFrame, universe: DataFrame,
                      as_of="2025-11-28") -> tuple[DataFrame, DataFrame]:
    """Create the price table if absent, backfill a year of each field, verify."""
    store.create_if_absent("prices")
    table, _ = wide_backfill(store, daily_bars, universe, as_of)
    verify = table.groupBy("field").agg(F.count("*").alias("rows"),
                                        F.min("date").alias("first_date"),
                                        F.max("date").alias("last_date"))
    return table, verify


def latest_values(download: DataFrame, uni: DataFrame, fields=FIELDS,
                  keys=()) -> DataFrame:
    """Per listed symbol and field: the value on the latest date where it is
    non-NULL, and that date; NULL for both when there is none.

    ``keys`` are extra grouping columns of ``download`` (one result per key
    value and listed symbol); without keys every listed symbol gets a row.
    """
    keys = list(keys)
    aggs = []
    for f in fields:
        when_set = F.when(F.col(f).isNotNull(), F.col("date"))
        aggs += [F.max_by(F.col(f), when_set).alias(f"{f}_value"), F.max(when_set).alias(f"{f}_date")]
    per_symbol = download.groupBy(*keys, "symbol").agg(*aggs).withColumnRenamed("symbol", "yf_ticker")
    if keys:
        base = universe_grid(download.select(*keys).distinct(), uni).select(*keys, "yf_ticker",
                                                                           "column_name")
    else:
        base = uni.select("yf_ticker", "column_name")
    keyed = base.join(per_symbol, [*keys, "yf_ticker"], "left")
    stacked = keyed.select(*keys, "column_name", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_value").alias("value"),
                 F.col(f"{f}_date").alias("source_date")) for f in fields])).alias("_v"))
    return stacked.select(*keys, "column_name", "_v.field", "_v.value", "_v.source_date")


def polls_as_of(polls: DataFrame, targets: DataFrame) -> DataFrame:
    """Each symbol's newest poll at or before each target time.

    ``targets`` has a row per target ``date``, its time ``at`` on that day, and
    ``yf_ticker``. On the day itself polls and targets meet by day. For all
    earlier days the last poll of each day is carried forward in order of time,
    so a symbol has one row per day there, however often it is polled.
    """
    polls = polls.select("symbol", F.to_date("polled_at").alias("date"), "polled_at")
    targets = targets.select(F.col("yf_ticker").alias("symbol"), "date", "at")
    same_day = (polls.join(targets, ["symbol", "date"]).where("polled_at <= at")
                .groupBy("symbol", "date").agg(F.max("polled_at").alias("today")))
    last_of_day = polls.groupBy("symbol", "date").agg(F.max("polled_at").alias("polled_at"))
    by_time = last_of_day.unionByName(targets, allowMissingColumns=True)
    earlier = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    carried = by_time.withColumn("before", F.max("polled_at").over(earlier)).where("at is not null")
    found = carried.join(same_day, ["symbol", "date"], "left")
    return found.select("symbol", F.col("date").alias("target"), F.coalesce("today", "before").alias("polled_at")).where(
        "polled_at is not null")


def live_rows(polls: DataFrame, universe: DataFrame, times: DataFrame,
              fields=FIELDS) -> DataFrame:
    """Live upsert rows for many target dates at once.

    ``times`` has one row per target ``date`` with its poll time ``at``.
    Per target and listed symbol the download is the newest poll at or
    before ``at``, found on the poll keys alone (two columns read); only then
    are the rows of the chosen polls read, by an equi join on (symbol, poll time).
    """
    uni = universe_load(universe)
    typed = typed_daily_bars(polls)
    chosen = polls_as_of(typed.select("symbol", "polled_at"), universe_grid(times.select("date", "at"), uni))
    rows = listed_feed(nan_as_null(typed), uni)
    download = (rows.join(chosen, ["symbol", "polled_at"])
                .dropDuplicates(["target", "symbol", "date"]))
    values = latest_values(download, uni, fields, keys=["target"])
    return values.select("field", F.col("target").alias("date"), F.col("column_name").alias("symbol"),
                         round_price_column(F.col("value")).alias("value"), "source_date")


def wide_live_upsert(store: Warehouse, daily_bars: DataFrame, universe: DataFrame,
                     at="2025-11-28 21:00:00", run_date=None,
                     fields=FIELDS) -> tuple[DataFrame, DataFrame]:
    """Replace today's close, high and low rows from one download.

    The target date is the UTC date of ``at``; a target before ``run_date``
    (default: today) is refused with status 'blocked_historical'.  Values carry forward the
    latest non-NULL value of each symbol's download and overwrite stored
    values, NULL included.  An empty download writes nothing.  Returns
    (rows of the target date with their source dates, report).
    """
    ts = as_timestamp(at)
    target = ts.date()
    spark = store.spark
    uni = universe_load(universe)
    today = dt.datetime.now(dt.timezone.utc).date() if run_date is None else as_date(run_date)
    if target < today:
        report = spark.createDataFrame([("blocked_historical", target, 0, 0, None)],
                                       "status string, date date, fetched long, failed long, "
                                       "success_rate double")
        empty = spark.createDataFrame([], "field string, date date, symbol string, "
                                          "value decimal(18,6), source_date date")
        return empty, report
    download = listed_feed(download_at(daily_bars, ts), uni).checkpoint(eager=True)
    if download.isEmpty():
        stored = store.read("prices", target, target)
        report = spark.createDataFrame([("empty_download", target, 0, uni.count(), 0.0)],
                                       "status string, date date, fetched long, failed long, "
                                       "success_rate double")
        return stored.withColumn("source_date", F.lit(None).cast("date")), report
    values = latest_values(download, uni, fields).checkpoint(eager=True)
    rows = values.select("field", F.lit(target).alias("date"),
                         F.col("column_name").alias("symbol"),
                         round_price_column(F.col("value")).alias("value"), "source_date")
    store.replace_groups("prices", rows, ["field", "date"])
    fetched = values.filter(F.col("field") == "close").filter(F.col("value").isNotNull()).count()
    listed = uni.count()
    report = spark.createDataFrame(
        [("success", target, fetched, listed - fetched,
          round(100.0 * fetched / listed, 2) if listed else None)],
        "status string, date date, fetched long, failed long, success_rate double")
    return rows, report


def wide_from_bars(store: Warehouse, bars: DataFrame, universe: DataFrame,
                   limit_days: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild daily closes from stored bars, overwriting whole dates.

    Returns (full new price table, report of symbols skipped for having no bars).
    """
    from marketlake.operators.bars import daily_last_close

    uni = universe_load(universe)
    listed_bars = bars.join(uni.select(F.col("yf_ticker").alias("symbol")), "symbol", "left_semi")
    daily = daily_last_close(listed_bars, limit_days).checkpoint(eager=True)
    dates = daily.select("date").distinct().withColumn("field", F.lit("close"))
    feed = daily.select("symbol", "date", "close", F.lit(None).alias("high"),
                        F.lit(None).alias("low"))
    # Stored closes are rounded already; a way through doubles would change large ones.
    rows = price_rows(dates, feed, uni, lambda price: price.cast("decimal(18,6)"))
    store.replace_groups("prices", rows, ["field", "date"])
    skipped = uni.join(daily.select(F.col("symbol").alias("yf_ticker")).distinct(), "yf_ticker",
                       "left_anti").count()
    report = store.spark.createDataFrame([(skipped, dates.count())],
                                         "symbols_skipped long, dates_rebuilt long")
    return store.read("prices"), report


def gap_feed(daily_bars: DataFrame, uni: DataFrame, as_of) -> DataFrame:
    """Feed for gap repair: polls known by the end of ``as_of``, listed symbols."""
    return listed_feed(daily_feed(daily_bars, as_of=as_of), uni)


def wide_gap_fill(store: Warehouse, daily_bars: DataFrame, universe: DataFrame,
                  as_of="2025-11-28", days_back: int = 30, fields=FIELDS,
                  proxy: str = "SPY") -> tuple[DataFrame, DataFrame]:
    """Insert rows for expected days a field lacks entirely; no interpolation.

    Returns (rows added, report of missing and filled dates per field).
    """
    uni = universe_load(universe)
    expected = require_calendar(proxy_calendar(daily_bars, as_of, days_back, proxy))
    expected = expected.checkpoint(eager=True)
    existing = store.read("prices", *expected.agg(F.min("date"), F.max("date")).first()).select("field", "date").distinct()
    wanted = expected.withColumn("field", F.explode(F.array(*[F.lit(f) for f in fields])))
    missing = wanted.join(existing, ["field", "date"], "left_anti").checkpoint(eager=True)
    feed = gap_feed(daily_bars, uni, as_of).join(
        F.broadcast(missing.select("date").distinct()), "date", "left_semi")
    feed = feed.checkpoint(eager=True)
    fillable = missing.join(feed.select("date").distinct(), "date", "left_semi")
    rows = price_rows(fillable, feed, uni)
    written = store.append("prices", rows)
    report = (missing.groupBy("field").agg(F.count("*").alias("missing"))
              .join(written.groupBy("field").agg(F.count_distinct("date").alias("filled")),
                    "field", "left").fillna(0, ["filled"]))
    return written, report


def overwrite_dates(store: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace whole (field, date) groups with ``rows``; returns the new table."""
    store.replace_groups("prices", rows, ["field", "date"])
    return store.read("prices")


def close_rows_for_range(daily_bars: DataFrame, universe: DataFrame, first, last,
                         as_of="2025-11-28", field: str = "close") -> DataFrame:
    """Rows of one field for every date in [first, last] that the feed has for
    some listed symbol, one per listed symbol (NULL where absent)."""
    uni = universe_load(universe)
    feed = gap_feed(daily_bars, uni, as_of).filter(
        F.col("date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    dates = feed.select("date").distinct().withColumn("field", F.lit(field))
    return price_rows(dates, feed, uni)
