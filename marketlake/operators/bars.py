"""Intraday and daily bars: normalisation, session filter and high-water marks.

A poll returns the bars of a symbol and interval so far; the in-progress bar
is stamped with the poll time and changes between polls.  Loading follows a
per-(symbol, interval) high-water mark: a bar is appended only when it is
strictly newer than everything stored or seen in earlier polls, so late and
corrected bars are dropped.  The marks are computed per *poll* (a few rows
per symbol) rather than per bar, so a heavily polled symbol does not
concentrate bar rows in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import in_market_session, range_label
from marketlake.functions.identifiers import table_style
from marketlake.functions.numbers import round_half_up_exact
from marketlake.sources.tables import typed_interval_bars
from marketlake.sources.universe import first_line_per_symbol, universe_load

PRICES4 = ("open", "high", "low", "close")
BAR_COLUMNS = ["symbol", "interval", "ts", "open", "high", "low", "close", "volume"]


def _priced() -> Column:
    """Whether all four prices are present."""
    return reduce(lambda a, b: a & b, [F.col(p).isNotNull() & ~F.isnan(F.col(p)) for p in PRICES4])


def _normalized(interval_bars: DataFrame) -> DataFrame:
    df = typed_interval_bars(interval_bars)
    vol = F.col("volume")
    volume = F.when(vol.isNull() | F.isnan(vol), F.lit(0).cast("long")).otherwise(
        F.when(F.abs(vol) < F.lit(9.2e18), vol.cast("long")))
    return (df.filter(_priced())
            .select("symbol", "interval", F.date_trunc("minute", "ts").alias("ts"),
                    *PRICES4, volume.alias("volume"), "polled_at",
                    F.col("ts").alias("orig_ts")))


def bars_normalize(interval_bars: DataFrame) -> DataFrame:
    """Bars with all four prices present: minute-floored UTC time, integer
    volume (missing as 0).  Repeated rows stay repeated."""
    return _normalized(interval_bars).drop("orig_ts")


def rejected_bars(interval_bars: DataFrame) -> DataFrame:
    """Bars rejected for a missing (NULL or NaN) price, for quarantine."""
    df = typed_interval_bars(interval_bars)
    bad = None
    for p in PRICES4:
        cond = F.col(p).isNull() | F.isnan(F.col(p))
        bad = cond if bad is None else bad | cond
    return df.filter(bad)


def market_hours_filter(bars: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows stamped Monday to Friday, 14:30 <= time < 21:00 UTC."""
    return bars.filter(in_market_session(F.col(ts_col)))


def bars_by_poll(polls: DataFrame) -> DataFrame:
    """One bar per poll and minute, prices rounded half away from zero to six places.

    Of two rows of one poll in the same minute, the one stamped later counts;
    ``stamp`` is its original time.
    """
    picked = _normalized(polls).groupBy("symbol", "interval", "polled_at", "ts").agg(
        *[F.max_by(c, "orig_ts").alias(c) for c in (*PRICES4, "volume")], F.max("orig_ts").alias("stamp"))
    return picked.select("symbol", "interval", "ts", *[round_half_up_exact(F.col(p), 6).alias(p) for p in PRICES4],
                         "volume", "polled_at", "stamp")


def high_water_marks(polled: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Per poll of a symbol and interval, the greatest ts before it (``mark``).

    ``polled`` holds bars with their poll; ``stored_marks`` has the greatest ts
    stored before all of these polls (symbol, interval, stored_max).
    """
    per_poll = polled.groupBy("symbol", "interval", "polled_at").agg(
        F.max("ts").alias("poll_max")).withColumn("poll_day", F.to_date("polled_at"))
    # The running maximum over earlier polls is taken in two levels so that
    # no window holds more than one poll day of one key, however often a
    # hot symbol is polled: earlier days via their per-day maxima, then the
    # earlier polls of the same day.
    key = ["symbol", "interval"]
    before = Window.unboundedPreceding, -1
    days = per_poll.groupBy(*key, "poll_day").agg(F.max("poll_max").alias("day_max"))
    earlier_days = days.select(*key, "poll_day", F.max("day_max").over(
        Window.partitionBy(*key).orderBy("poll_day").rowsBetween(*before)).alias("days_max"))
    same_day = Window.partitionBy(*key, "poll_day").orderBy("polled_at").rowsBetween(*before)
    return (per_poll.withColumn("day_prior", F.max("poll_max").over(same_day))
            .join(earlier_days, [*key, "poll_day"])
            .join(stored_marks, key, "left")
            .select(*key, "polled_at",
                    F.greatest("days_max", "day_prior", "stored_max").alias("mark")))


def newest_by_poll(polls: DataFrame) -> DataFrame:
    """Every poll of a symbol and interval with the minute of its newest priced bar, NULL without one."""
    minute = F.date_trunc("minute", F.when(_priced(), F.col("ts")))
    return typed_interval_bars(polls).groupBy("symbol", "interval", "polled_at").agg(F.max(minute).alias("ts"))


def bars_beyond_marks(polls: DataFrame, seen: DataFrame, marks: DataFrame) -> DataFrame:
    """Bars of raw ``polls`` newer than the mark of their poll, as in ``bars_by_poll``.

    All late bars of a poll are one row without ``ts``; ``bars`` is how many
    minutes a row stands for. ``seen`` holds bars of the same polls that were read
    before (with their ``stamp``); they are counted, and ``seen_stamp`` tells them.
    Prices are rounded last, since most bars of a poll are usually late.
    """
    poll, values = ["symbol", "interval", "polled_at"], [*PRICES4, "volume"]
    before = seen.select(*poll, "ts", F.col("stamp").alias("seen_stamp"))
    rows = _normalized(polls).withColumnRenamed("orig_ts", "stamp").unionByName(before, allowMissingColumns=True)
    # Few marks fit a hash table per task; bars then stay with their poll for both groupings.
    bars = rows.join(marks.select(*poll, "mark").hint("shuffle_hash"), poll).groupBy(*poll, "mark", "ts").agg(
        *[F.max_by(c, "stamp").alias(c) for c in values], F.max("stamp").alias("stamp"), F.max("seen_stamp").alias("seen_stamp"))
    beyond = F.when(F.col("mark").isNull() | (F.col("ts") > F.col("mark")), F.col("ts"))
    judged = bars.groupBy(*poll, "mark", beyond.alias("ts")).agg(
        *[F.first(c).alias(c) for c in (*values, "stamp", "seen_stamp")], F.count("*").alias("bars"))
    return judged.select(*poll, "mark", "ts", *[round_half_up_exact(F.col(p), 6).alias(p) for p in PRICES4],
                         "volume", "stamp", "seen_stamp", "bars")


def latest_stored(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "interval").agg(F.max("ts").alias("stored_max"))


def new_bars(polls: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Bars of raw ``polls`` newer than their (symbol, interval) high-water mark, with their poll.

    The mark of a poll is the greatest ts among stored bars and all earlier
    polls of the key.
    """
    polled = bars_by_poll(polls)
    marks = high_water_marks(polled, latest_stored(stored_bars))
    return polled.join(marks, ["symbol", "interval", "polled_at"]).filter(
        F.col("mark").isNull() | (F.col("ts") > F.col("mark")))


def append_after_watermark(polls: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """The bars that ``polls`` add to the stored ones."""
    return new_bars(polls, stored_bars).select(*BAR_COLUMNS)


def counted_polls(polls: DataFrame) -> DataFrame:
    """Daily polls, and intraday ones stamped inside the market session."""
    return polls.filter((F.col("interval") == "1d") | in_market_session(F.col("polled_at")))


def poll_log(polls: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Per symbol, interval and poll: its high-water mark and its new, late and rejected bars.

    Exact copies of a row count once; a poll with only rejected rows has its row.
    """
    key = ["symbol", "interval", "polled_at"]
    polls = polls.distinct()
    polled = bars_by_poll(polls)
    counts = polls.select(*key).distinct().join(
        rejected_bars(polls).groupBy(*key).agg(F.count("*").alias("rejected")), key, "left")
    # Polls without a usable bar have no mark of their own; a bar without time stands in for theirs.
    every_poll = polled.select(*key, "ts").unionByName(counts.select(*key, F.lit(None).cast("timestamp").alias("ts")))
    marks = high_water_marks(every_poll, latest_stored(stored_bars))
    late = F.col("ts") <= F.col("mark")
    seen = polled.join(marks, key).groupBy(*key).agg(
        F.count_if(late).alias("late_bars"), F.count_if(late.isNull() | ~late).alias("new_bars"))
    return (counts.join(marks, key).join(seen, key, "left").fillna(0, ["new_bars", "late_bars", "rejected"])
            .select(*key, F.col("mark").alias("high_water_mark"), "new_bars", "late_bars", "rejected"))


def daily_last_close(bars: DataFrame, limit_days: int | None = None) -> DataFrame:
    """Per symbol and UTC date, the close of the latest bar with a close.

    Of bars that start together, the interval last in alphabetical order counts.
    With ``limit_days`` only dates on or after the newest bar date minus
    that many days are kept.
    """
    df = bars.filter(F.col("close").isNotNull()).withColumn("date", F.to_date("ts"))
    if limit_days is not None:
        newest = df.agg(F.max("date")).first()[0]  # a scalar on the Spark driver
        if newest is not None:
            df = df.filter(F.col("date") >= F.lit(newest - dt.timedelta(days=int(limit_days))))
    return df.groupBy("symbol", "date").agg(
        F.max_by("close", F.struct("ts", "interval")).alias("close"), F.max("ts").alias("ts"))


def union_symbol_tables(bars: DataFrame, universe: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All bars of listed symbols tagged with alias and table name, and the
    number of listed symbols without bars."""
    uni = universe_load(universe).select(
        F.col("yf_ticker").alias("symbol"), "alias", table_style(F.col("alias")).alias("table_name"))
    rows = bars.join(uni, "symbol").select("table_name", "alias", "interval", "ts", "close",
                                           "volume")
    skipped = uni.join(bars.select("symbol").distinct(), "symbol", "left_anti").agg(
        F.count("*").alias("symbols_skipped"))
    return rows, skipped


def date_windows(interval_bars: DataFrame) -> DataFrame:
    """UTC date span and row count of polled bars per symbol and interval."""
    d = F.to_date("ts")
    agg = interval_bars.groupBy("symbol", "interval").agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"), F.count("*").alias("rows"))
    return agg.select("symbol", "interval", "first_date", "last_date",
                      range_label(F.col("first_date"), F.col("last_date")).alias("label"), "rows")


def newest_workbook_names(workbook_rows: DataFrame) -> DataFrame:
    """ticker -> name from the most recently modified workbook (lowest row wins)."""
    books = workbook_rows.filter(F.col("filename").startswith("Muestra")
                                 & F.col("filename").endswith(".xlsx"))
    newest = books.select("filename", "modified_at").distinct().agg(
        F.max_by("filename", F.struct("modified_at", "filename")).alias("filename"))
    rows = (books.join(F.broadcast(newest), "filename", "left_semi")
            .filter(F.col("ticker").isNotNull() & F.col("name").isNotNull()))
    return rows.groupBy("ticker").agg(F.min_by("name", "row_no").alias("name"))


def display_names(universe: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Each listed symbol's display name, falling back to its alias."""
    uni = first_line_per_symbol(universe)
    names = newest_workbook_names(workbook_rows).withColumnRenamed("ticker", "alias")
    return uni.join(names, "alias", "left").select(
        "yf_ticker", "alias", F.coalesce("name", "alias").alias("name"))


def bar_metadata(interval_bars: DataFrame, universe: DataFrame,
                 workbook_rows: DataFrame) -> DataFrame:
    """Name and source for every listed symbol that had polled bars."""
    polled = interval_bars.select(F.col("symbol").alias("yf_ticker")).distinct()
    names = display_names(universe, workbook_rows).join(polled, "yf_ticker", "left_semi")
    return names.select(F.col("yf_ticker").alias("symbol"), "name",
                        F.lit("yahoo").alias("source"))


def half_hour_bars(bars: DataFrame) -> DataFrame:
    """Intraday bars gathered per symbol, interval and half hour of UTC time.

    ``vwap`` is the mean close weighted by volume, NULL without volume.
    """
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("ts") / 1800) * 1800)
    volume = F.coalesce("volume", F.lit(0))
    groups = bars.where(F.col("interval").isin("1m", "5m")).groupBy("symbol", "interval", start.alias("start"))
    return groups.agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum(volume).alias("volume"), F.count("*").alias("bars"),
        F.try_divide(F.sum(F.col("close").cast("double") * volume), F.sum(volume)).alias("vwap")
    ).withColumnRenamed("start", "ts")
