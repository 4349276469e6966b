"""Daily and intraday provider polls landed as long tables.

Each poll (one ``polled_at``) returns a window of recent bars; a later poll
restates earlier days.  The helpers below pick, per key, the newest poll —
always through aggregations keyed by symbol *and* date (or poll), so a
symbol polled far more often than others is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, as_timestamp, end_of_day
from marketlake.functions.numbers import nan_to_null
from marketlake.sources.tables import DAILY_BAR_MEASURES, typed_daily_bars, typed_interval_bars

PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60}


def nan_as_null(df: DataFrame, measures=DAILY_BAR_MEASURES) -> DataFrame:
    return df.withColumns({m: nan_to_null(F.col(m)) for m in measures if m in df.columns})


def polled_before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.filter(F.col("polled_at") < F.lit(cutoff))


def latest_by(df: DataFrame, keys, order: str) -> DataFrame:
    """Per key, every other column taken from the row with the greatest ``order``.

    One ``max_by`` per column (rather than over a struct) keeps the
    aggregation in fixed-width hash buffers with partial aggregation before
    the shuffle.  Ties on ``order`` occur only between exact copies, so the
    columns always come from the same row.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    aggs = [F.max(order).alias(c) if c == order else F.max_by(c, order).alias(c) for c in values]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def newest_poll_per_day(df: DataFrame) -> DataFrame:
    """One row per (symbol, date): the one with the latest ``polled_at``.

    Within one poll a (symbol, date) appears once except for exact copies,
    so the pick is deterministic; keys include the date, so a heavily polled
    symbol is spread over many groups.
    """
    return latest_by(df, ["symbol", "date"], "polled_at")


def daily_feed(daily_bars: DataFrame, as_of=None, symbols=None,
               polled_until: dt.datetime | None = None) -> DataFrame:
    """Validated daily feed: NaN as NULL, newest poll per (symbol, date).

    Only polls before the end of ``as_of`` (UTC) count, or before
    ``polled_until`` when that is given instead.
    """
    df = typed_daily_bars(daily_bars)
    if polled_until is not None:
        df = polled_before(df, polled_until)
    elif as_of is not None:
        df = polled_before(df, end_of_day(as_of))
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return newest_poll_per_day(nan_as_null(df))


def download_at(daily_bars: DataFrame, at) -> DataFrame:
    """What a download at time ``at`` returned: per symbol, the rows of its
    newest poll at or before ``at``, NaN as NULL, exact copies once."""
    df = typed_daily_bars(daily_bars).filter(F.col("polled_at") <= F.lit(as_timestamp(at)))
    last = df.groupBy("symbol").agg(F.max("polled_at").alias("polled_at"))
    rows = df.join(last, ["symbol", "polled_at"], "left_semi")
    return nan_as_null(rows.dropDuplicates(["symbol", "date", "polled_at"]))


def latest_dates(df: DataFrame, n: int, date_col: str = "date") -> DataFrame:
    """The ``n`` latest distinct dates of ``df`` as a one-column DataFrame.

    Distinct dates are aggregated first, so the ordered limit sorts at most
    one row per day.
    """
    return (df.select(date_col).distinct()
            .orderBy(F.col(date_col).desc()).limit(n))


def daily_bars_scan(daily_bars: DataFrame, symbols=None, as_of="2025-11-28", period="1y",
                    start=None, end=None) -> DataFrame:
    """Validated daily bars over a trailing period or a [start, end) range.

    Polls after the end of ``as_of`` are ignored. ``5d`` keeps the five
    latest feed dates; month and year periods count calendar months back
    from ``as_of``; ``max`` keeps everything.
    """
    feed = daily_feed(daily_bars, as_of=as_of, symbols=symbols)
    day = as_date(as_of)
    if start is not None or end is not None:
        if start is not None:
            feed = feed.filter(F.col("date") >= F.lit(as_date(start)))
        if end is not None:
            feed = feed.filter(F.col("date") < F.lit(as_date(end)))
        return feed
    feed = feed.filter(F.col("date") <= F.lit(day))
    if period == "max":
        return feed
    if period == "5d":
        return feed.join(F.broadcast(latest_dates(feed, 5)), "date", "left_semi")
    if period not in PERIOD_MONTHS:
        raise ValueError(f"unknown period {period!r}")
    first = F.add_months(F.lit(day), -PERIOD_MONTHS[period])
    return feed.filter(F.col("date") >= first)


def interval_bars_scan(interval_bars: DataFrame, symbols=None, interval="1m",
                       as_of="2025-11-28 23:59:59", period_days: int = 1) -> DataFrame:
    """Polled bars of one interval over the last ``period_days`` before ``as_of``.

    Per (symbol, interval, ts) the row of the latest poll wins; NaN is kept.
    """
    at = as_timestamp(as_of)
    df = typed_interval_bars(interval_bars).filter(
        (F.col("interval") == interval) & (F.col("polled_at") <= F.lit(at))
        & (F.col("ts") > F.lit(at - dt.timedelta(days=period_days))) & (F.col("ts") <= F.lit(at)))
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return latest_by(df, ["symbol", "interval", "ts"], "polled_at")
