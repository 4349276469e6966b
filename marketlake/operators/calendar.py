"""Trading calendars and missing-day detection.

A calendar has one row per trading day, so it is bounded by the length of
the history (about 252 rows a year) however many securities there are;
that bound is what makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, end_of_day
from marketlake.functions.numbers import nan_to_null
from marketlake.sources.tables import typed_daily_bars


def trading_calendar(adjusted_prices: DataFrame, days_back: int | None = None,
                     as_of="2025-11-28") -> DataFrame:
    """Distinct stored dates numbered from 0 in ascending order (``day_idx``).

    Dates of every security count, active or not, whatever the values.
    With ``days_back`` only dates on or after ``as_of - days_back`` are
    returned, still numbered over the whole table.  The numbering window
    runs over the distinct dates only (one row per day).
    """
    dates = adjusted_prices.select("date").distinct()
    cal = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1)
                       .cast("int").alias("day_idx"))
    if days_back is not None:
        cal = cal.filter(F.col("date") >= F.lit(as_date(as_of) - dt.timedelta(days=days_back)))
    return cal


def calendar_bounds(calendar: DataFrame) -> tuple[int, object]:
    """(number of days, latest date) of a calendar, as Spark-driver-side scalars."""
    row = calendar.agg(F.count("*").alias("n"), F.max("date").alias("last")).first()
    return int(row["n"]), row["last"]


def proxy_calendar(daily_bars: DataFrame, as_of="2025-11-28", days_back: int = 30,
                   proxy: str = "SPY") -> DataFrame:
    """The ``days_back`` latest days on which the proxy symbol has a usable close.

    Candidates are proxy rows polled before the end of ``as_of`` with a
    non-NULL, non-NaN close, dated within ``days_back + 10`` calendar days
    up to ``as_of``.  An empty calendar must be treated as an error by
    callers, not as 'no gaps'.
    """
    day = as_date(as_of)
    df = typed_daily_bars(daily_bars)
    cand = (df.filter((F.col("symbol") == proxy)
                      & (F.col("polled_at") < F.lit(end_of_day(day)))
                      & nan_to_null(F.col("close")).isNotNull()
                      & F.col("date").between(F.lit(day - dt.timedelta(days=days_back + 10)),
                                              F.lit(day)))
            .select("date").distinct())
    return cand.orderBy(F.col("date").desc()).limit(days_back)


def require_calendar(calendar: DataFrame, what: str = "proxy calendar") -> DataFrame:
    """Fail loudly when the expected calendar is empty."""
    if calendar.isEmpty():
        raise RuntimeError(f"{what} is empty; refusing to report 'no gaps'")
    return calendar


def missing_days(expected: DataFrame, present_dates: DataFrame) -> DataFrame:
    """Expected days with no row at all in ``present_dates``, of which only that span is read."""
    first, last = expected.agg(F.min("date"), F.max("date")).first()
    present = present_dates.where(F.col("date").between(F.lit(first), F.lit(last)))
    return expected.select("date").join(present.select("date").distinct(), "date", "left_anti")
