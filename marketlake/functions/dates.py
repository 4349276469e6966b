"""Date helpers: UTC day cut-offs, trading-session tests and file-name dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed market session in UTC, holidays and daylight saving ignored:
# Monday to Friday, 14:30 inclusive to 21:00 exclusive.
SESSION_OPEN_MINUTE = 14 * 60 + 30
SESSION_CLOSE_MINUTE = 21 * 60


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", ""))


def end_of_day(day) -> dt.datetime:
    """The first instant after ``day`` (UTC); rows polled before it belong to it."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)


def start_of_day(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def in_market_session(ts: Column) -> Column:
    """Monday to Friday with 14:30 <= time of day < 21:00 in the session zone (UTC)."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    return ((F.weekday(ts) < 5)
            & (minute >= SESSION_OPEN_MINUTE) & (minute < SESSION_CLOSE_MINUTE))


def month_bucket(day: Column) -> Column:
    """First day of the month: the partition value of date-keyed tables."""
    return F.trunc(day, "MM")


def range_label(first: Column, last: Column) -> Column:
    return F.concat_ws(" to ", F.date_format(first, "yyyy-MM-dd"), F.date_format(last, "yyyy-MM-dd"))


# Base names of the monthly workbooks: 'Muestra_' + six digits + '.xlsx'.
WORKBOOK_NAME_PATTERN = r"^Muestra_[0-9]{6}\.xlsx$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def snapshot_date_parts(filename: Column) -> tuple[Column, Column]:
    """(date, status) read from the first six-digit run of a base name as YYMMDD.

    Two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068. status is
    'ok', 'no_date' (no six-digit run) or 'invalid' (not a calendar date).
    """
    digits = F.regexp_extract(base_name(filename), "([0-9]{6})", 1)
    yy = F.substring(digits, 1, 2).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.substring(digits, 3, 2), F.lit("-"), F.substring(digits, 5, 2))
    parsed = F.when(digits != "", text.try_cast("date"))
    status = (F.when(digits == "", F.lit("no_date"))
              .when(parsed.isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return parsed, status
