"""The screening sheet: prices, trends and workbook fundamentals side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.calendar import calendar_bounds, trading_calendar
from marketlake.operators.master import active_securities
from marketlake.operators.returns import workbook_tickers
from marketlake.operators.slopes import rolling_slopes
from marketlake.operators.snapshots import latest_per_ticker_date, snapshot_normalize

SCREEN_LOOKBACKS = (50, 200)
FACTS = ["gics_sector", "in_sp500", "market_cap", "pe", "best_target"]


def security_screen(adjusted: DataFrame, securities: DataFrame, uni: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """One row per active security: its last raw close, newest trends and newest fundamentals.

    Trends are those of the newest trading day. Fundamentals come from the
    workbooks of the newest date, found by the alias of the symbol list. What a
    security lacks is NULL, its index membership too. ``target_gap`` is how far
    the analysts' target lies above the last close, as a fraction.
    """
    last = adjusted.where("raw_close is not null").groupBy("security_id").agg(
        F.max("date").alias("close_date"), F.max_by("raw_close", "date").alias("raw_close"))
    calendar = trading_calendar(adjusted).checkpoint()
    days, _ = calendar_bounds(calendar)
    trends = rolling_slopes(adjusted, securities, SCREEN_LOOKBACKS, first_output_idx=days - 1, calendar=calendar,
                            calendar_size=days).drop("date", "day_idx")
    rows = snapshot_normalize(workbook_rows)
    newest = latest_per_ticker_date(rows.join(F.broadcast(rows.agg(F.max("date").alias("date"))), "date", "left_semi"))
    facts = workbook_tickers(securities, uni).join(newest.select("ticker", *FACTS), "ticker").drop("ticker")
    sheet = active_securities(securities).join(last, "security_id", "left").join(trends, "security_id", "left").join(
        facts, "security_id", "left")
    gap = F.try_divide(F.col("best_target").cast("double"), F.col("raw_close").cast("double")) - 1
    return sheet.select("security_id", "yf_ticker", "close_date", "raw_close", *[f"slope_{n}" for n in SCREEN_LOOKBACKS],
                        *FACTS, gap.alias("target_gap"))
