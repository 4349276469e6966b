"""Adjusted closes, adjustment factors and corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import (round_half_even_exact, round_half_up_exact,
                                          truncate_volume)
from marketlake.functions.text import factor_change_description
from marketlake.operators.master import attach_security_id

ADJUSTED_COLUMNS = ["security_id", "date", "raw_close", "adj_factor", "adj_close", "volume"]


def adjustment_factors(feed: DataFrame, securities: DataFrame, keep=()) -> DataFrame:
    """Validated adjusted rows from feed rows (one per symbol and date, NaN as NULL).

    Unknown symbols are dropped; rows with NULL close or adjusted close, or
    a zero close, are dropped (negative prices pass).  Prices keep six
    places and the factor ten, rounding the exact binary value half to even;
    the factor is computed from the unrounded doubles.  Volume is truncated
    toward zero and stays NULL when missing.  ``keep`` names feed columns
    to carry along (such as the poll time).
    """
    rows = attach_security_id(feed, securities).filter(
        F.col("close").isNotNull() & F.col("adj_close").isNotNull() & (F.col("close") != 0))
    return rows.select(
        "security_id", "date",
        round_half_even_exact(F.col("close"), 6).alias("raw_close"),
        round_half_even_exact(F.col("adj_close") / F.col("close"), 10).alias("adj_factor"),
        round_half_even_exact(F.col("adj_close"), 6).alias("adj_close"),
        truncate_volume(F.col("volume")).alias("volume"), *keep)


def price_rounding(daily_bars: DataFrame) -> DataFrame:
    """Both stored rounding rules side by side for every feed row with a close."""
    close = F.col("close")
    ok = close.isNotNull() & ~F.isnan(close)
    adj = F.col("adj_close")
    factor_ok = adj.isNotNull() & ~F.isnan(adj) & (close != 0)
    return daily_bars.filter(ok).select(
        "symbol", "date", "polled_at",
        round_half_even_exact(close, 6).alias("close_adjusted"),
        round_half_up_exact(close, 6).alias("close_column"),
        F.when(factor_ok, round_half_even_exact(adj / close, 10)).alias("factor"),
        truncate_volume(F.col("volume")).alias("volume"))


def latest_day_slice(download: DataFrame) -> DataFrame:
    """Rows of the single newest date of a download, nothing carried forward."""
    newest = download.agg(F.max("date").alias("date"))  # one row
    return download.join(F.broadcast(newest), "date", "left_semi")


def _factor_pairs(adjusted_prices: DataFrame) -> DataFrame:
    """Each non-NULL factor paired with the security's previous non-NULL one."""
    w = Window.partitionBy("security_id").orderBy("date")
    return (adjusted_prices.filter(F.col("adj_factor").isNotNull())
            .select("security_id", "date", F.col("adj_factor").alias("factor"),
                    F.lag("adj_factor").over(w).alias("prev"))
            .filter(F.col("prev").isNotNull() & (F.col("prev") != 0)))


def corporate_actions(adjusted_prices: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Day-to-day factor jumps above ``threshold`` (exact decimal test).

    ratio = f / prev; above 1 is a dividend adjustment, otherwise a split
    adjustment.  The logged factor is the ratio rounded to ten places and
    dated on the later row; a ratio too large for its type is logged as NULL.
    """
    pairs = _factor_pairs(adjusted_prices)
    f, prev = F.col("factor"), F.col("prev")
    change = F.abs(f - prev) / prev
    flagged = pairs.filter(change > F.lit(str(threshold)).cast("decimal(18,10)"))
    ratio = f / prev
    return flagged.select(
        F.col("security_id").cast("long"), F.col("date").alias("action_date"),
        F.when(ratio > 1, F.lit("dividend_adjustment"))
         .otherwise(F.lit("split_adjustment")).alias("action_type"),
        F.round(ratio, 10).try_cast("decimal(18,10)").alias("factor"),
        factor_change_description(prev, f, ratio).alias("description"))


def action_description(adjusted_prices: DataFrame) -> DataFrame:
    """The change text for every consecutive pair of non-NULL factors."""
    pairs = _factor_pairs(adjusted_prices)
    return pairs.select(
        F.col("security_id").cast("long"), "date",
        factor_change_description(F.col("prev"), F.col("factor"),
                                  F.col("factor") / F.col("prev")).alias("description"))


def round_price_column(col) -> object:
    """Long price tables round half away from zero to six places."""
    return round_half_up_exact(col, 6)
