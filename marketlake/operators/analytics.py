"""Analyst queries over the stored tables.

Latest-N selections first reduce to distinct dates (one row per day) and
then filter the facts with a broadcast semi join, so no global sort of the
fact table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, end_of_day
from marketlake.operators.master import active_securities
from marketlake.operators.reports import WIDE_TABLES
from marketlake.sources.feeds import daily_feed, latest_dates


def recent_closes(prices: DataFrame, symbols=None, n: int = 252) -> DataFrame:
    """Closes of chosen symbols on the ``n`` latest close dates, oldest first.

    A date counts even when the chosen symbols are NULL on it; a missing
    row gives a NULL value.
    """
    return _closes(prices, symbols, n).orderBy("date", "symbol")


def _closes(prices: DataFrame, symbols, n: int) -> DataFrame:
    close = prices.filter(F.col("field") == "close")
    dates = latest_dates(close, n)
    if symbols is None:
        syms = close.select("symbol").distinct()
    else:
        syms = prices.sparkSession.createDataFrame([(s,) for s in symbols], "symbol string")
    if symbols is not None:
        keyed = dates.withColumn("symbol", F.explode(F.array(*[F.lit(s) for s in symbols])))
    else:
        keyed = _dates_by_symbols(dates, syms)
    vals = close.join(F.broadcast(dates), "date", "left_semi").select("date", "symbol", "value")
    return (keyed.join(vals, ["date", "symbol"], "left")
            .select("date", "symbol", F.col("value").cast("decimal(18,6)")))


def _dates_by_symbols(dates: DataFrame, syms: DataFrame) -> DataFrame:
    """All (date, symbol) pairs via an ordinal explode and an equi-join."""
    numbered = syms.select("symbol", F.row_number().over(Window.orderBy("symbol")).alias("k"))
    n = numbered.count()
    if n == 0:
        return dates.sparkSession.createDataFrame([], "date date, symbol string")
    return (dates.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n))))
            .join(numbered, "k").select("date", "symbol"))


def rebase_100(prices: DataFrame, symbols=None, n: int = 252) -> DataFrame:
    """Each symbol's closes over the window rescaled so its first date is 100.

    A NULL base makes the whole series NULL; a zero base or NULL value gives NULL.
    """
    rows = _closes(prices, symbols, n)
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first("value", ignorenulls=False).over(w)
    rebased = F.try_divide(F.col("value").cast("double"), base.cast("double")) * 100
    return rows.select("date", "symbol",
                       F.when(base.isNull() | (base == 0), F.lit(None).cast("double"))
                        .otherwise(rebased).alias("rebased"))


def daily_range(prices: DataFrame, symbol: str, n: int = 60) -> DataFrame:
    """High minus low on the ``n`` latest dates where both rows are stored."""
    mine = prices.filter(F.col("symbol") == symbol)
    high = mine.filter(F.col("field") == "high").select("date", F.col("value").alias("high"))
    low = mine.filter(F.col("field") == "low").select("date", F.col("value").alias("low"))
    both = high.join(low, "date")
    dates = latest_dates(both, n)
    return (both.join(F.broadcast(dates), "date", "left_semi")
            .select("date", "high", "low", (F.col("high") - F.col("low")).alias("range"))
            .orderBy("date"))


def adjusted_history(adjusted: DataFrame, securities: DataFrame, yf_ticker: str,
                     n: int = 252) -> DataFrame:
    """One security's ``n`` latest adjusted rows with its master data, oldest first."""
    sec = securities.filter(F.col("yf_ticker") == yf_ticker).select(
        "security_id", "yf_ticker", "company_name")
    rows = adjusted.join(sec, "security_id")
    w = Window.partitionBy("security_id").orderBy(F.col("date").desc())
    return (rows.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n)
            .select("date", "yf_ticker", "company_name", "adj_close", "volume").orderBy("date"))


def latest_rows(adjusted: DataFrame, securities: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` adjusted rows by date descending, then provider symbol (byte order)."""
    rows = adjusted.join(securities.select("security_id", "yf_ticker"), "security_id")
    top = rows.orderBy(F.col("date").desc(), F.col("yf_ticker").asc()).limit(k)
    w = Window.orderBy(F.col("date").desc(), F.col("yf_ticker").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "date", "yf_ticker",
                      "adj_close", "adj_factor", "volume")


def slope_compare(slopes: DataFrame, securities: DataFrame, yf_ticker: str,
                  lookbacks=(20, 50, 200), n: int = 252) -> DataFrame:
    """One security's slopes side by side by date, each lookback limited to
    its ``n`` latest rows first, then combined as a full outer join on date."""
    sec = securities.filter(F.col("yf_ticker") == yf_ticker).select("security_id")
    mine = (slopes.join(sec, "security_id", "left_semi")
            .filter(F.col("lookback").isin([int(x) for x in lookbacks])))
    w = Window.partitionBy("lookback").orderBy(F.col("date").desc())
    top = mine.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n)
    wide = top.groupBy("date").pivot("lookback", [int(x) for x in lookbacks]).agg(
        F.first(F.col("slope").cast("double")))
    return wide.select("date", *[F.col(str(int(x))).alias(f"slope_{int(x)}") for x in lookbacks]
                       ).orderBy("date")


def newest_wide_row(prices: DataFrame, symbols=None) -> DataFrame:
    """Close, high and low of chosen symbols on the newest date stored for each.

    A date counts even if all its values are NULL; nothing is carried forward.
    """
    newest = prices.groupBy("field").agg(F.max("date").alias("date"))  # three rows
    chosen = prices.select("field", "symbol").distinct() if symbols is None else newest.select(
        "field", F.explode(F.array(*[F.lit(s) for s in symbols])).alias("symbol"))
    values = prices.join(F.broadcast(newest), ["field", "date"]).select("field", "symbol", "value")
    names = F.create_map(*[F.lit(x) for table, field in WIDE_TABLES.items() for x in (field, table)])
    return chosen.join(F.broadcast(newest), "field").join(values, ["field", "symbol"], "left").select(
        names[F.col("field")].alias("table_name"), "date", "symbol", F.col("value").cast("decimal(18,6)"))


def performance_summary(adjusted: DataFrame, securities: DataFrame, n: int = 252) -> DataFrame:
    """Return, yearly volatility and largest fall of each active security.

    Taken over the ``n`` latest trading days, with missing closes left out. All
    three are NULL with fewer than two closes, or if one is 0 or negative.
    """
    recent = adjusted.join(F.broadcast(latest_dates(adjusted, n)), "date", "left_semi").where("adj_close is not null")
    so_far = Window.partitionBy("security_id").orderBy("date")
    close = F.col("adj_close").cast("double")
    steps = recent.select("security_id", "date", close.alias("close"), (
        F.try_divide(close, F.lag(close).over(so_far)) - 1).alias("change"),
        (F.try_divide(close, F.max(close).over(so_far)) - 1).alias("fall"))
    sums = steps.groupBy("security_id").agg(
        F.count("*").alias("days"), F.min("close").alias("lowest"),
        (F.try_divide(F.max_by("close", "date"), F.min_by("close", "date")) - 1).alias("total_return"),
        F.when(F.count("change") > 1, F.stddev_samp("change") * F.sqrt(F.lit(252.0))).alias("volatility"),
        F.min("fall").alias("max_drawdown"))
    usable = (F.col("days") >= 2) & (F.col("lowest") > 0)
    listed = active_securities(securities).select("security_id", "yf_ticker")
    return listed.join(sums, "security_id", "left").select(
        "security_id", "yf_ticker", F.coalesce("days", F.lit(0)).alias("days"),
        *[F.when(usable, F.col(c)).alias(c) for c in ("total_return", "volatility", "max_drawdown")])


def latest_price_asof(daily_bars: DataFrame, uni: DataFrame, as_of="2025-11-28",
                      fields=("close", "high", "low")) -> DataFrame:
    """Per listed symbol and field, the last non-NULL value within the five
    latest feed dates up to ``as_of``, with its date."""
    from marketlake.plans.wide import latest_values

    day = as_date(as_of)
    known = daily_bars.filter((F.col("polled_at") < F.lit(end_of_day(day))) & (F.col("date") <= F.lit(day)))
    window = latest_dates(known, 5)
    recent = daily_feed(known.join(F.broadcast(window), "date", "left_semi"))
    listed = recent.join(uni.select(F.col("yf_ticker").alias("symbol")), "symbol", "left_semi")
    return latest_values(listed, uni, fields).select(
        "column_name", "field", F.col("value").cast("double"), "source_date")


def calendar_align(adjusted: DataFrame, securities: DataFrame, calendar: DataFrame,
                   n_days: int, target=None, lookback: int = 20) -> DataFrame:
    """Active securities' closes on the ``lookback`` calendar days ending at
    ``target`` (default: the latest), holes kept; empty in warm-up or when
    the target is not a calendar day."""
    from marketlake.operators.slopes import aligned_grid

    if target is None:
        idx = n_days - 1
    else:
        hit = calendar.filter(F.col("date") == F.lit(as_date(target))).select("day_idx").first()
        idx = None if hit is None else int(hit[0])
    if idx is None or idx < lookback - 1 or idx < 0:
        return adjusted.sparkSession.createDataFrame(
            [], "security_id bigint, date date, day_idx int, adj_close decimal(18,6)")
    cal = calendar.filter(F.col("day_idx").between(idx - lookback + 1, idx))
    return aligned_grid(adjusted, securities, cal, idx - lookback + 1, idx)


def history_guard(daily_bars: DataFrame, mode: str = "live", as_of="2025-11-28") -> DataFrame:
    """Status per feed row: what a backfill or a live update may write."""
    day = F.lit(as_date(as_of))
    if mode == "backfill":
        status = F.when(F.col("date") < day, "accepted").otherwise("rejected")
    elif mode == "live":
        status = F.when(F.col("date") >= day, "accepted").otherwise("blocked_historical")
    else:
        raise ValueError("mode must be 'backfill' or 'live'")
    return daily_bars.select("symbol", "date", "polled_at", status.alias("status"))


def adjusted_range(adjusted: DataFrame, start="2025-10-01", end="2025-11-21") -> DataFrame:
    """Non-NULL adjusted closes between two dates, both inclusive."""
    return adjusted.filter(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
                           & F.col("adj_close").isNotNull()).select(
        F.col("security_id").cast("long"), "date", "adj_close")
