"""Least-squares trends of adjusted close against trading-day position.

slope = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2), the population covariance of
(x, y) over the population variance of x, in price per trading day.

Rolling trends use exact running sums instead of sliding-frame aggregates:
every security's series is laid on the dense trading-day grid, running
totals are taken in one window pass, and the total over the last N days is
``T(d) - T(d - N)``.  All lookbacks share the same window (one shuffle by
security, one sort) and the work per row does not grow with N.  A security
has at most one row per trading day, so no window partition outgrows the
calendar however skewed the securities are.  Prices
enter as integer millionths split into high and low 32-bit halves, so every
running total is an exact BIGINT (no overflow below about 46,000 trading
days) and decimals appear only in the per-row slope formula; only the final
ratio is a double.

Two gap modes:
  positional  x = day_idx; a missing day keeps its position.
  compact     x = running count of prices; missing days are closed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.calendar import calendar_bounds, trading_calendar

LOOKBACKS = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 150, 200)

# Micro-unit prices: DECIMAL(18,6) values scaled to integers.
_MICRO = "decimal(28,0)"


def _micros(price: Column) -> Column:
    return (price.cast("decimal(18,6)") * F.lit(1000000)).cast(_MICRO)


def _slope_from_sums(n: Column, sx: Column, sxx: Column, sy: Column, sxy: Column) -> Column:
    num = n.cast("decimal(20,0)") * sxy - sx.cast("decimal(38,0)") * sy
    den = n.cast("decimal(20,0)") * sxx.cast("decimal(38,0)") - sx.cast("decimal(38,0)") * sx
    return F.when((n >= 2) & (den != 0),
                  num.cast("double") / (den.cast("double") * F.lit(1e6)))


def active_ids(securities: DataFrame) -> DataFrame:
    return securities.filter(F.col("is_active") == F.lit(True)).select("security_id")


def ols_slope(adjusted_prices: DataFrame, calendar: DataFrame | None = None,
              start=None, end=None) -> DataFrame:
    """Per security, slope of adj_close on day_idx over [start, end].

    One row per security with a row in the range; ``n_points`` counts its
    non-NULL closes; slope is NULL below two points.  A plain grouped
    aggregate: partial sums are combined map-side before the shuffle.
    """
    cal = calendar if calendar is not None else trading_calendar(adjusted_prices)
    rows = adjusted_prices.select("security_id", "date", "adj_close")
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(end))
    pts = rows.join(F.broadcast(cal), "date")
    y = _micros(F.col("adj_close"))
    x = F.when(y.isNotNull(), F.col("day_idx").cast("long"))
    agg = pts.groupBy("security_id").agg(
        F.count(y).alias("n_points"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        F.sum(y).alias("sy"), F.sum(x.cast("decimal(20,0)") * y).alias("sxy"))
    return agg.select(
        "security_id", F.col("n_points").cast("long"),
        _slope_from_sums(F.col("n_points"), F.col("sx"), F.col("sxx"), F.col("sy"),
                         F.col("sxy")).alias("slope"))


def aligned_grid(adjusted_prices: DataFrame, securities: DataFrame, calendar: DataFrame,
                 first_idx: int, last_idx: int) -> DataFrame:
    """Active securities on every calendar day in [first_idx, last_idx].

    Columns: security_id, date, day_idx, adj_close (NULL where the security
    has no row or a NULL close).  The grid is generated per security with
    ``sequence`` + ``explode`` and priced by an equi-join on the calendar;
    no cartesian product is formed.
    """
    ids = active_ids(securities)
    grid = (ids.withColumn("day_idx", F.explode(F.sequence(F.lit(first_idx), F.lit(last_idx))))
            .join(F.broadcast(calendar), "day_idx"))
    prices = adjusted_prices.select("security_id", "date", "adj_close")
    return grid.join(prices, ["security_id", "date"], "left").select(
        "security_id", "date", "day_idx", F.col("adj_close").cast("decimal(18,6)"))


def rolling_slopes(adjusted_prices: DataFrame, securities: DataFrame,
                   lookbacks=LOOKBACKS, gaps: str = "positional",
                   first_output_idx: int | None = None, calendar: DataFrame | None = None,
                   calendar_size: int | None = None) -> DataFrame:
    """Rolling slopes of every active security, one column per lookback.

    Returns security_id, date, day_idx and ``slope_<N>`` for each lookback,
    for calendar days with day_idx >= ``first_output_idx`` (default: every
    day).  ``slope_<N>`` is NULL where day_idx < N - 1 (warm-up) or the
    window holds fewer than two prices.
    """
    if gaps not in ("positional", "compact"):
        raise ValueError("gaps must be 'positional' or 'compact'")
    cal = calendar if calendar is not None else trading_calendar(adjusted_prices)
    n_days = calendar_size if calendar_size is not None else calendar_bounds(cal)[0]
    lookbacks = sorted(set(int(n) for n in lookbacks))
    out_first = 0 if first_output_idx is None else max(0, int(first_output_idx))
    schema_cols = ["security_id", "date", "day_idx"] + [f"slope_{n}" for n in lookbacks]
    if n_days == 0 or out_first >= n_days or not lookbacks:
        empty = adjusted_prices.sparkSession.createDataFrame(
            [], "security_id bigint, date date, day_idx int, "
            + ", ".join(f"slope_{n} double" for n in lookbacks))
        return empty.select(*schema_cols)
    last_idx = n_days - 1
    # Days before the first output only matter inside the longest window.
    first_idx = max(0, out_first - max(lookbacks) + 1)
    cal = cal.filter(F.col("day_idx").between(first_idx, last_idx))
    prices = adjusted_prices.select("security_id", "date", "adj_close")
    if first_idx > 0:
        # Prune the scan (and date partitions) to the days the windows need.
        first_date = cal.filter(F.col("day_idx") == first_idx).select("date").first()[0]
        prices = prices.filter(F.col("date") >= F.lit(first_date))

    ids = active_ids(securities)
    points = (prices.filter(F.col("adj_close").isNotNull())
              .join(ids, "security_id", "left_semi")
              .join(F.broadcast(cal), "date")
              .select("security_id", "day_idx",
                      _micros(F.col("adj_close")).cast("long").alias("y"),
                      F.lit(0).alias("kind")))
    grid = (ids.withColumn("day_idx", F.explode(F.sequence(F.lit(first_idx), F.lit(last_idx))))
            .select("security_id", "day_idx", F.lit(None).cast("long").alias("y"),
                    F.lit(1).alias("kind")))
    rows = points.unionByName(grid)

    # A price row sorts before the grid row of its day, so the grid row's
    # running totals include that day.
    running = (Window.partitionBy("security_id").orderBy("day_idx", "kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if gaps == "positional":
        rows = rows.withColumn("x", F.when(F.col("y").isNotNull(), F.col("day_idx").cast("long")))
    else:
        rows = rows.withColumn("x", F.when(F.col("y").isNotNull(),
                                           F.count("y").over(running).cast("long")))
    x = F.col("x")
    # y = hi * 2**32 + lo with 0 <= lo < 2**32 (shiftright floors).
    hi = F.shiftright(F.col("y"), 32)
    lo = F.col("y") - F.shiftleft(hi, 32)

    def run(col: Column) -> Column:
        return F.coalesce(F.sum(col).over(running), F.lit(0).cast("long"))

    totals = rows.select(
        "security_id", "day_idx", "kind",
        F.count("y").over(running).alias("t_n"),
        run(x).alias("t_sx"), run(x * x).alias("t_sxx"),
        run(hi).alias("t_syh"), run(lo).alias("t_syl"),
        run(x * hi).alias("t_sxyh"), run(x * lo).alias("t_sxyl"),
    ).filter(F.col("kind") == 1)

    # Same partitioning and ordering as above: no new shuffle or sort.
    by_day = Window.partitionBy("security_id").orderBy("day_idx")
    two32 = F.lit(2 ** 32).cast("decimal(11,0)")
    cols = {}
    for n in lookbacks:
        def frame(name: str, n=n) -> Column:
            return F.col(name) - F.coalesce(F.lag(name, n).over(by_day), F.lit(0))

        def joined(high: str, low: str) -> Column:
            return frame(high).cast("decimal(20,0)") * two32 + frame(low).cast("decimal(20,0)")
        slope = _slope_from_sums(frame("t_n"), frame("t_sx"), frame("t_sxx"),
                                 joined("t_syh", "t_syl"), joined("t_sxyh", "t_sxyl"))
        cols[f"slope_{n}"] = F.when(F.col("day_idx") >= n - 1, slope)
    result = totals.select("security_id", "day_idx", *[c.alias(k) for k, c in cols.items()])
    result = result.filter(F.col("day_idx") >= out_first).join(F.broadcast(cal), "day_idx")
    return result.select(*schema_cols)


def to_long(wide: DataFrame, lookbacks=LOOKBACKS) -> DataFrame:
    """(lookback, date, security_id, slope) rows past each lookback's warm-up."""
    lookbacks = sorted(set(int(n) for n in lookbacks))
    stacked = wide.select(
        "security_id", "date", "day_idx",
        F.explode(F.array(*[F.struct(F.lit(n).alias("lookback"), F.col(f"slope_{n}").alias("slope"))
                            for n in lookbacks])).alias("_s"))
    return (stacked.select(F.col("_s.lookback").cast("int").alias("lookback"), "date",
                           "security_id", "day_idx", F.col("_s.slope").alias("slope"))
            .filter(F.col("day_idx") >= F.col("lookback") - 1)
            .drop("day_idx"))


def rolling_slope(adjusted_prices: DataFrame, securities: DataFrame, lookbacks=LOOKBACKS,
                  gaps: str = "positional", first_output_idx: int | None = None) -> DataFrame:
    """Long-form rolling slopes: one row per (lookback, date, active security)."""
    wide = rolling_slopes(adjusted_prices, securities, lookbacks, gaps, first_output_idx)
    return to_long(wide, lookbacks)


def trend_reversals(slopes: DataFrame) -> DataFrame:
    """Days on which a trend turned: its sign differs from that of the last trend that had one.

    Missing slopes and those that are 0 at the ten stored places are passed over.
    """
    series = Window.partitionBy("lookback", "security_id").orderBy("date")
    signed = slopes.where(F.round("slope", 10) != 0).withColumns({
        "previous_slope": F.lag("slope").over(series), "previous_date": F.lag("date").over(series)})
    return signed.where(F.signum("slope") != F.signum("previous_slope")).select(
        "lookback", "security_id", "date", F.when(F.col("slope") > 0, "up").otherwise("down").alias("direction"),
        "slope", "previous_slope", "previous_date")
