import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import slopes
from marketlake.operators.calendar import trading_calendar
from marketlake.sources.tables import load

D0 = dt.date(2025, 1, 6)


def _tables(spark, series: dict[int, list]):
    """Adjusted rows for each security's list of closes (None = no row)."""
    rows = []
    for sid, values in series.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append((sid, D0 + dt.timedelta(days=i), float(v)))
    adjusted = spark.createDataFrame(rows, "security_id bigint, date date, adj_close double") \
        .withColumn("adj_close", F.col("adj_close").cast("decimal(18,6)"))
    securities = spark.createDataFrame([(sid, True) for sid in series],
                                       "security_id bigint, is_active boolean")
    return adjusted, securities


@pytest.mark.parametrize("window,positional,compact", [
    ([1, 2, 3, 4, 5], 1.0, 1.0),
    ([5, 5, 5], 0.0, 0.0),
    ([3, 1, 4, 1, 5], 0.4, 0.4),
    ([10, None, None, 16, 18], 2.0, 4.0),
    ([None, 3, None, 9], 3.0, 6.0),
    ([None, None, 7], None, None),
    ([-3.5, None, -1.25, -4.0], 0.017857142857142856, -0.25),
])
def test_window_cases(spark, window, positional, compact):
    # Security 2 has a price every day so every date is a calendar day.
    n = len(window)
    adjusted, securities = _tables(spark, {1: window, 2: list(range(1, n + 1))})
    for gaps, want in (("positional", positional), ("compact", compact)):
        out = slopes.rolling_slope(adjusted, securities, [n], gaps)
        got = out.filter((F.col("security_id") == 1) & (F.col("date") == D0 + dt.timedelta(n - 1)))
        value = got.first()["slope"]
        assert (value is None and want is None) or value == pytest.approx(want, abs=1e-12)


def _brute(values, n, compact):
    out = {}
    for i in range(n - 1, len(values)):
        ys = np.array([np.nan if v is None else v for v in values[i - n + 1:i + 1]], float)
        xs = np.arange(i - n + 1, i + 1, dtype=float)
        m = ~np.isnan(ys)
        if m.sum() < 2:
            out[i] = None
            continue
        x = np.arange(m.sum(), dtype=float) if compact else xs[m]
        y = ys[m]
        out[i] = float(((x - x.mean()) * (y - y.mean())).mean() / ((x - x.mean()) ** 2).mean())
    return out


def test_rolling_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    series = {}
    for sid in range(1, 5):
        vals = list(np.round(rng.uniform(10, 200, 60), 6))
        for k in rng.choice(60, 18, replace=False):
            vals[int(k)] = None
        series[sid] = vals
    series[9] = list(range(1, 61))
    adjusted, securities = _tables(spark, series)
    for gaps in ("positional", "compact"):
        got = {(r.lookback, r.date, r.security_id): r.slope for r in
               slopes.rolling_slope(adjusted, securities, [5, 10, 30], gaps).collect()}
        for sid, vals in series.items():
            for n in (5, 10, 30):
                for i, want in _brute(vals, n, gaps == "compact").items():
                    value = got[(n, D0 + dt.timedelta(i), sid)]
                    assert (value is None) == (want is None)
                    if want is not None:
                        assert value == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_modes_agree_without_holes(spark):
    adjusted, securities = _tables(spark, {1: [float(v * v % 17) for v in range(40)]})
    a = slopes.rolling_slope(adjusted, securities, [10, 20], "positional")
    b = slopes.rolling_slope(adjusted, securities, [10, 20], "compact")
    assert sorted(a.collect()) == sorted(b.collect())


def test_lookback_longer_than_calendar_gives_nothing(spark):
    adjusted, securities = _tables(spark, {1: [1.0, 2.0, 3.0]})
    assert slopes.rolling_slope(adjusted, securities, [10], "positional").count() == 0


def test_latest_day_equals_last_rolling_day(spark, small):
    adjusted = load(spark, small, "adjusted_prices")
    securities = load(spark, small, "securities")
    cal = trading_calendar(adjusted)
    n_days = cal.count()
    full = slopes.rolling_slope(adjusted, securities, [20, 50], "positional")
    last = full.filter(F.col("date") == cal.agg(F.max("date")).first()[0])
    only = slopes.to_long(slopes.rolling_slopes(adjusted, securities, [20, 50], "positional",
                                                first_output_idx=n_days - 1), [20, 50])
    assert sorted(last.collect()) == sorted(only.collect())


def test_exchanges_do_not_grow_with_lookbacks(spark, small):
    adjusted = load(spark, small, "adjusted_prices")
    securities = load(spark, small, "securities")

    def exchanges(lookbacks):
        plan = slopes.rolling_slopes(adjusted, securities, lookbacks, "positional")
        text = plan._jdf.queryExecution().executedPlan().toString()
        return text.count("Exchange hashpartitioning")

    assert exchanges([10]) == exchanges(list(slopes.LOOKBACKS))
