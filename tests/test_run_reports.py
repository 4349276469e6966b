"""Reports, index membership and performance on small made-up rows."""

from pyspark.sql import functions as F

from marketlake.operators.analytics import performance_summary
from marketlake.operators.reports import slope_table_stats


def test_performance_of_closes_with_holes(spark):
    closes = {1: (100, 120, None, 90, 108), 2: (5, None, None, None, None), 3: (3, 0, 4, 5, 6)}
    rows = [(s, f"2025-01-0{d + 1}", v) for s, values in closes.items() for d, v in enumerate(values)]
    adjusted = spark.createDataFrame(rows, "security_id long, date string, adj_close int").withColumn("date", F.to_date("date"))
    securities = spark.createDataFrame([(i, f"S{i}", f"s{i}", i != 5) for i in (1, 2, 3, 4, 5)],
                                       "security_id long, yf_ticker string, column_name string, is_active boolean")
    got = {r.security_id: r for r in performance_summary(adjusted, securities).collect()}
    assert {i: r.days for i, r in got.items()} == {1: 4, 2: 1, 3: 5, 4: 0}
    assert abs(got[1].total_return - 0.08) < 1e-12 and abs(got[1].max_drawdown + 0.25) < 1e-12
    assert all(got[i].total_return is None and got[i].volatility is None and got[i].max_drawdown is None for i in (2, 3, 4))
    last = performance_summary(adjusted, securities, n=2).where("security_id = 1").first()
    assert last.days == 2 and abs(last.total_return - 0.2) < 1e-12 and last.volatility is None


def test_slope_table_stats_count_dates_and_securities(spark):
    slopes = spark.createDataFrame(
        [(10, "2025-01-02", 1, 0.0), (10, "2025-01-02", 2, None), (10, "2025-01-03", 1, 1.0), (20, "2025-01-03", 3, 2.0)],
        "lookback int, date string, security_id long, slope double").withColumn("date", F.to_date("date"))
    got = {r.lookback: (r.rows, str(r.first_date), str(r.last_date), r.securities, r.slopes)
           for r in slope_table_stats(slopes, (10, 20, 30)).collect()}
    assert got == {10: (2, "2025-01-02", "2025-01-03", 1, 2), 20: (1, "2025-01-03", "2025-01-03", 1, 1),
                   30: (0, "None", "None", 0, 0), None: (3, "2025-01-02", "2025-01-03", 2, 3)}
    assert slope_table_stats(slopes.limit(0), (10,)).count() == 2
