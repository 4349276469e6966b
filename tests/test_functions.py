import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import identifiers as ident
from marketlake.functions.dates import in_market_session, snapshot_date_parts
from marketlake.functions.numbers import coerce_numeric, flag_truthiness, round_exact


def test_identifier_styles(spark):
    cases = [
        ("BRK-B", "brk_b", "brk_b", "brk_b", "brk_b"),
        ("BRK.B", "brk.b", "brk.b", "brk_b", "brk_b"),
        ("^GSPC", "^gspc", "sp500", "sp500", "_gspc"),
        ("^VIX", "^vix", "vix", "vix", "_vix"),
        ("3M CO", "t_3m_co", "t_3m_co", "t_3m_co", "3m_co"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "alias string")
    a = F.col("alias")
    got = {r[0]: tuple(r[1:]) for r in df.select(
        "alias", ident.table_style(a), ident.column_style(a), ident.slope_style(a),
        ident.snapshot_style(a)).collect()}
    for alias, *want in cases:
        assert got[alias] == tuple(want)


def test_exact_rounding_ties_and_pseudo_ties(spark):
    # 2.675 lies just below its tie in binary; x/128 values are exact ties.
    values = [2.675, 0.0078125, 10.0078125, -0.0078125, 1.0000005, 0.0, -2.5e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_exact(F.col("x"), 6, True).alias("even"),
                     round_exact(F.col("x"), 6, False).alias("away")).collect()
    for r in rows:
        exact = Decimal(r.x)
        assert r.even == exact.quantize(Decimal("1e-6"), ROUND_HALF_EVEN)
        assert r.away == exact.quantize(Decimal("1e-6"), ROUND_HALF_UP)


def test_exact_rounding_where_the_shortest_string_misleads(spark):
    # Above 2**19 a double is spaced wider than 1e-10, so its shortest decimal
    # string can round differently at 10 places than its binary value; values
    # next to powers of two check the mantissa split.
    values = [524288.352022289, 524288.0000000001, 99999999.99999994, 1048576.1234567891,
              2.0 ** 20 - 2.0 ** -33, 2.0 ** 19, 0.1, 3e-11, 7e-11, -524288.352022289]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_exact(F.col("x"), 10, True, 18).alias("even"),
                     round_exact(F.col("x"), 10, False, 18).alias("away"),
                     round_exact(F.col("x"), 6, True).alias("r6")).collect()
    for r in rows:
        exact = Decimal(r.x)
        assert r.even == exact.quantize(Decimal("1e-10"), ROUND_HALF_EVEN)
        assert r.away == exact.quantize(Decimal("1e-10"), ROUND_HALF_UP)
        assert r.r6 == exact.quantize(Decimal("1e-6"), ROUND_HALF_EVEN)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=200))
def test_exact_rounding_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_exact(F.col("x"), 6, True).alias("r6"),
                     round_exact(F.col("x"), 10, True, 18).alias("r10")).collect()
    for r in rows:
        exact = Decimal(r.x)
        assert r.r6 == exact.quantize(Decimal("1e-6"), ROUND_HALF_EVEN)
        if abs(r.x) < 1e8:
            assert r.r10 == exact.quantize(Decimal("1e-10"), ROUND_HALF_EVEN)


def test_rounding_rejects_nan_and_overflow(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1e13,)], "x double")
    assert [r[0] for r in df.select(round_exact(F.col("x"), 6, True)).collect()] == [None] * 3
    # Rounds up to 100.000000, one past the largest DECIMAL(8,6).
    edge = spark.createDataFrame([(99.9999999,)], "x double")
    assert edge.select(round_exact(F.col("x"), 6, True, 8)).first()[0] is None


def test_coerce_numeric(spark):
    cases = {"12.5": Decimal("12.5"), "1e3": Decimal("1000"), " ": None, "1,234": None,
             "#N/A N/A": None, "NaN": None, "inf": None, " 7 ": Decimal("7"), ".5": Decimal("0.5"),
             "+5": Decimal("5"), "12.": Decimal("12")}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", coerce_numeric(F.col("t")).alias("v")).collect()}
    for text, want in cases.items():
        assert (got[text] is None and want is None) or got[text] == want


def test_membership_truthiness(spark):
    schema = "c struct<number double, text string>"
    rows = [((1.0, None),), ((0.0, None),), ((None, None),), ((None, "No"),), ((None, "0"),),
            ((None, " "),), ((None, ""),), (None,), ((float("nan"), None),)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(flag_truthiness(F.col("c"))).collect()]
    assert got == [True, False, False, True, True, True, False, False, False]


def test_snapshot_dates(spark):
    names = ["Muestra_251119.xlsx", "Muestra_690101.xlsx", "Muestra_251340.xlsx",
             "Muestra_final_v2.xlsx", "Muestra_2511190.xlsx"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    d, s = snapshot_date_parts(F.col("filename"))
    got = {r[0]: (r[1], r[2]) for r in df.select("filename", d, s).collect()}
    assert got["Muestra_251119.xlsx"] == (dt.date(2025, 11, 19), "ok")
    assert got["Muestra_690101.xlsx"] == (dt.date(1969, 1, 1), "ok")
    assert got["Muestra_251340.xlsx"] == (None, "invalid")
    assert got["Muestra_final_v2.xlsx"] == (None, "no_date")
    assert got["Muestra_2511190.xlsx"] == (dt.date(2025, 11, 19), "ok")


def test_market_session(spark):
    cases = [("2025-11-19 14:29:59", False), ("2025-11-19 14:30:00", True),
             ("2025-11-19 20:59:59", True), ("2025-11-19 21:00:00", False),
             ("2025-11-22 15:00:00", False), ("2025-12-25 15:00:00", True),
             ("2025-07-01 13:45:00", False)]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t), w) for t, w in cases],
                               "ts timestamp, want boolean")
    for r in df.select(in_market_session(F.col("ts")).alias("got"), "want").collect():
        assert r.got == r.want
