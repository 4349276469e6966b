"""Pivot and unpivot of the long price table against a pandas brute force."""

import decimal
import os

import pandas as pd
import pytest

from marketlake.operators.reshape import pivot_wide, universe_grid, unpivot_long
from marketlake.sources.tables import load
from marketlake.sources.universe import universe_load


def _cell(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pivot_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    uni = universe_load(load(spark, path, "universe"))
    names = [r["column_name"] for r in uni.orderBy("ordinal").collect()]
    got = pivot_wide(load(spark, path, "prices"), uni, "high")
    assert got.columns == ["date", *names]

    raw = pd.read_parquet(os.path.join(path, "prices.parquet"))
    raw = raw[raw["field"] == "high"]
    want = {}
    for d in raw["date"].unique():
        want[pd.Timestamp(d).date()] = {n: None for n in names}
    for r in raw.itertuples():
        if r.symbol in names:
            day = want[pd.Timestamp(r.date).date()]
            v = _cell(r.value)
            if v is not None and (day[r.symbol] is None or v > day[r.symbol]):
                day[r.symbol] = v
    rows = {r["date"]: {n: r[n] for n in names} for r in got.collect()}
    assert rows == want

    long = unpivot_long(got)
    assert long.count() == len(want) * len(names)


def test_grid_broadcasts_the_symbol_list(spark):
    uni = spark.createDataFrame([(1, "A", "a"), (2, "B", "b")], "ordinal int, yf_ticker string, column_name string")
    grid = universe_grid(spark.createDataFrame([("close",), ("high",)], "field string"), uni)
    assert sorted(tuple(r) for r in grid.collect()) == [
        ("close", "A", "a"), ("close", "B", "b"), ("high", "A", "a"), ("high", "B", "b")]
    assert "rightHint=(strategy=broadcast)" in grid._jdf.queryExecution().optimizedPlan().toString()


def test_unpivot_labels(spark):
    wide = spark.createDataFrame([(None, 1.5, None)], "date date, slope_ab double, cd double")
    assert sorted((r.label, r.value) for r in unpivot_long(wide, "double").collect()) == [("CD", None), ("Slope AB", 1.5)]


def test_pivot_plan_has_no_expression_per_symbol(spark):
    uni = spark.createDataFrame([(i + 1, f"s{i}") for i in range(300)], "ordinal int, column_name string")
    prices = spark.createDataFrame([("close", "s7", 2)], "field string, symbol string, value int").selectExpr(
        "field", "date'2025-01-02' date", "symbol", "cast(value as decimal(18,6)) value")
    wide = pivot_wide(prices, uni)
    assert [c for c, v in wide.first().asDict().items() if v is not None] == ["date", "s7"]
    assert "pivot" not in wide._jdf.queryExecution().optimizedPlan().toString().lower()
