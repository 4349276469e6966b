"""Ad-hoc SQL with bound parameters and the table sink, against brute force."""

import datetime as dt
import os
import uuid

import pandas as pd
import pytest

from marketlake import jobs
from marketlake.session import scratch_folder
from marketlake.sources.sink import table_sink
from marketlake.sources.tables import load
from marketlake.sources.warehouse import Warehouse

TABLES = ("prices", "adjusted_prices", "securities", "bars")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bound_parameters_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    start, end = dt.date(2025, 3, 1), dt.date(2025, 10, 31)
    got = jobs.sql_query(spark, path, args={"start": start, "end": end, "active": True})
    got = {r["yf_ticker"]: (r["days"], r["first_date"], r["last_date"], r["max_adj_close"])
           for r in got.collect()}

    adj = pd.read_parquet(os.path.join(path, "adjusted_prices.parquet"))
    sec = pd.read_parquet(os.path.join(path, "securities.parquet"))
    both = adj.merge(sec[["security_id", "yf_ticker", "is_active"]], on="security_id")
    both["date"] = pd.to_datetime(both["date"]).dt.date
    both = both[(both["date"] >= start) & (both["date"] <= end) & both["is_active"].eq(True)]
    want = {}
    for t, g in both.groupby("yf_ticker"):
        closes = [v for v in g["adj_close"] if v is not None and not pd.isna(v)]
        want[t] = (len(g), min(g["date"]), max(g["date"]), max(closes) if closes else None)
    assert got == want


def test_sink_creates_once_and_replaces_prices(spark, small):
    store = Warehouse(spark, scratch_folder(spark, f"test-sink-{uuid.uuid4().hex[:6]}"))
    tables = {n: load(spark, small, n) for n in TABLES}
    first = {r["table_name"]: (r["action"], r["rows"]) for r in table_sink(store, tables).collect()}
    assert first == {n: ("replaced" if n == "prices" else "created", tables[n].count())
                     for n in TABLES}
    second = {r["table_name"]: r["action"] for r in table_sink(store, tables).collect()}
    assert second == {n: "replaced" if n == "prices" else "kept" for n in TABLES}
    for n in TABLES:
        stored = store.read(n)
        cols = [c for c in tables[n].columns if c in stored.columns]
        assert sorted(stored.select(*cols).collect()) == sorted(tables[n].select(*cols).collect())
