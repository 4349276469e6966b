"""Each job with a reference SQL file beside its code agrees with that SQL.

The SQL runs in DuckDB over the same Parquet tables (registered as views
under their table names); the job runs on Spark.  Results are compared as
multisets of rows, NaN read as NULL, decimals and doubles to 1e-6 relative.
"""

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

import marketlake
from marketlake import jobs

SQL_FILES = {p.stem: p for p in sorted(Path(marketlake.__file__).parent.rglob("*.sql"))
             if hasattr(jobs, p.stem)}
TABLES = ("universe", "profiles", "daily_bars", "interval_bars", "securities", "adjusted_prices",
          "prices", "bars", "workbook_rows", "files_processed")


def _value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def _sorted_rows(rows):
    out = [tuple(_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(
        (x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x if x is not None else 0)
        for x in r))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    return a == b


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = _sorted_rows(tuple(r) for r in getattr(jobs, name)(spark, path).collect())
    want = _sorted_rows(_duck(path).execute(SQL_FILES[name].read_text()).fetchall())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_same(a, b) for a, b in zip(g, w))]
    assert not bad, bad[:3]
