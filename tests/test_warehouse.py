"""Merges read and write only the partitions that they change."""

import datetime as dt

from marketlake.plans import adjusted as adj_plans
from marketlake.session import scratch_folder
from marketlake.sources.tables import load
from marketlake.sources.warehouse import Warehouse


def _files(df):
    return {f.split("/adjusted_prices")[1] for f in df.inputFiles()}


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_one_day_upsert_writes_one_month(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "test-month"))
    store.overwrite("adjusted_prices", load(spark, small, "adjusted_prices"))
    store.overwrite("securities", load(spark, small, "securities"))
    before = _files(spark.read.parquet(store.path("adjusted_prices")))
    adj_plans.adjusted_latest_upsert(store, load(spark, small, "daily_bars"))
    after = _files(spark.read.parquet(store.path("adjusted_prices")))
    assert len(before) > 10 and {f.split("/")[1] for f in before ^ after} == {"month=2025-11-01"}


def test_merge_reads_one_month(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "test-read"))
    store.overwrite("adjusted_prices", load(spark, small, "adjusted_prices"))
    day = spark.sql("SELECT date'2025-10-07' date")
    for rows in (store.partitions_of("adjusted_prices", day), store.read("adjusted_prices", dt.date(2025, 10, 7), dt.date(2025, 10, 7))):
        filters = _plan(rows).split("PartitionFilters: [")[1].split("]")[0]
        assert "month" in filters and rows.count() > 0
    assert {r.date.month for r in store.partitions_of("adjusted_prices", day).collect()} == {10}


def test_seed_is_read_where_nothing_was_written(spark, small):
    store = Warehouse(spark, scratch_folder(spark, "test-seed"), seed_folder=small)
    seed = load(spark, small, "adjusted_prices")
    old = seed.where("date >= '2025-10-01' and date < '2025-11-01'").limit(1)
    changed = old.selectExpr("* except (volume)", "-5L volume").checkpoint()
    store.replace_groups("adjusted_prices", changed, ["security_id", "date"])
    folders = {f.split("/")[1] for f in _files(spark.read.parquet(store.changes_path("adjusted_prices")))}
    assert folders == {"month=2025-10-01"}
    table = store.read("adjusted_prices")
    assert table.count() == seed.count() and table.where("volume = -5").count() == 1
    store.append("adjusted_prices", changed.selectExpr("* except (date)", "date'2031-01-02' date"))
    assert store.read("adjusted_prices").count() == seed.count() + 1
    assert not store.written("adjusted_prices")
