"""Load each new dated workbook once into the three snapshot tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_timestamp
from marketlake.operators import snapshots as snap
from marketlake.operators.joins import broadcast_if_small
from marketlake.schemas import FUNDAMENTALS, IDENTITY, INDEX_MEMBERSHIP
from marketlake.sources.warehouse import Warehouse

OUTPUT_COLUMNS = ["ticker", "date", "isin", "name", "in_sp500", "in_dji", "in_nasdaq100",
                  "market_cap", "pe", "pb"]


def load_workbooks(store: Warehouse, rows: DataFrame, run_at: Column) -> tuple[DataFrame, DataFrame]:
    """Write all rows of dated workbooks, then their ledger rows; returns both."""
    typed = snap.latest_per_ticker_date(snap.snapshot_normalize(rows)).checkpoint(eager=True)
    for spec in (IDENTITY, INDEX_MEMBERSHIP, FUNDAMENTALS):
        part = typed.select(*[c for c in spec.columns if c in typed.columns])
        store.replace_groups(spec.name, part, ["ticker", "date"])
    counts = rows.groupBy("filename").agg(F.count("*").cast("int").alias("rows_ingested"))
    ledger = counts.withColumn("processed_at", run_at).checkpoint()
    store.replace_groups("files_processed", ledger, ["filename"])
    return typed.select(*OUTPUT_COLUMNS), ledger


def dated_files(store: Warehouse, files: DataFrame, run_at: Column) -> tuple[DataFrame, DataFrame]:
    """Names that give a date, and the rest; the rest is kept in ``rejected_files``."""
    dated = snap.snapshot_dates(files)
    rejected = dated.where("status <> 'ok'").withColumn("found_at", run_at).checkpoint()
    if not rejected.isEmpty():
        store.replace_groups("rejected_files", rejected, ["filename"])
    return dated.where("status = 'ok'").select("filename"), rejected


def snapshot_ingest(store: Warehouse, workbook_rows: DataFrame,
                    run_at=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load unprocessed dated workbooks; the ledger is written after the data.

    Returns (loaded rows per (ticker, date), ledger rows added, quarantined
    files whose name yields no valid date).
    """
    now = F.lit(as_timestamp(run_at)) if run_at is not None else F.current_timestamp()
    todo = snap.unprocessed_files(workbook_rows, store.read("files_processed"))
    loadable, rejected = dated_files(store, todo, now)
    loadable = loadable.checkpoint()  # before the ledger names these files
    rows = workbook_rows.join(broadcast_if_small(loadable), "filename", "left_semi")
    return *load_workbooks(store, rows, now), rejected
