"""Workbooks landing in a folder, each ingested exactly once.

A workbook can land in several parts. The rows of every workbook that the
stream loads are kept, and each new part loads the whole workbook again: the
greatest row number of a ticker wins over all parts. Parts of one workbook have
one modification time; rows of a newer copy are skipped, like all files that the
ledger named before they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.dates import as_timestamp
from marketlake.operators.snapshots import workbook_scan
from marketlake.plans.snapshots import OUTPUT_COLUMNS, dated_files, load_workbooks
from marketlake.schemas import LANDED_WORKBOOKS, conform
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import file_stream, run_available


def handle_batch(store: Warehouse, batch: DataFrame, run_at) -> None:
    now = F.lit(as_timestamp(run_at))
    rows = conform(workbook_scan(batch), LANDED_WORKBOOKS).checkpoint()
    files, _ = dated_files(store, rows.select("filename").distinct(), now)
    landed = store.partitions_of("landed_workbooks", rows).checkpoint()
    copies = landed.select("filename", F.col("modified_at").alias("landed_at")).distinct()
    ledger = store.read("files_processed").select("filename", F.lit(True).alias("listed"))
    candidates = rows.join(files, "filename").join(copies, "filename", "left").join(ledger, "filename", "left")
    accepted = candidates.where("landed_at <=> modified_at or (landed_at is null and listed is null)")
    parts = accepted.select(*rows.columns).checkpoint()
    if parts.isEmpty():
        return
    new = parts.join(landed, ["filename", "row_no"], "left_anti")
    store.append("landed_workbooks", new)
    load_workbooks(store, store.partitions_of("landed_workbooks", parts), now)


def loaded_snapshots(store: Warehouse) -> DataFrame:
    """Identity, membership and fundamentals side by side per (ticker, date)."""
    keys = ["ticker", "date"]
    ident = store.read("identity").select(*keys, "isin", "name")
    member = store.read("index_membership").select(*keys, "in_sp500", "in_dji", "in_nasdaq100")
    funda = store.read("fundamentals").select(*keys, "market_cap", "pe", "pb")
    return ident.join(member, keys, "full_outer").join(funda, keys, "full_outer").select(
        *OUTPUT_COLUMNS)


def stream_snapshots(store: Warehouse, landing: str, schema: StructType, checkpoint: str,
                     run_at, once: bool = True, max_files_per_trigger: int | None = None,
                     after_batch=None) -> DataFrame:
    """Run the stream; returns every (ticker, date) loaded so far."""
    stream = file_stream(store.spark, landing, schema, max_files_per_trigger)
    run_available(stream, lambda batch: handle_batch(store, batch, run_at), checkpoint, once, after_batch=after_batch)
    return loaded_snapshots(store)
