"""Bar loading: append by high-water mark and keep names and sources current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import bars as bar_ops
from marketlake.operators.merge import merge_overwrite
from marketlake.sources.warehouse import Warehouse


def upsert_bar_metadata(store: Warehouse, metadata: DataFrame) -> DataFrame:
    """Upsert names and sources keyed by symbol (a rerun replaces them)."""
    names = merge_overwrite(store.read("names"), metadata.select("symbol", "name"), ["symbol"])
    sources = merge_overwrite(store.read("sources"), metadata.select("symbol", "source"),
                              ["symbol"])
    store.overwrite("names", names)
    store.overwrite("sources", sources)
    return metadata


def bars_ingest(store: Warehouse, interval_bars: DataFrame, universe: DataFrame,
                workbook_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append every poll's new bars, upsert names and sources, report per symbol.

    Returns (full new bars table, report of new rows per symbol and rejected bars).
    """
    appended = bar_ops.append_after_watermark(interval_bars, store.read("bars"))
    written = store.append("bars", appended)
    upsert_bar_metadata(store, bar_ops.bar_metadata(interval_bars, universe, workbook_rows))
    rejected = bar_ops.rejected_bars(interval_bars).groupBy("symbol").agg(
        F.count("*").alias("rejected"))
    report = (written.groupBy("symbol").agg(F.count("*").alias("new_rows"))
              .join(rejected, "symbol", "full_outer").fillna(0))
    return store.read("bars"), report
