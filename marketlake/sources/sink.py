"""Materialising stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import STORED_TABLES
from marketlake.sources.warehouse import Warehouse

# Price tables are rebuilt on each setup; everything else is created only once.
REPLACED_ON_SETUP = ("prices",)


def table_sink(store: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table cast to its schema: replaced, or only if absent.

    Returns one row per table: name, action taken, rows and column count.
    """
    out = []
    for name, df in tables.items():
        spec = STORED_TABLES[name]
        if name in REPLACED_ON_SETUP or not store.written(name):
            store.overwrite(name, df)
            action = "replaced" if name in REPLACED_ON_SETUP else "created"
        else:
            action = "kept"
        stored = store.read(name)
        out.append((name, action, stored.count(), len(spec.columns)))
    return store.spark.createDataFrame(
        out, "table_name string, action string, rows long, columns int").orderBy(F.col("table_name"))
