"""Reading corpus tables and walking Arrow batches in slices of bounded size."""

from __future__ import annotations

import ctypes
import os
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text handled at once inside a task: the working arrays of the vectorised
# operators take some tens of bytes for each byte of text.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Send rows with whole texts to tasks in smaller Arrow batches than the default of 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def release_unused() -> None:
    """Give freed memory back to the system: workers live on after a task, beside the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim is not None:  # only glibc keeps what numpy frees
        trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds about `max_bytes` of text per slice.

    Rows are never cut: a longer text makes a slice of its own.
    """
    for batch in batches:
        release_unused()
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def unused_name(rows: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `rows` has it in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def learning_rows(doc_id: str = "doc_id"):
    """Rows that models may learn from: three quarters of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4, F.lit(0)) != 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
