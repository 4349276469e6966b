"""Starting a file stream with a foreachBatch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, landing: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_available(stream: DataFrame, handler: Callable[[DataFrame], None], checkpoint: str,
                  once: bool = True, interval: str = "1 minute",
                  after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Process every landed file and wait, or keep polling every ``interval``.

    ``after_batch`` is called with a batch's number once its rows are written
    and before the stream records the batch as done. The returned query can be
    awaited or stopped.
    """
    def handle(batch: DataFrame, number: int) -> None:
        handler(batch)
        if after_batch is not None:
            after_batch(number)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
