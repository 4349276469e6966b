"""Live close, high and low rows kept current from daily polls.

Only polls stamped inside the market session trigger an update.  For each
UTC date of such polls the result is the live upsert as of the newest
counted poll of that date, computed over every poll archived so far; a
date is recomputed when a batch brings a newer counted poll or a poll
older than the one it was last based on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import in_market_session
from marketlake.operators.joins import broadcast_if_small
from marketlake.operators.reports import price_runs
from marketlake.plans.wide import PRICE_COLUMNS, live_rows, overwrite_dates
from marketlake.schemas import DAILY_POLLS
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import file_stream, run_available


def handle_batch(store: Warehouse, universe: DataFrame, batch: DataFrame) -> None:
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        store.append("daily_polls", batch)
        counted = batch.filter(in_market_session(F.col("polled_at")))
        first, last = counted.agg(F.to_date(F.min("polled_at")), F.to_date(F.max("polled_at"))).first()
        if first is not None:  # a poll can land in parts, so its coverage is that of all rows so far
            whole = store.read("daily_polls", first, last).join(counted.select("polled_at").distinct(), "polled_at", "left_semi")
            store.replace_groups("price_runs", price_runs(whole, universe, store.read("securities")), ["polled_at", "table_name"])
        # One row per poll date: the newest counted poll of that date in the batch.
        newest = counted.groupBy(F.to_date("polled_at").alias("date")).agg(
            F.max("polled_at").alias("at"))
        oldest_new = batch.agg(F.min("polled_at")).first()[0]
        # Only dates last based on a poll at or after the batch's oldest poll
        # can change the outcome: an older-based date is recomputed anyway
        # when the batch has a newer poll for it, and left alone otherwise.
        # The filter reaches the scan, so each batch reads recent rows only.
        applied = (store.read("live_prices").filter(F.col("polled_at") >= F.lit(oldest_new))
                   .groupBy("date").agg(F.max("polled_at").alias("applied")))
        # Dates to recompute: a newer counted poll arrived, or an older poll
        # arrived that an applied date's download may now include.
        times = (newest.join(applied, "date", "full_outer")
                 .select("date", F.greatest("at", "applied").alias("at"),
                         ((F.col("applied").isNull() | (F.col("at") > F.col("applied")))
                          | (F.col("applied") >= F.lit(oldest_new))).alias("todo"))
                 .filter("todo").drop("todo").checkpoint(eager=True))
        if times.isEmpty():
            return
        rows = live_rows(store.read("daily_polls"), universe, times).join(
            broadcast_if_small(times), "date").checkpoint(eager=True)
        live = rows.withColumnRenamed("at", "polled_at")
        store.replace_groups("live_prices", live, ["field", "date"])
        overwrite_dates(store, rows.select(*PRICE_COLUMNS))
    finally:
        batch.unpersist()


def stream_wide_prices(store: Warehouse, universe: DataFrame, landing: str, checkpoint: str,
                       once: bool = True,
                       max_files_per_trigger: int | None = None, after_batch=None) -> DataFrame:
    """Run the stream over ``landing``; returns the live rows of every updated date.

    ``price_runs`` tells for each poll how many listed symbols it covered.
    """
    stream = file_stream(store.spark, landing, DAILY_POLLS.schema, max_files_per_trigger)
    run_available(stream, lambda df: handle_batch(store, universe, df), checkpoint, once, after_batch=after_batch)
    return store.read("live_prices").select("field", "date", "symbol", "value", "source_date")
