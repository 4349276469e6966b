"""Bars appended from intraday and daily polls by high-water mark.

The stream keeps the bars it has added beside the poll that each came from, by
day of polls. A batch reads only the days from its own oldest poll on, which is
today's folder as long as polls arrive in order. If an older poll arrives late,
bars of newer polls that it overtakes are taken back. Marks only ever rise, so
a late bar stays late and need not be kept: the bars added before tell all marks,
and a batch only adds to them. Bars that other jobs stored are never changed,
removed or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bars import (BAR_COLUMNS, bars_beyond_marks, counted_polls, high_water_marks,
                                       latest_stored, newest_by_poll, rejected_bars)
from marketlake.schemas import INTERVAL_POLLS
from marketlake.session import written_out
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import file_stream, run_available

KEY = ["symbol", "interval"]
BAR, POLL = [*KEY, "ts"], [*KEY, "polled_at"]
BEFORE_ALL_POLLS = "1900-01-01"


def handle_batch(store: Warehouse, batch: DataFrame) -> None:
    counted = counted_polls(batch)
    polls = written_out(newest_by_poll(counted), "polls")
    since = polls.agg(F.to_date(F.min("polled_at"))).first()[0]
    if since is None:
        return
    if not store.written("bar_marks"):
        first = latest_stored(store.read("bars")).withColumnRenamed("stored_max", "ts")
        store.overwrite("bar_marks", first.withColumn("date", F.lit(BEFORE_ALL_POLLS).cast("date")))

    keys = polls.select(*KEY).distinct()
    known = store.read("polled_bars", since).join(keys, KEY, "left_semi")
    earlier = store.read("bar_marks").where(F.col("date") < F.lit(since)).groupBy(*KEY).agg(F.max("ts").alias("stored_max"))
    newest = polls.where("ts is not null").unionByName(known.select(*POLL, "ts"))
    in_batch = polls.select(*POLL, F.lit(True).alias("in_batch"))
    marks = written_out(high_water_marks(newest, earlier).join(in_batch, POLL, "left"), "marks")
    judged = written_out(bars_beyond_marks(counted, known.join(polls.select(*POLL), POLL, "left_semi"), marks), "judged")

    # What the stream has not added before but is stored belongs to another job.
    fresh = judged.where("ts is not null and stamp is not null and (seen_stamp is null or stamp > seen_stamp)")
    foreign = store.partitions_of("bars", fresh).select(*BAR).join(known.select(*BAR), BAR, "left_anti")
    store.append("polled_bars", fresh.join(foreign, BAR, "left_anti"))

    added = store.read("polled_bars", since).join(keys, KEY, "left_semi")
    days = added.groupBy(*KEY, F.to_date("polled_at").alias("date")).agg(F.max("ts").alias("ts"))
    store.replace_groups("bar_marks", days, [*KEY, "date"])
    # Bars of this batch's polls, and all places where a bar was taken back.
    accepted = F.col("mark").isNull() | (F.col("ts") > F.col("mark"))
    touched = added.join(marks, POLL).groupBy(*BAR).agg(
        *[F.max_by(c, F.when(accepted, F.col("stamp"))).alias(c) for c in BAR_COLUMNS if c not in BAR],
        F.bool_or(accepted).alias("accepted"), F.bool_or(~accepted | F.col("in_batch").isNotNull()).alias("touched"))
    touched = written_out(touched.where("touched"), "touched")
    if not touched.isEmpty():
        kept = store.partitions_of("bars", touched).join(touched, BAR, "left_anti")
        store.replace_partitions("bars", kept.unionByName(touched.where("accepted").select(*kept.columns)))

    rejected = rejected_bars(counted).distinct().groupBy(*POLL).agg(F.count("*").alias("rejected"))
    counts = judged.groupBy(*POLL).agg(
        F.max("mark").alias("high_water_mark"), F.count("ts").alias("new_bars"), F.sum(F.when(F.col("ts").isNull(), F.col("bars"))).alias("late_bars"))
    report = polls.select(*POLL).join(counts, POLL, "left").join(rejected, POLL, "left")
    store.replace_groups("bar_runs", report.fillna(0, ["new_bars", "late_bars", "rejected"]), POLL)


def stream_bars(store: Warehouse, landing: str, checkpoint: str, once: bool = True,
                max_files_per_trigger: int | None = None, after_batch=None) -> DataFrame:
    """Run the stream; returns the full bars table afterwards.

    ``bar_runs`` tells for each poll how many new, late and rejected bars it
    had when it was read.
    """
    stream = file_stream(store.spark, landing, INTERVAL_POLLS.schema, max_files_per_trigger)
    run_available(stream, lambda batch: handle_batch(store, batch), checkpoint, once, after_batch=after_batch)
    return store.read("bars").select(*BAR_COLUMNS)
