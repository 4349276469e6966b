"""Newest-day adjusted rows kept current from daily polls.

Each counted poll (stamped inside the market session) upserts the adjusted rows
of its own newest day. Polls are archived by day, so the newest day of a poll
that arrives in parts is that of the whole poll. A batch works out anew the days
that its polls decide: values come from the latest poll, the raw close from the
row stored before the stream or else from the earliest poll.

A day's rows are saved as they were before the stream first writes them, and
the marks of the polls that decided them are written last. A batch that is
handled again finds both and reaches the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_timestamp, in_market_session
from marketlake.operators.adjusted import ADJUSTED_COLUMNS, adjustment_factors
from marketlake.operators.merge import insert_only
from marketlake.schemas import DAILY_POLLS
from marketlake.sources.feeds import nan_as_null
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import file_stream, run_available

KEYS = ["security_id", "date"]


def newest_days(polls: DataFrame) -> DataFrame:
    """The newest day of each poll."""
    return polls.groupBy("polled_at").agg(F.max("date").alias("date"))


def handle_batch(store: Warehouse, batch: DataFrame, run_at) -> None:
    counted = batch.where(in_market_session(F.col("polled_at"))).checkpoint()
    first, last = counted.agg(F.to_date(F.min("polled_at")), F.to_date(F.max("polled_at"))).first()
    if first is None:
        return
    store.append("daily_polls", counted)
    polls = counted.select("polled_at").distinct()
    whole = store.read("daily_polls", first, last).join(polls, "polled_at", "left_semi")
    newest = newest_days(whole).checkpoint()
    # A part of a poll that came earlier may have decided an older day.
    marks = store.read("adjusted_poll_marks", whole.agg(F.min("date")).first()[0])
    decided = marks.select("date", F.explode(F.array("first_polled_at", "last_polled_at")).alias("polled_at"))
    outdated = decided.join(newest.withColumnRenamed("date", "newest"), "polled_at").where("date < newest").select("date")
    days = newest.select("date").union(outdated).distinct().checkpoint()  # one row a day

    since = min(first, days.agg(F.min("date")).first()[0])
    archived = store.read("daily_polls", since).dropDuplicates(["symbol", "date", "polled_at"])
    deciding = newest_days(archived).join(F.broadcast(days), "date", "left_semi")
    rows = adjustment_factors(nan_as_null(archived.join(deciding, ["polled_at", "date"], "left_semi")),
                              store.read("securities"), keep=["polled_at"])
    polled = rows.groupBy(*KEYS).agg(
        F.max_by(F.struct("adj_factor", "adj_close", "volume"), "polled_at").alias("latest"),
        F.min_by("raw_close", "polled_at").alias("first_close"),
        F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at")).checkpoint()

    stored = store.partitions_of("adjusted_prices", days)
    saved = store.partitions_of("adjusted_before", days)
    new = insert_only(saved, polled.select(*KEYS), KEYS).join(stored.withColumn("stored_before", F.lit(True)), KEYS, "left")
    store.append("adjusted_before", new.fillna(False, ["stored_before"]))

    now = F.lit(as_timestamp(run_at))
    before = store.partitions_of("adjusted_before", days).join(F.broadcast(days), "date", "left_semi")
    both = before.join(polled, KEYS, "left")
    covered = F.col("last_polled_at").isNotNull()
    decided_rows = both.where(covered | F.col("stored_before")).select(
        *KEYS, F.when(F.col("stored_before"), F.col("raw_close")).otherwise(F.col("first_close")).alias("raw_close"),
        *[F.when(covered, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c) for c in ("adj_factor", "adj_close", "volume")],
        F.coalesce("created_at", now).alias("created_at"), F.when(covered, now).otherwise(F.col("updated_at")).alias("updated_at"))
    kept = stored.join(before.select(*KEYS), KEYS, "left_anti")
    store.replace_partitions("adjusted_prices", kept.unionByName(decided_rows))

    other_days = store.partitions_of("adjusted_poll_marks", days).join(F.broadcast(days), "date", "left_anti")
    store.replace_partitions("adjusted_poll_marks", other_days.unionByName(polled.select(*other_days.columns)))


def stream_adjusted_prices(store: Warehouse, landing: str, checkpoint: str, run_at,
                           once: bool = True, max_files_per_trigger: int | None = None,
                           after_batch=None) -> DataFrame:
    """Run the stream; returns all adjusted rows of every day that a poll decided."""
    stream = file_stream(store.spark, landing, DAILY_POLLS.schema, max_files_per_trigger)
    run_available(stream, lambda batch: handle_batch(store, batch, run_at), checkpoint, once, after_batch=after_batch)
    days = newest_days(store.read("daily_polls")).select("date").distinct()
    return (store.read("adjusted_prices").join(F.broadcast(days), "date", "left_semi")
            .select(*ADJUSTED_COLUMNS))
