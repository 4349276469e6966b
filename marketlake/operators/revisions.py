"""What the provider said at which time, and what loads turn away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import WORKBOOK_NAME_PATTERN, snapshot_date_parts
from marketlake.functions.numbers import nan_to_null, strip
from marketlake.operators.bars import rejected_bars
from marketlake.sources.tables import typed_daily_bars


def price_revisions(daily_bars: DataFrame) -> DataFrame:
    """Versions of each symbol's close and adjusted close of a day, with the time each was valid.

    A poll with other values starts a version, even if they were valid before;
    a poll that lacks the day changes nothing. The last version is open.
    """
    values = ["close", "adj_close"]
    rows = typed_daily_bars(daily_bars).select(
        "symbol", "date", "polled_at", *[nan_to_null(F.col(c)).alias(c) for c in values]).distinct()
    day = Window.partitionBy("symbol", "date").orderBy("polled_at")
    same = F.lag("polled_at").over(day).isNotNull()
    for column in values:
        same &= F.col(column).eqNullSafe(F.lag(column).over(day))
    versions = rows.withColumn("starts", (~same).cast("int")).withColumn("version", F.sum("starts").over(day).cast("int"))
    spans = versions.groupBy("symbol", "date", "version").agg(
        F.min("polled_at").alias("valid_from"), *[F.first(c).alias(c) for c in values], F.count("*").alias("polls"))
    return spans.select(
        "symbol", "date", "version", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("symbol", "date").orderBy("version")).alias("valid_to"), *values, "polls")


REJECTED_KEY = ["source", "symbol", "date", "interval", "ts", "polled_at", "filename", "row_no"]


def rejected_input(daily_bars: DataFrame, interval_bars: DataFrame, workbook_rows: DataFrame, securities: DataFrame) -> DataFrame:
    """Every landed item that the loads turn away, once, with the first reason that applies.

    ``landed_rows`` counts the rows it stands for: copies of a bar, or all rows
    of a rejected workbook. Daily bars count for known securities only.
    """
    bars = rejected_bars(interval_bars).select(
        F.lit("interval_bars").alias("source"), F.lit("missing_price").alias("reason"), "symbol", "interval", "ts", "polled_at")

    close, adj_close = nan_to_null(F.col("close")), nan_to_null(F.col("adj_close"))
    known = securities.select(F.col("yf_ticker").alias("symbol"))
    days = typed_daily_bars(daily_bars).join(known, "symbol", "left_semi").select(
        F.lit("daily_bars").alias("source"),
        F.when(close.isNull(), "missing_close").when(adj_close.isNull(), "missing_adj_close")
        .when(close == 0, "zero_close").alias("reason"), "symbol", "date", "polled_at")

    status = snapshot_date_parts(F.col("filename"))[1]
    is_workbook = F.col("filename").rlike(WORKBOOK_NAME_PATTERN)
    files = workbook_rows.withColumn("reason", F.when(~is_workbook, "bad_name").when(status != "ok", "bad_date"))
    whole = files.select(F.lit("workbook_file").alias("source"), "reason", "filename")
    ticker = F.nullif(strip(F.col("ticker")), F.lit(""))
    rows = files.where("reason is null").select("filename", F.col("row_no").cast("int"), ticker.alias("symbol"))
    last = rows.where("symbol is not null").groupBy("filename", "symbol").agg(F.max("row_no").alias("last"))
    cells = rows.join(last, ["filename", "symbol"], "left").select(
        F.lit("workbook_row").alias("source"),
        F.when(F.col("symbol").isNull(), "blank_ticker").when(F.col("row_no") < F.col("last"), "repeated_ticker").alias("reason"),
        "symbol", "filename", "row_no")

    items = days
    for more in (bars, whole, cells):
        items = items.unionByName(more, allowMissingColumns=True)
    return items.where("reason is not null").groupBy(*REJECTED_KEY).agg(
        F.first("reason").alias("reason"), F.count("*").alias("landed_rows")).select(
        "source", "reason", *REJECTED_KEY[1:], "landed_rows")
