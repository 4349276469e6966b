"""Reading landed input tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import configure

DAILY_BAR_MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
INTERVAL_BAR_MEASURES = ("open", "high", "low", "close", "volume")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (or ``<folder>/<name>``).

    Only a missing path leads to the second name; unreadable files raise.
    """
    configure(spark)
    base = folder.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.read.parquet(f"{base}/{name}")


def path_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")


def typed_daily_bars(df: DataFrame) -> DataFrame:
    """The fixed daily-bar schema; decimal measures are accepted and cast."""
    require_columns(df, ("symbol", "date", *DAILY_BAR_MEASURES, "polled_at"), "daily bars")
    return df.select(
        F.col("symbol").cast("string"), F.col("date").cast("date"),
        *[F.col(m).cast("double").alias(m) for m in DAILY_BAR_MEASURES],
        F.col("polled_at").cast("timestamp"))


def typed_interval_bars(df: DataFrame) -> DataFrame:
    require_columns(df, ("symbol", "interval", "ts", *INTERVAL_BAR_MEASURES, "polled_at"),
                    "interval bars")
    return df.select(
        F.col("symbol").cast("string"), F.col("interval").cast("string"),
        F.col("ts").cast("timestamp"),
        *[F.col(m).cast("double").alias(m) for m in INTERVAL_BAR_MEASURES],
        F.col("polled_at").cast("timestamp"))
