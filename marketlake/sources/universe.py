"""The symbol list: provider symbols, aliases and derived column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.identifiers import column_style
from marketlake.functions.numbers import strip


def tidy_universe(universe: DataFrame) -> DataFrame:
    """Both fields stripped; lines with an empty symbol or alias dropped."""
    return (universe.select(
                F.col("line_no").cast("long").alias("line_no"),
                strip(F.col("yf_ticker")).alias("yf_ticker"),
                strip(F.col("ticker")).alias("alias"))
            .filter((F.col("yf_ticker") != "") & (F.col("alias") != "")))


def universe_load(universe: DataFrame) -> DataFrame:
    """Listed symbols in file order, one per column name (the first line wins).

    Columns: ordinal (1-based rank among kept lines), line_no, yf_ticker,
    alias, column_name.  The symbol list is a small dimension (one row per
    listed security), so the final file-order numbering runs in one task.
    """
    tidy = tidy_universe(universe).withColumn("column_name", column_style(F.col("alias")))
    first = tidy.groupBy("column_name").agg(F.min("line_no").alias("line_no"))
    kept = tidy.join(first, ["column_name", "line_no"], "left_semi")
    ordinal = F.row_number().over(Window.orderBy("line_no"))
    return kept.select(ordinal.cast("int").alias("ordinal"), "line_no", "yf_ticker", "alias",
                       "column_name")


def first_line_per_symbol(universe: DataFrame) -> DataFrame:
    """Tidy universe keeping only the first line per provider symbol."""
    tidy = tidy_universe(universe)
    first = tidy.groupBy("yf_ticker").agg(F.min("line_no").alias("line_no"))
    return tidy.join(first, ["yf_ticker", "line_no"], "left_semi")
