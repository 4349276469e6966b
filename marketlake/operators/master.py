"""The security master: ids, column names, names and exchanges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.identifiers import slope_style
from marketlake.sources.universe import universe_load


def profile_names(profiles: DataFrame) -> DataFrame:
    """symbol, name (long name, or short name when it is NULL or empty), exchange."""
    name = F.when(F.col("long_name").isNull() | (F.col("long_name") == ""),
                  F.col("short_name")).otherwise(F.col("long_name"))
    return profiles.select(F.col("symbol").alias("yf_ticker"), name.alias("profile_name"),
                           F.col("exchange").alias("profile_exchange"),
                           F.lit(True).alias("_has_profile"))


def securities_merge(universe: DataFrame, profiles: DataFrame, securities: DataFrame,
                     run_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """New security master and a one-row report (inserted, updated, failed_info).

    Stored symbols in the universe take its column name; name and exchange
    change only to non-NULL profile values; ids, flags, dates and notes
    stay.  New symbols get ids after the largest stored id in file order.
    Stored symbols absent from the universe are unchanged.
    """
    now = run_at if run_at is not None else F.current_timestamp()
    uni = universe_load(universe)
    # A symbol listed under two column names takes the later line's name.
    per_symbol = uni.groupBy("yf_ticker").agg(
        F.min("ordinal").alias("ordinal"),
        F.max_by("column_name", "line_no").alias("new_column_name"))
    incoming = per_symbol.join(profile_names(profiles), "yf_ticker", "left")

    listed = incoming.withColumn("_listed", F.lit(True))
    old = securities.join(listed, "yf_ticker", "left")
    is_listed = F.col("_listed").isNotNull()
    column_name = F.when(is_listed, F.col("new_column_name")).otherwise(F.col("column_name"))
    company = F.coalesce(F.col("profile_name"), F.col("company_name"))
    exchange = F.coalesce(F.col("profile_exchange"), F.col("exchange"))
    changed = is_listed & (
        ~F.col("column_name").eqNullSafe(column_name)
        | ~F.col("company_name").eqNullSafe(company)
        | ~F.col("exchange").eqNullSafe(exchange))
    kept = old.select(
        F.col("security_id").cast("long"), "yf_ticker", column_name.alias("column_name"),
        company.alias("company_name"), exchange.alias("exchange"), "is_active",
        "listed_date", "delisted_date", "notes", "created_at",
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.lit(True).alias("_was_stored"), is_listed.alias("_listed_now"),
        (is_listed & F.col("_has_profile").isNull()).alias("_no_profile"))

    # New symbols: ids continue after the largest stored id, in file order.
    # The ranking runs over the new symbols only (at most the symbol list).
    max_id = securities.agg(F.max("security_id")).first()[0] or 0
    new = listed.join(securities.select("yf_ticker"), "yf_ticker", "left_anti")
    rank = F.row_number().over(Window.orderBy("ordinal"))
    added = new.select(
        (F.lit(int(max_id)) + rank).cast("long").alias("security_id"), "yf_ticker",
        F.col("new_column_name").alias("column_name"),
        F.col("profile_name").alias("company_name"), F.col("profile_exchange").alias("exchange"),
        F.lit(True).alias("is_active"), F.lit(None).cast("date").alias("listed_date"),
        F.lit(None).cast("date").alias("delisted_date"), F.lit(None).cast("string").alias("notes"),
        now.alias("created_at"), now.alias("updated_at"),
        F.lit(False).alias("_was_stored"), F.lit(True).alias("_listed_now"),
        F.col("_has_profile").isNull().alias("_no_profile"))
    result = kept.unionByName(added)
    report = result.agg(
        F.count_if(~F.col("_was_stored")).alias("inserted"),
        F.count_if(F.col("_was_stored") & F.col("_listed_now")).alias("updated"),
        F.count_if(F.col("_listed_now") & F.col("_no_profile")).alias("failed_info"))
    return result.drop("_was_stored", "_listed_now", "_no_profile"), report


def active_securities(securities: DataFrame) -> DataFrame:
    """Active securities in id order; an empty column name falls back to the
    slope style of the provider symbol.  The master is a dimension table (one
    row per security), so the id-order numbering runs in one task."""
    active = securities.filter(F.col("is_active") == F.lit(True))
    name = F.when(F.col("column_name").isNull() | (F.col("column_name") == ""),
                  slope_style(F.col("yf_ticker"))).otherwise(F.col("column_name"))
    return active.select(
        F.col("security_id").cast("long"),
        F.row_number().over(Window.orderBy("security_id")).cast("int").alias("ordinal"),
        "yf_ticker", name.alias("column_name"))


def attach_security_id(feed: DataFrame, securities: DataFrame) -> DataFrame:
    """Inner match of feed ``symbol`` to ``yf_ticker`` (exact; inactive too)."""
    ids = securities.select(F.col("yf_ticker").alias("symbol"), F.col("security_id").cast("long"))
    return feed.join(ids, "symbol", "inner")
