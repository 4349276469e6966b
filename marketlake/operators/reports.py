"""Run reports and data checks: table statistics, coverage, gaps, integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import in_market_session
from marketlake.functions.numbers import round_half_up_exact
from marketlake.sources.feeds import nan_as_null
from marketlake.sources.tables import typed_daily_bars
from marketlake.sources.universe import universe_load

WIDE_TABLES = {"closing_prices": "close", "high_prices": "high", "low_prices": "low"}


def table_stats_adjusted(adjusted: DataFrame, name: str = "adjusted_prices") -> DataFrame:
    return adjusted.agg(
        F.lit(name).alias("table_name"), F.count("*").alias("rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct(F.when(F.col("adj_close").isNotNull(), F.col("security_id")))
         .alias("securities"))


def table_stats(prices: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Rows, first and last date and securities with a value, per stored table.

    Wide tables count distinct dates (one row per date in date-by-symbol
    form).  All four statistics come from one grouped pass over ``prices``.
    """
    per_field = prices.groupBy("field").agg(
        F.count_distinct("date").alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("symbol"))).alias("securities"))
    names = prices.sparkSession.createDataFrame(
        [(t, f) for t, f in WIDE_TABLES.items()], "table_name string, field string")
    wide = names.join(per_field, "field", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_date",
        "last_date", F.coalesce("securities", F.lit(0)).cast("long").alias("securities"))
    return wide.unionByName(table_stats_adjusted(adjusted).select(
        "table_name", F.col("rows").cast("long"), "first_date", "last_date",
        F.col("securities").cast("long")))


def coverage(download: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed symbols a download covered: counts, success rate and date span.

    ``listed`` has one row per listed provider symbol (column ``yf_ticker``).
    A symbol is fetched when its download has a non-NULL close on some date.
    """
    fetched_syms = (download.filter(F.col("close").isNotNull()).select("symbol").distinct()
                    .join(listed.select(F.col("yf_ticker").alias("symbol")), "symbol", "left_semi"))
    span = download.join(fetched_syms, "symbol", "left_semi").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    universe_n = listed.count()
    fetched_n = fetched_syms.count()
    rate = (None if universe_n == 0 else
            F.round(F.lit(100.0 * fetched_n).cast("decimal(20,6)") / F.lit(universe_n), 2))
    return span.select(
        F.lit(universe_n).cast("long").alias("universe"),
        F.lit(fetched_n).cast("long").alias("fetched"),
        F.lit(universe_n - fetched_n).cast("long").alias("failed"),
        (rate.cast("decimal(5,2)") if rate is not None
         else F.lit(None).cast("decimal(5,2)")).alias("success_rate"),
        "first_date", "last_date")


def price_runs(daily_bars: DataFrame, universe: DataFrame, securities: DataFrame) -> DataFrame:
    """Per poll in market hours and stored price table: how many listed symbols it brought.

    Close, high and low count on any date of the poll, adjusted prices on its
    newest date and only for symbols that the security master knows.
    """
    rows = nan_as_null(typed_daily_bars(daily_bars)).where(in_market_session(F.col("polled_at")))
    runs = rows.groupBy("polled_at").agg(F.max("date").alias("newest"))
    known = securities.select("yf_ticker", F.lit(1).alias("known")).distinct()
    listed = (universe_load(universe).groupBy("yf_ticker").agg(F.count("*").alias("n"))
              .join(known, "yf_ticker", "left").withColumnRenamed("yf_ticker", "symbol"))
    total, total_known = listed.agg(F.sum("n"), F.sum(F.when(F.col("known") == 1, F.col("n")))).first()
    brought = {t: F.col(f).isNotNull() for t, f in WIDE_TABLES.items()} | {
        "adjusted_prices": (F.col("date") == F.col("newest")) & F.col("adj_close").isNotNull() & (F.col("close") != 0)}
    per_symbol = rows.join(runs, "polled_at").groupBy("polled_at", "symbol").agg(
        *[F.max(F.coalesce(has, F.lit(False))).alias(t) for t, has in brought.items()])
    counted = per_symbol.join(listed, "symbol").withColumn("adjusted_prices", F.col("adjusted_prices") & F.col("known").isNotNull())
    sums = counted.groupBy("polled_at").agg(*[F.sum(F.when(F.col(t), F.col("n"))).alias(t) for t in brought])
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.coalesce(F.col(t), F.lit(0)).alias("fetched"),
                 F.lit((total_known if t == "adjusted_prices" else total) or 0).cast("long").alias("expected"),
                 F.when(F.lit(t == "adjusted_prices"), F.col("newest")).otherwise(F.to_date("polled_at")).alias("target_date"))
        for t in brought]))
    out = runs.join(sums, "polled_at", "left").select("polled_at", tables.alias("t")).select("polled_at", "t.*")
    listed_n = F.lit(total or 0).cast("long")
    rate = F.try_divide((F.col("fetched") * 100).cast("decimal(20,6)"), listed_n.cast("decimal(20,0)"))
    return out.select("polled_at", "table_name", "target_date", listed_n.alias("listed"), "fetched",
                      (F.col("expected") - F.col("fetched")).alias("failed"), F.round(rate, 2).cast("decimal(5,2)").alias("success_rate"))


def slope_table_stats(slopes: DataFrame, lookbacks) -> DataFrame:
    """Dates, span, securities and slopes stored per lookback, and in total (NULL lookback)."""
    filled = F.when(F.col("slope").isNotNull(), F.col("security_id"))
    stats = slopes.rollup("lookback").agg(
        F.count_distinct("lookback", "date").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct(filled).alias("securities"), F.count("slope").alias("slopes")).withColumnRenamed("lookback", "stored")
    every = slopes.sparkSession.createDataFrame([(int(n),) for n in lookbacks] + [(None,)], "lookback int")
    return every.join(stats, F.col("lookback").eqNullSafe(F.col("stored")), "left").drop("stored").fillna(
        0, ["rows", "securities", "slopes"])


def _dupes(df: DataFrame, keys) -> DataFrame:
    """Rows beyond the first per key."""
    return (df.groupBy(*keys).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")))


def integrity_check(securities: DataFrame, adjusted: DataFrame, prices: DataFrame,
                    bars: DataFrame, files_processed: DataFrame) -> DataFrame:
    """Violations of the stored tables' key, unique, not-null, length and
    reference rules; every rule is listed, zero included."""
    checks: list[tuple[str, str, DataFrame]] = [
        ("securities", "pk", _dupes(securities, ["security_id"])),
        ("securities", "unique_yf_ticker", _dupes(securities.filter(F.col("yf_ticker").isNotNull()),
                                                  ["yf_ticker"])),
        ("securities", "unique_column_name",
         _dupes(securities.filter(F.col("column_name").isNotNull()), ["column_name"])),
        ("securities", "not_null", securities.agg(F.count_if(
            F.col("yf_ticker").isNull() | F.col("column_name").isNull()
            | F.col("is_active").isNull()).alias("v"))),
        ("securities", "len_yf_ticker",
         securities.agg(F.count_if(F.char_length("yf_ticker") > 20).alias("v"))),
        ("securities", "len_column_name",
         securities.agg(F.count_if(F.char_length("column_name") > 50).alias("v"))),
        ("securities", "len_exchange",
         securities.agg(F.count_if(F.char_length("exchange") > 20).alias("v"))),
        ("adjusted_prices", "pk", _dupes(adjusted, ["security_id", "date"])),
        ("adjusted_prices", "fk_security",
         adjusted.join(securities.select("security_id").distinct(), "security_id", "left_anti")
         .agg(F.count("*").alias("v"))),
        ("prices", "pk", _dupes(prices, ["field", "date", "symbol"])),
        ("files_processed", "pk", _dupes(files_processed, ["filename"])),
    ]
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                       F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
             for t, r, df in checks]
    # Bars, the largest table, are read once for both of their rules: the
    # key groups carry their NULL-price counts.
    null_price = (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
                  | F.col("close").isNull())
    bar_rules = (bars.groupBy("symbol", "interval", "ts")
                 .agg(F.count("*").alias("n"), F.count_if(null_price).alias("nulls"))
                 .agg(F.sum(F.col("n") - 1).alias("pk"), F.sum("nulls").alias("not_null")))
    bar_part = bar_rules.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("v"))
        for r in ("pk", "not_null")])).alias("_r"))
    parts.insert(len(parts) - 1, bar_part.select(
        F.lit("bars").alias("table_name"), "_r.rule", F.col("_r.v").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def close_reconciliation(daily_bars: DataFrame, uni: DataFrame, securities: DataFrame, prices: DataFrame,
                         adjusted: DataFrame, threshold: str = "0.01") -> DataFrame:
    """Stored closes that differ from the provider's last known close by more than ``threshold``.

    A day's close may have been stored during trading; the provider's newest poll
    with a close tells what it became. Both stored tables are compared, also for
    inactive securities. Nothing stored is changed.
    """
    last = daily_bars.where("close is not null and not isnan(close)").groupBy(F.col("symbol").alias("yf_ticker"), "date").agg(
        F.max_by("close", "polled_at").alias("close"))
    provider = last.select("yf_ticker", "date", round_half_up_exact(F.col("close"), 6).alias("provider_close"))
    wide = prices.where("field = 'close'").select(F.col("symbol").alias("column_name"), "date", F.col("value").alias("stored_close"))
    wide = wide.join(uni.select("column_name", "yf_ticker"), "column_name")
    long = adjusted.select("security_id", "date", F.col("raw_close").alias("stored_close")).join(
        securities.select("security_id", "column_name", "yf_ticker"), "security_id").drop("security_id")
    stored = wide.withColumn("table_name", F.lit("closing_prices")).unionByName(
        long.withColumn("table_name", F.lit("adjusted_prices")))
    difference = F.col("stored_close") - F.col("provider_close")
    return stored.join(provider, ["yf_ticker", "date"]).where(F.abs(difference) > F.lit(threshold).cast("decimal(18,6)")).select(
        "table_name", "column_name", "date", "yf_ticker", "stored_close", "provider_close", difference.alias("difference"))
