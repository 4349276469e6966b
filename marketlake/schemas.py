"""Fixed schemas of the stored tables and how each is laid out on disk.

Facts are partitioned by month (bars by day), never by symbol, so a merge
rewrites only the months it touches. Partition columns are derived from a time;
reads through the store filter on both, so that they skip other folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.dates import month_bucket

PRICE = "decimal(18,6)"
RATIO = "decimal(18,10)"
FUNDAMENTAL = "decimal(38,10)"


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SECURITIES = TableSpec(
    "securities",
    "security_id BIGINT, yf_ticker STRING, column_name STRING, company_name STRING, "
    "exchange STRING, is_active BOOLEAN, listed_date DATE, delisted_date DATE, notes STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP",
    ("security_id",))

ADJUSTED_PRICES = TableSpec(
    "adjusted_prices",
    f"security_id BIGINT, date DATE, raw_close {PRICE}, adj_factor {RATIO}, adj_close {PRICE}, "
    "volume BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP",
    ("security_id", "date"), ("month",))

CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    f"security_id BIGINT, action_date DATE, action_type STRING, factor {RATIO}, "
    "description STRING, detected_at TIMESTAMP, created_at TIMESTAMP",
    ("security_id", "action_date"))

PRICES = TableSpec(
    "prices", f"field STRING, date DATE, symbol STRING, value {PRICE}",
    ("field", "date", "symbol"), ("field", "month"))

SLOPES = TableSpec(
    "slopes", f"lookback INT, date DATE, security_id BIGINT, slope {RATIO}",
    ("lookback", "date", "security_id"), ("lookback", "month"))

BARS = TableSpec(
    "bars",
    f"symbol STRING, interval STRING, ts TIMESTAMP, open {PRICE}, high {PRICE}, low {PRICE}, "
    f"close {PRICE}, volume BIGINT",
    ("symbol", "interval", "ts"), ("interval", "day"))

# What a bar stream has added: its bars with their polls (also those that an
# earlier poll overtook since), and the newest bar per day of polls.
POLLED_BARS = TableSpec(
    "polled_bars",
    f"symbol STRING, interval STRING, ts TIMESTAMP, open {PRICE}, high {PRICE}, low {PRICE}, "
    f"close {PRICE}, volume BIGINT, polled_at TIMESTAMP, stamp TIMESTAMP",
    ("symbol", "interval", "ts", "polled_at"), ("poll_day",))

BAR_MARKS = TableSpec("bar_marks", "symbol STRING, interval STRING, date DATE, ts TIMESTAMP",
                      ("symbol", "interval", "date"), ("month",))

BAR_RUNS = TableSpec(
    "bar_runs",
    "symbol STRING, interval STRING, polled_at TIMESTAMP, high_water_mark TIMESTAMP, new_bars BIGINT, "
    "late_bars BIGINT, rejected BIGINT",
    ("symbol", "interval", "polled_at"), ("poll_day",))

PRICE_RUNS = TableSpec(
    "price_runs",
    "polled_at TIMESTAMP, table_name STRING, target_date DATE, listed BIGINT, fetched BIGINT, failed BIGINT, "
    "success_rate DECIMAL(5,2)",
    ("polled_at", "table_name"), ("poll_day",))

REFRESH_RUNS = TableSpec(
    "refresh_runs", "as_of DATE, updated BIGINT, inserted BIGINT, actions_logged BIGINT, slopes BIGINT", ("as_of",))

# What each batch load had to write, and what became of it.
LOAD_RUNS = TableSpec(
    "load_runs",
    "job STRING, table_name STRING, offered BIGINT, inserted BIGINT, updated BIGINT, skipped BIGINT, failed BIGINT, "
    "first_date DATE, last_date DATE",
    ("job", "table_name"))

# Landed items that the loads turn away.
REJECTED_INPUT = TableSpec(
    "rejected_input",
    "source STRING, reason STRING, symbol STRING, date DATE, interval STRING, ts TIMESTAMP, polled_at TIMESTAMP, "
    "filename STRING, row_no INT, landed_rows BIGINT",
    ("source", "symbol", "date", "interval", "ts", "polled_at", "filename", "row_no"), ("source",))

NAMES = TableSpec("names", "symbol STRING, name STRING", ("symbol",))
SOURCES = TableSpec("sources", "symbol STRING, source STRING", ("symbol",))

IDENTITY = TableSpec(
    "identity",
    "ticker STRING, date DATE, isin STRING, name STRING, gics_sector STRING, gics_ind STRING, "
    "gics_subind STRING, currency STRING",
    ("ticker", "date"), ("month",))

INDEX_MEMBERSHIP = TableSpec(
    "index_membership",
    f"ticker STRING, date DATE, in_dji BOOLEAN, in_sp500 BOOLEAN, in_nasdaq100 BOOLEAN, "
    f"sic {FUNDAMENTAL}, market_cap {FUNDAMENTAL}, cap_class STRING",
    ("ticker", "date"), ("month",))

FUNDAMENTALS = TableSpec(
    "fundamentals",
    f"ticker STRING, date DATE, market_cap {FUNDAMENTAL}, shares_outstanding {FUNDAMENTAL}, "
    f"best_target {FUNDAMENTAL}, total_buy {FUNDAMENTAL}, total_hold {FUNDAMENTAL}, "
    f"total_sell {FUNDAMENTAL}, div_yield {FUNDAMENTAL}, ev_ebitda {FUNDAMENTAL}, "
    f"pe {FUNDAMENTAL}, pb {FUNDAMENTAL}",
    ("ticker", "date"), ("month",))

# Rows of workbooks that a stream has loaded, and files that no load can date.
LANDED_WORKBOOKS = TableSpec(
    "landed_workbooks",
    "filename STRING, modified_at TIMESTAMP, row_no INT, ticker STRING, isin STRING, name STRING, currency STRING, "
    "gics_sector STRING, gics_ind STRING, gics_subind STRING, cap_class STRING, "
    "in_dji STRUCT<number: DOUBLE, text: STRING>, in_sp500 STRUCT<number: DOUBLE, text: STRING>, "
    "in_nasdaq100 STRUCT<number: DOUBLE, text: STRING>, sic STRING, market_cap STRING, shares_outstanding STRING, "
    "best_target STRING, total_buy STRING, total_hold STRING, total_sell STRING, div_yield STRING, "
    "ev_ebitda STRING, pe STRING, pb STRING",
    ("filename", "row_no"), ("filename",))

REJECTED_FILES = TableSpec("rejected_files", "filename STRING, status STRING, found_at TIMESTAMP", ("filename",))

FILES_PROCESSED = TableSpec(
    "files_processed", "filename STRING, processed_at TIMESTAMP, rows_ingested INT",
    ("filename",))

# Streams keep the polls they have seen (so results never depend on how polls
# were split into micro-batches) and what each live update was based on.
DAILY_POLLS = TableSpec(
    "daily_polls",
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume DOUBLE, polled_at TIMESTAMP",
    ("symbol", "date", "polled_at"), ("poll_day",))

# Polls as they land.
INTERVAL_POLLS = TableSpec(
    "interval_polls",
    "symbol STRING, interval STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE, polled_at TIMESTAMP",
    ("symbol", "interval", "ts", "polled_at"), ("interval", "poll_day"))

LIVE_PRICES = TableSpec(
    "live_prices",
    f"field STRING, date DATE, symbol STRING, value {PRICE}, source_date DATE, polled_at TIMESTAMP",
    ("field", "date", "symbol"), ("field", "month"))

ADJUSTED_POLL_MARKS = TableSpec(
    "adjusted_poll_marks",
    "security_id BIGINT, date DATE, first_polled_at TIMESTAMP, last_polled_at TIMESTAMP",
    ("security_id", "date"), ("month",))

# Adjusted rows as they were before a stream first wrote them; not stored_before: there was none.
ADJUSTED_BEFORE = TableSpec("adjusted_before", f"{ADJUSTED_PRICES.ddl}, stored_before BOOLEAN",
                            ("security_id", "date"), ("month",))

STORED_TABLES = {spec.name: spec for spec in (
    SECURITIES, ADJUSTED_PRICES, CORPORATE_ACTIONS, PRICES, SLOPES, BARS, NAMES, SOURCES,
    IDENTITY, INDEX_MEMBERSHIP, FUNDAMENTALS, LANDED_WORKBOOKS, REJECTED_FILES, FILES_PROCESSED, DAILY_POLLS, POLLED_BARS, BAR_MARKS,
    BAR_RUNS, PRICE_RUNS, REFRESH_RUNS, LOAD_RUNS, REJECTED_INPUT, LIVE_PRICES, ADJUSTED_POLL_MARKS, ADJUSTED_BEFORE)}

def bar_folder(ts: Column) -> Column:
    """The day of an intraday bar; a month's daily bars share the folder of its first day."""
    return F.when(F.col("interval") == "1d", F.trunc(ts, "MM")).otherwise(F.to_date(ts))


# Derived partition columns: the column that each is computed from, and how.
# Each value lies between the first of the row's month and the row's day.
PARTITION_TIMES = {
    "month": ("date", month_bucket),
    "day": ("ts", bar_folder),
    "poll_day": ("polled_at", F.to_date),
}


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast ``df`` to the table's schema (missing columns are NULL)."""
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_partitions(df: DataFrame, spec: TableSpec) -> DataFrame:
    for col in spec.partition_by:
        if col in PARTITION_TIMES and col not in df.columns:
            time, bucket = PARTITION_TIMES[col]
            df = df.withColumn(col, bucket(F.col(time)))
    return df
