"""Long <-> date-by-symbol reshaping and per-date symbol grids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField, StructType


def universe_grid(keys: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per key row and listed symbol, without a cartesian join.

    ``universe`` is the output of ``universe_load`` (ordinals 1..U).  Each
    key row is expanded with ``sequence(1, U)`` and matched to the symbol
    list by an equi-join on the ordinal.  The list is the side to broadcast:
    Spark takes the expanded keys for as small as they were before.
    """
    n = universe.count()  # size of the symbol list, a scalar on the Spark driver
    if n == 0:
        return keys.sparkSession.createDataFrame(
            [], keys.schema.add("yf_ticker", "string").add("column_name", "string"))
    return (keys.withColumn("ordinal", F.explode(F.sequence(F.lit(1), F.lit(n))))
            .join(F.broadcast(universe.select("ordinal", "yf_ticker", "column_name")), "ordinal")
            .drop("ordinal"))


def pivot_wide(prices: DataFrame, universe: DataFrame, field: str = "close") -> DataFrame:
    """One field as a date-by-symbol matrix, columns in universe order.

    The symbol list's column names are collected: the only thing that must
    reach the Spark driver, to name the output columns. Each date's cells then
    meet in one group and become one row, so the plan has no expression per
    symbol. Symbols not listed are left out; a listed symbol without data is an
    all-NULL column.  Stored rows are unique per (field, date, symbol); if a
    key is repeated anyway the greatest value is taken, so the result does
    not depend on row order.
    """
    names = [r["column_name"] for r in universe.orderBy("ordinal").select("column_name").collect()]
    price = DecimalType(18, 6)

    def row_of_date(cells: pa.Table) -> pa.Table:
        listed = cells.filter(cells["place"].is_valid())
        source = np.full(len(names), -1)
        source[listed["place"].to_numpy()] = np.arange(listed.num_rows)
        values = pa.concat_arrays(listed["value"].chunks or [pa.array([], pa.decimal128(18, 6))])
        row = values.take(pa.array(source, mask=source < 0))
        return pa.table([cells["date"][:1], *[row.slice(i, 1) for i in range(len(names))]], names=["date", *names])

    places = universe.select(F.col("column_name").alias("symbol"), (F.col("ordinal") - 1).alias("place"))
    rows = prices.filter(F.col("field") == field).select("date", "symbol", "value")
    value = F.when(F.col("date").isNotNull(), F.max("value")).cast(price)
    cells = rows.join(F.broadcast(places), "symbol", "left").groupBy("date", "place").agg(value.alias("value"))
    schema = StructType([StructField("date", DateType()), *[StructField(n, price) for n in names]])
    return cells.groupBy("date").applyInArrow(row_of_date, schema)


def unpivot_long(wide: DataFrame, value_type: str = "decimal(18,6)") -> DataFrame:
    """Matrix back to (date, label, value) rows, NULL cells kept.

    Labels are upper-cased; a column starting with 'slope_' shows as
    'Slope ' followed by the rest upper-cased.
    """
    cols = [c for c in wide.columns if c != "date"]
    if not cols:
        return wide.sparkSession.createDataFrame([], f"date date, label string, value {value_type}")
    cells = wide.select("date", F.posexplode(F.expr("array(* except (date))").cast(f"array<{value_type}>")).alias("place", "value"))
    name = F.col("name")
    label = F.when(name.startswith("slope_"),
                   F.concat(F.lit("Slope "), F.upper(F.substring(name, 7, 10_000)))
                   ).otherwise(F.upper(name))
    labels = wide.sparkSession.createDataFrame(list(enumerate(cols)), "place int, name string")
    return cells.join(F.broadcast(labels.select("place", label.alias("label"))), "place").select("date", "label", "value")
