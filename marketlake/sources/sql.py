"""Ad-hoc SQL over the stored tables, with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], text: str,
              args: dict | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` with named
    parameters (``:name`` markers bound from ``args``)."""
    register_views(spark, tables)
    return spark.sql(text, args=args or {})
