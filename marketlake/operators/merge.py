"""Keyed writes expressed as joins: the new state of the touched rows.

Plain Parquet has no MERGE, so each merge is an anti/outer join whose
result the store writes back.  All three are idempotent: applying the same
source twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_only(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Source rows whose key is absent from the target (the rows to insert)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Full new state: every target row unchanged plus the new-key source rows."""
    return target.unionByName(insert_only(target, source, keys).select(*target.columns))


def merge_overwrite(target: DataFrame, source: DataFrame, conflict_keys) -> DataFrame:
    """Full new state: target groups that share a conflict key with the source
    are removed whole, then every source row is added (NULLs included)."""
    groups = source.select(*conflict_keys).distinct()
    kept = target.join(groups, list(conflict_keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_partial(target: DataFrame, source: DataFrame, keys, update_cols,
                  updated_at: Column | None = None) -> DataFrame:
    """Full outer merge changing only ``update_cols`` of existing rows.

    For a key in both, ``update_cols`` take the source values (NULL
    included) and the other columns keep the target's; source-only keys are
    inserted whole; target-only keys stay.  Row presence is tested with
    marker columns, not ``coalesce``, so a NULL source value overwrites.
    """
    keys = list(keys)
    t = target.withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), keys, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == "updated_at" and updated_at is not None:
            cols.append(F.when(in_s, updated_at).otherwise(F.col("t.updated_at")).alias(c))
        elif c in update_cols:
            cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in source.columns:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)
