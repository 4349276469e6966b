"""Joins against a small side whose size is checked before it is broadcast.

Key sets such as file names, touched partitions or the dates of one stream
batch are usually tiny, but nothing in the data caps them.  They are hinted
for broadcast only after a row count shows they fit; a larger side is left
to a shuffle join (or, for range conditions, split into slices that fit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row count above which a key set is not broadcast.  Key sets are a few
# narrow columns, so this many rows stays well under the broadcast size
# limit of an executor.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (stops counting past that)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it fits, else unhinted for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def slices(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """``df`` cut into hash slices of about ``max_rows / 2`` rows, each hinted for broadcast.

    For range joins, which have no key to shuffle on: each slice is
    broadcast on its own and the results are unioned, so no single
    broadcast exceeds the limit.  A side that fits is one slice.  Slices
    are cut by a hash of all columns, so no task ever sees the whole side.
    """
    if fits_broadcast(df, max_rows):
        return [F.broadcast(df)]
    df = df.checkpoint(eager=True)
    count = -(-2 * df.count() // max_rows)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(count))
    return [F.broadcast(df.filter(bucket == i)) for i in range(count)]
