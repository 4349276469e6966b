"""The four identifier styles derived from a symbol alias.

table     lower-case; '-' and ' ' become '_'; 't_' before a leading digit
column    the three main indices get fixed names; otherwise as table, with '^' removed
slope     as column, and '.' also becomes '_'
snapshot  every character outside [a-zA-Z0-9_] becomes '_', then lower-case
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed column names of the three headline indices (provider symbol -> column).
INDEX_COLUMN_NAMES = {"^GSPC": "sp500", "^NDX": "nasdaq100", "^DJI": "dow"}


def _digit_prefix(col: Column) -> Column:
    return F.when(col.rlike("^[0-9]"), F.concat(F.lit("t_"), col)).otherwise(col)


def table_style(alias: Column) -> Column:
    return _digit_prefix(F.translate(F.lower(alias), "- ", "__"))


def _index_name(alias: Column) -> Column:
    expr = None
    for symbol, name in INDEX_COLUMN_NAMES.items():
        expr = (F.when(alias == symbol, F.lit(name)) if expr is None
                else expr.when(alias == symbol, F.lit(name)))
    return expr


def column_style(alias: Column) -> Column:
    plain = _digit_prefix(F.translate(F.lower(alias), "- ^", "__"))
    return F.coalesce(_index_name(alias), plain)


def slope_style(alias: Column) -> Column:
    plain = _digit_prefix(F.translate(F.lower(alias), "- .^", "___"))
    return F.coalesce(_index_name(alias), plain)


def snapshot_style(alias: Column) -> Column:
    return F.lower(F.regexp_replace(alias, "[^a-zA-Z0-9_]", "_"))
