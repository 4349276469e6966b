"""A folder of stored tables written as partitioned Parquet.

A store can start from a seed folder, the state before its first write. The
seed is never copied or changed: a partition counts as stored once a write has
touched it, and all other partitions are still read from the seed. A job that
changes one day therefore reads and writes one partition, however long the
history is. The values of touched partitions are few (a field or an interval
times the months or days of one run), so they reach the scan as literals and
Spark skips all other folders.

Every write first materialises its input with a reliable ``checkpoint`` in the
session's shared checkpoint folder: this cuts the lineage back to the files
being replaced and survives lost executors.

There is one writer per table and no commit across tables. Plans that write
several tables write first what a repeated run needs to reach the same end.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marketlake.operators.merge import merge_overwrite
from marketlake.schemas import PARTITION_TIMES, STORED_TABLES, TableSpec, conform, with_partitions
from marketlake.session import configure, work_root
from marketlake.sources.tables import load, path_missing

# Partitions named by literals in one filter; a run that touches more reads by a join.
MAX_LITERALS = 5000


def read_schema(spec: TableSpec) -> StructType:
    """The declared columns, then the derived partition columns, which are dates."""
    derived = [c for c in spec.partition_by if c not in spec.columns]
    return reduce(lambda schema, c: schema.add(StructField(c, DateType())), derived,
                  StructType(list(spec.schema.fields)))


def in_partitions(spec: TableSpec, values: list[tuple]) -> Column:
    """Whether a row is in one of the partitions, as a filter on partition columns alone."""
    *outer, last = spec.partition_by
    inner = defaultdict(list)
    for *head, tail in values:
        inner[tuple(head)].append(tail)
    parts = [reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in zip(outer, head)],
                    F.col(last).isin(tails)) for head, tails in inner.items()]
    return reduce(lambda a, b: a | b, parts, F.lit(False))


def span_filter(spec: TableSpec, since: dt.date | None, until: dt.date | None) -> Column:
    """Rows dated ``since`` to ``until``: on the partition column and on the time itself."""
    derived = next(c for c in spec.partition_by if c in PARTITION_TIMES)
    time = PARTITION_TIMES[derived][0]
    keep = F.lit(True)
    if since is not None:
        keep &= (F.col(derived) >= F.lit(since.replace(day=1))) & (F.col(time) >= F.lit(since))
    if until is not None:
        keep &= (F.col(derived) <= F.lit(until)) & (F.col(time) < F.lit(until + dt.timedelta(days=1)))
    return keep


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        if seed_folder is not None and seed_folder.rstrip("/") == self.root:
            raise ValueError("the seed folder must differ from the store folder")
        self.seed_folder = seed_folder
        work_root(spark)  # make sure a checkpoint folder is set

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        """Where the whole table lies once it no longer needs its seed."""
        return f"{self.root}/{name}"

    def changes_path(self, name: str) -> str:
        """Where the partitions lie that replace those of the seed."""
        return f"{self.root}/{name}.changes"

    def _finished(self, path: str) -> bool:
        jvm = self.spark._jvm
        success = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return success.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(success)

    def written(self, name: str) -> bool:
        return self._finished(self.path(name))

    def _seeded(self, name: str) -> DataFrame | None:
        if self.seed_folder is None:
            return None
        try:
            return load(self.spark, self.seed_folder, name)
        except AnalysisException as error:
            if path_missing(error):
                return None
            raise  # an unreadable table is not an empty one

    def exists(self, name: str) -> bool:
        return self.written(name) or self._seeded(name) is not None

    def spec(self, name: str) -> TableSpec:
        return STORED_TABLES[name]

    # ------------------------------------------------------------ reads
    def _files(self, path: str, spec: TableSpec) -> DataFrame:
        # The declared schema also types the partition columns; inference
        # would read an interval value such as '1d' as a number.
        return self.spark.read.schema(read_schema(spec)).parquet(path)

    def _rows(self, name: str, keep: Column | None = None) -> DataFrame:
        """Rows with their partition columns; ``keep`` filters the files before anything else."""
        spec = self.spec(name)
        keep = F.lit(True) if keep is None else keep
        if self.written(name):
            return self._files(self.path(name), spec).where(keep)
        seed = self._seeded(name)
        if seed is None:
            return with_partitions(self.spark.createDataFrame([], spec.schema), spec)
        rows = with_partitions(conform(seed, spec), spec).where(keep)
        if not spec.partition_by or not self._finished(self.changes_path(name)):
            return rows
        changed = self._files(self.changes_path(name), spec).where(keep)
        touched = changed.select(*spec.partition_by).distinct()
        return rows.join(touched, list(spec.partition_by), "left_anti").unionByName(changed)

    def read(self, name: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
        """The table, or its rows dated ``since`` to ``until`` (both included)."""
        spec = self.spec(name)
        keep = None if since is None and until is None else span_filter(spec, since, until)
        return self._rows(name, keep).select(*spec.columns)

    def partitions_of(self, name: str, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``rows`` belong to."""
        spec = self.spec(name)
        if not spec.partition_by:
            return self.read(name)
        touched = with_partitions(rows, spec).select(*spec.partition_by).distinct()
        values = touched.limit(MAX_LITERALS + 1).collect()
        if len(values) > MAX_LITERALS:
            return self._rows(name).join(touched, list(spec.partition_by), "left_semi").select(*spec.columns)
        keep = in_partitions(spec, [tuple(v) for v in values])
        times = [c for c in spec.partition_by if c in PARTITION_TIMES]
        if times and values:
            # The seed has no such folders; there, the span of time reaches its scan.
            days = [v[times[0]] for v in values if v[times[0]] is not None]
            if len(days) == len(values):
                time = F.col(PARTITION_TIMES[times[0]][0])
                keep &= (time >= F.lit(min(days))) & (time < F.add_months(F.lit(max(days)), 1))
        return self._rows(name, keep).select(*spec.columns)

    # ------------------------------------------------------------ writes
    def _prepare(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return with_partitions(conform(df, spec), spec).checkpoint(eager=True)

    def _write(self, df: DataFrame, spec: TableSpec, path: str, mode: str,
               partitions: str = "static") -> None:
        if not self._finished(path):
            partitions = "static"  # the first write marks the folder as finished; dynamic ones do not
        writer = df
        if spec.partition_by:
            # Shuffle by the partition columns so each partition folder gets
            # a few files, not one per writing task; AQE coalesces small
            # shuffle partitions and splits oversized ones (a hot day).
            writer = df.hint("rebalance", *spec.partition_by)
        writer = writer.write.mode(mode).option("partitionOverwriteMode", partitions)
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(path)
        # Later reads must list the files this write left behind.
        self.spark.catalog.refreshByPath(path)

    def _own(self, name: str) -> bool:
        """Whether partitions are written to the table itself, not beside its seed."""
        return self.written(name) or self._seeded(name) is None

    def create_if_absent(self, name: str) -> bool:
        """Create an empty table with its fixed schema; True if it was created."""
        if self.exists(name):
            return False
        spec = self.spec(name)
        self._write(with_partitions(self.spark.createDataFrame([], spec.schema), spec), spec,
                    self.path(name), "overwrite")
        return True

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df``; returns the written rows."""
        spec = self.spec(name)
        ready = self._prepare(df, spec)
        self._write(ready, spec, self.path(name), "overwrite")
        return ready.select(*spec.columns)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows; returns them (materialised before the write)."""
        spec = self.spec(name)
        ready = self._prepare(df, spec)
        if self._own(name):
            self._write(ready, spec, self.path(name), "append")
        elif not spec.partition_by:
            self._write(self._rows(name).unionByName(ready), spec, self.path(name), "overwrite")
        else:
            whole = self.partitions_of(name, ready).unionByName(ready.select(*spec.columns))
            self._write(with_partitions(whole, spec).checkpoint(), spec, self.changes_path(name),
                        "overwrite", "dynamic")
        return ready.select(*spec.columns)

    def replace_partitions(self, name: str, df: DataFrame) -> DataFrame:
        """Rewrite the partitions ``df`` touches with ``df``'s rows.

        ``df`` must hold the complete new content of every partition it
        touches; other partitions are left as they are.
        """
        spec = self.spec(name)
        if not spec.partition_by:
            return self.overwrite(name, df)
        ready = self._prepare(df, spec)
        path = self.path(name) if self._own(name) else self.changes_path(name)
        self._write(ready, spec, path, "overwrite", "dynamic")
        return ready.select(*spec.columns)

    def replace_groups(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Replace all stored rows that share ``keys`` with one of ``rows`` by ``rows``.

        Returns the new content of the partitions that were rewritten.
        """
        rows = conform(rows, self.spec(name))
        return self.replace_partitions(name, merge_overwrite(self.partitions_of(name, rows), rows, keys))
