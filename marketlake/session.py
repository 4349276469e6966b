"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries for timestamps and
# runtime re-planning (AQE) so joins against small dimension tables become
# broadcasts only when their measured size allows it.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a private temporary folder;
    a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="marketlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run's tables."""
    return f"{work_root(spark)}/marketlake/{label}-{uuid.uuid4().hex[:12]}"


def written_out(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to a scratch folder and read back, for loops that join their own results.

    Spark knows the size of files. What it estimates for checkpointed rows is
    multiplied by every join, so in a loop the estimate's length doubles each
    round until the numbers alone fill the driver's memory.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
