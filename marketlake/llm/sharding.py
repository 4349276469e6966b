"""Shuffling a corpus that exceeds memory into shards of equal row counts.

Pass one scatters the rows with a seeded hash into buckets that fit in
memory. Pass two shuffles each bucket with Spark's Fisher-Yates `shuffle` and
writes it. Buckets laid end to end are one random order of the corpus, which
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import table
from marketlake.session import scratch_folder

SHARDS = 24
BUCKET_BYTES = 8 << 20


def write_shards(
    rows: DataFrame,
    folder: str,
    shards: int = SHARDS,
    seed: int = 17,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows below `folder`, one subfolder per shard, and return them.

    Adds `shard` (0 to shards - 1) and `slot` (the place in the shard, gapless
    from 0), replacing columns of these names. The bucket of a row depends on
    the seed and the row's values, so a lost task repeats the same scatter.
    Nulls and repeated rows are rows like any other; an empty table gives an
    empty result.
    """
    rows = rows.drop("shard", "slot")
    hashed = [c for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in rows.dtypes if kind == "string"), F.lit(32))
    total, held = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-held // bucket_bytes))

    scattered = rows.select(
        F.struct("*").alias("row"), F.pmod(F.xxhash64(F.lit(seed), *hashed), F.lit(buckets)).alias("bucket")
    )
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    shuffled = (
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
        .join(firsts, "bucket")
        .select("first", F.posexplode("rows").alias("place", "row"))
    )
    shard = f"((first + place) * {shards} div {max(total, 1)})"
    start = f"(({shard} * {total}L + {shards - 1}) div {shards})"
    placed = shuffled.select(
        "row.*", F.expr(shard).cast("int").alias("shard"), F.expr(f"first + place - {start}").alias("slot")
    )
    placed.write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after shuffling the corpus into 24 shards."""
    written = write_shards(table(spark, folder, "documents"), scratch_folder(spark, "shards"))
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
