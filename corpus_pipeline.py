"""From raw documents to training tokens.

Each stage takes the documents that its predecessor kept and returns the
documents it keeps; the last one returns their tokens. `run` applies all
stages to a corpus folder and writes what each one returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import table, tokenizer_file
from marketlake.llm.decontamination import find_leaks
from marketlake.llm.near_duplicates import keep_first
from marketlake.llm.repeated_passages import remove_repeats
from marketlake.llm.sentencepiece_codec import MODEL, encode_texts, piece_digests
from marketlake.llm.toxicity import REJECTED, learn_from_folder, score_toxicity
from marketlake.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = score_toxicity(docs, learn_from_folder(spark, folder))
    return scored.where(F.col("toxicity") < REJECTED).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate class."""
    return keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur earlier; untouched texts keep their white space."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = remove_repeats(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return find_leaks(docs, table(spark, folder, "benchmark")).where(F.size("leaks") == 0).drop("leaks")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of each remaining document."""
    return piece_digests(encode_texts(docs.select("doc_id", "text"), tokenizer_file(MODEL)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = table(spark, folder, "documents")
    written = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
