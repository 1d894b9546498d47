"""From raw documents to packed training sequences: the text operators as one pipeline.

Each stage takes what the one before it kept, and is written as a table before
the next one starts, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm import decontaminate, line_dedup, packing, quality, simhash
from txnlake.llm.common import checkpointed, small_side, table
from txnlake.llm.jobs import good_labels
from txnlake.session import run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    judged = checkpointed(quality.score_quality(docs, good_labels(spark, root)).where("NOT accepted").select("doc_id"))
    return docs.join(small_side(judged), "doc_id", "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the lines that many sources share; ``n_chars`` follows the text."""
    return (line_dedup.remove_shared_lines(docs).select(docs.columns)
            .withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that contain a benchmark item."""
    return decontaminate.remove_leaks(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of the remaining documents goes in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The last stage's result over the ``documents`` of the folder ``root``."""
    docs = table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
