"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the stage before it kept.  Stages write their result as
Parquet in a new folder on the cluster's shared storage, and the next one reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, decontamination, exact_dedup, jaccard_join, language_id
from tallyframe.session import fresh_location, read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``token_ids``, and ``lossless``: whether these decode to the very text.

    Columns that have these names already are replaced.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    decoded = bpe.decode(bpe.encode(docs), data="_decoded_bytes")
    return decoded.withColumn("lossless", F.col("_decoded_bytes") == text).drop("_decoded_bytes")


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one wrote."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        written = fresh_location(spark, "corpus")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
