"""Preparing the documents of a data folder for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. Stages are written to the
shared folder and read again, so none repeats the work of those before it. The last one returns
the token ids of each document that is left.

Texts that are null, empty or without letters have no language and go first. Of repeated rows one
stays. A row without a doc_id goes if an equal text has one. Further columns, whatever their names,
stay until the last stage. An empty table gives an empty result; an empty benchmark drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm import block_naming, bpe, decontaminate, language, ngram_join
from shardwise.llm.jobs import tokenizer_file
from shardwise.sources.tables import read_table
from shardwise.workspace import run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, such as texts without letters; those in several stay."""
    return language.with_known_language(docs)


def no_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    return block_naming.without_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of texts that share most word 5-grams."""
    return ngram_join.one_of_each_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "text"), tokenizer_file()).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("exact copies", no_copies),
    ("near copies", no_near_copies),
    ("benchmark", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
