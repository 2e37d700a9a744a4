"""Capped collections: ``articles`` (10,000 documents, 6,142,800 bytes) and ``emp``
(8,192 bytes), the caps their collections were created with. Retention drops the oldest
documents first."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.operators.retention import keep_newest
from shardwise.sources.tables import read_collection
from shardwise.workspace import run_dir

ARTICLES_MAX_DOCS = 10_000
ARTICLES_MAX_BYTES = 6_142_800
EMP_MAX_BYTES = 8_192


def articles_cap_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 10,000 articles by _seq (a top-k: each task keeps its newest, then one merge)."""
    kept = keep_newest(read_collection(spark, data_dir, "articles"), max_docs=ARTICLES_MAX_DOCS)
    return kept.select("_id", "_seq")


def articles_cap_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest articles whose UTF-8 sizes, summed from the newest, stay within 6,142,800 bytes."""
    return keep_newest(read_collection(spark, data_dir, "articles"), max_bytes=ARTICLES_MAX_BYTES)


def write_capped(spark: SparkSession, collection: DataFrame, kept: DataFrame, out: str) -> dict:
    """Write the kept documents (whole rows) as the new collection and report what was dropped."""
    kept_ids = kept.select("_id")
    collection.join(kept_ids, "_id", "left_semi").write.parquet(out)
    total = collection.count()
    remaining = spark.read.parquet(out).count()
    report = {"documents_before": total, "kept": remaining, "dropped": total - remaining}
    fs.write_text(spark, f"{out}/_report.json", json.dumps(report))
    return report


def articles_capped_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both caps, write the capped collection in place of articles, report drops."""
    out = f"{run_dir(spark, 'articles_capped_retention')}/articles"
    articles = read_collection(spark, data_dir, "articles")
    kept = keep_newest(articles, max_docs=ARTICLES_MAX_DOCS, max_bytes=ARTICLES_MAX_BYTES)
    write_capped(spark, articles, kept, out)
    return spark.read.parquet(out).select("_id", "_seq")


def emp_cap_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """emp as a capped collection of 8,192 bytes: only the newest documents that fit."""
    out = f"{run_dir(spark, 'emp_cap_by_size')}/emp"
    emp = read_collection(spark, data_dir, "emp")
    kept = keep_newest(emp, max_bytes=EMP_MAX_BYTES)
    write_capped(spark, emp, kept, out)
    written = spark.read.parquet(out)
    return written.select("_id", "_seq", F.octet_length("doc").cast("long").alias("bytes"))


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
CAP_BY_COUNT_SQL = "SELECT _id, _seq FROM articles ORDER BY _seq DESC LIMIT 10000"

CAP_BY_SIZE_SQL = """
SELECT _id, _seq, bytes FROM (
  SELECT _id, _seq, strlen(doc)::BIGINT AS bytes,
         sum(strlen(doc)) OVER (ORDER BY _seq DESC ROWS UNBOUNDED PRECEDING) AS total
  FROM articles) WHERE total <= 6142800
"""

CAPPED_RETENTION_SQL = """
SELECT _id, _seq FROM (
  SELECT _id, _seq,
         row_number() OVER (ORDER BY _seq DESC) AS r,
         sum(strlen(doc)) OVER (ORDER BY _seq DESC ROWS UNBOUNDED PRECEDING) AS total
  FROM articles) WHERE r <= 10000 AND total <= 6142800
"""

EMP_CAP_SQL = """
SELECT _id, _seq, bytes FROM (
  SELECT _id, _seq, strlen(doc)::BIGINT AS bytes,
         sum(strlen(doc)) OVER (ORDER BY _seq DESC ROWS UNBOUNDED PRECEDING) AS total
  FROM emp) WHERE total <= 8192
"""
