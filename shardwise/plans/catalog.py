"""Catalog reports: every table and collection with its size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.sources.tables import COLLECTIONS, read_table

ALL_TABLES = ("projects", "project_inserts", "books", "emp", "emp_writes", "things", "things_replica", "articles", "chunks")


def _stats(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    if name in COLLECTIONS:
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.octet_length("doc")).cast("long").alias("data_bytes"))
        kind = "collection"
    else:
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("long").alias("data_bytes"))
        kind = "table"
    return agg.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count", "data_bytes")


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: kind, rows; for collections also bytes of document text and average size."""
    per_table = reduce(DataFrame.unionByName, [_stats(spark, data_dir, n) for n in ALL_TABLES])
    return per_table.select(
        "name",
        "kind",
        "row_count",
        F.when(F.col("kind") == "collection", F.coalesce("data_bytes", F.lit(0))).cast("long").alias("data_bytes"),
        F.when((F.col("kind") == "collection") & (F.col("row_count") > 0), F.col("data_bytes") / F.col("row_count"))
        .cast("double")
        .alias("avg_doc_bytes"),
    )


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per collection, unparseable and repeated texts included."""
    parts = [
        read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("docs")).select(F.lit(n).alias("collection"), "docs")
        for n in COLLECTIONS
    ]
    return reduce(DataFrame.unionByName, parts)


COLLECTION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS collection, count(*)::BIGINT AS docs FROM {n}" for n in COLLECTIONS
)

CATALOG_REPORT_SQL = " UNION ALL ".join(
    (
        f"SELECT '{n}' AS name, 'collection' AS kind, count(*)::BIGINT AS row_count, "
        f"coalesce(sum(strlen(doc)), 0)::BIGINT AS data_bytes, "
        f"CASE WHEN count(*) > 0 THEN sum(strlen(doc)) / count(*) END::DOUBLE AS avg_doc_bytes FROM {n}"
    )
    if n in COLLECTIONS
    else f"SELECT '{n}', 'table', count(*)::BIGINT, NULL::BIGINT, NULL::DOUBLE FROM {n}"
    for n in ALL_TABLES
)
