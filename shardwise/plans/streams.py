"""Streaming jobs over the data folder: each table is read as a file stream, processed to the
end with an ``availableNow`` trigger, and its result read back from the versioned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwise.operators import sharding as S
from shardwise.operators.writes import typed_emp
from shardwise.plans.capped import ARTICLES_MAX_BYTES, ARTICLES_MAX_DOCS
from shardwise.plans.things import NS
from shardwise.sources.tables import read_collection, read_table, table_path
from shardwise.streaming.apply_writes import apply_stream
from shardwise.streaming.capped import maintain_capped
from shardwise.streaming.counts import hourly_write_counts, shard_counts
from shardwise.streaming.replicate import replicate
from shardwise.workspace import run_dir


def articles_capped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles arriving as a stream, kept as a capped collection after every micro-batch."""
    work = run_dir(spark, "articles_capped_stream")
    kept = maintain_capped(
        spark, table_path(data_dir, "articles"), f"{work}/articles", f"{work}/checkpoint",
        ARTICLES_MAX_DOCS, ARTICLES_MAX_BYTES,
    )
    return kept.select("_id", "_seq")


def emp_writes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emp write log applied as a stream; ends equal to applying every request in req_id order."""
    work = run_dir(spark, "emp_writes_stream")
    source = table_path(data_dir, "emp_writes")
    schema = read_table(spark, data_dir, "emp_writes").schema
    final = apply_stream(
        spark, source, schema, read_collection(spark, data_dir, "emp"), f"{work}/out", f"{work}/checkpoint"
    )
    return typed_emp(final)


def emp_write_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct write requests per hour of arrival and operation, from the write log as a stream."""
    work = run_dir(spark, "emp_write_counts_stream")
    source = table_path(data_dir, "emp_writes")
    schema = read_table(spark, data_dir, "emp_writes").schema
    return hourly_write_counts(spark, source, schema, f"{work}/counts", f"{work}/checkpoint")


def replica_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary streamed into its copy, each document upserted by _id."""
    work = run_dir(spark, "replica_apply_stream")
    copy = read_collection(spark, data_dir, "things_replica")
    return replicate(spark, table_path(data_dir, "things"), copy, f"{work}/things_replica", f"{work}/checkpoint")


def things_shard_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per shard, kept current as the collection streams in."""
    work = run_dir(spark, "things_shard_counts_stream")
    chunks = S.load_chunks(read_table(spark, data_dir, "chunks"), NS)
    return shard_counts(spark, table_path(data_dir, "things"), chunks, f"{work}/counts", f"{work}/checkpoint")


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
WRITE_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, op, count(DISTINCT req_id)::BIGINT AS requests
FROM emp_writes WHERE op IN ('insert', 'save', 'update', 'remove') GROUP BY ALL
"""

REPLICA_APPLY_SQL = """
SELECT _id, _seq, doc, true AS in_primary FROM things
UNION ALL
SELECT _id, _seq, doc, false FROM things_replica WHERE _id NOT IN (SELECT _id FROM things)
"""
