"""Continuous replication: upsert streamed primary documents into a copy by ``_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.sources.tables import COLLECTION_SCHEMA
from shardwise.streaming.versioned import VersionedTable, run_to_end, stream_collection


def replicate(
    spark: SparkSession, source: str, copy: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """The copy after upserting every streamed document; ``in_primary`` marks documents that
    came from the stream. The stream carries no deletes, so copy-only documents remain.

    Each batch rewrites the copy (a table format with MERGE would rewrite only touched files).
    """
    table = VersionedTable(spark, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        current = table.read()
        if current is None:
            current = copy.select("_id", "_seq", "doc", F.lit(False).alias("in_primary"))
        upserts = batch.select("_id", "_seq", "doc", F.lit(True).alias("in_primary"))
        kept = current.join(upserts.select("_id"), "_id", "left_anti")
        table.commit(batch_id, kept.unionByName(upserts))

    stream = stream_collection(spark, source, COLLECTION_SCHEMA, files_per_batch)
    q = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)
    result = table.read()
    if result is None:
        return copy.select("_id", "_seq", "doc", F.lit(False).alias("in_primary"))
    return result
