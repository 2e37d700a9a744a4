"""Streaming counts: write requests per hour and operation, documents per shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import sharding as S
from shardwise.operators.writes import VALID_OPS
from shardwise.sources.tables import COLLECTION_SCHEMA
from shardwise.streaming.versioned import VersionedTable, run_to_end, stream_collection


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _complete_sink(spark: SparkSession, agg: DataFrame, out_dir: str, checkpoint: str) -> VersionedTable:
    """Run a stateful aggregation, writing its complete result after every micro-batch.

    Unless the session names a state store, the query keeps its state in RocksDB (on local
    disk, checkpointed to the shared folder) rather than in executor memory: deduplication
    state grows with every request seen. A query takes the provider when it starts.
    """
    table = VersionedTable(spark, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    chosen = spark.conf.get(STATE_PROVIDER_KEY, None)
    default_provider = chosen is None or "HDFSBackedStateStoreProvider" in chosen
    if default_provider:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        q = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if default_provider:
            if chosen is None:
                spark.conf.unset(STATE_PROVIDER_KEY)
            else:
                spark.conf.set(STATE_PROVIDER_KEY, chosen)
    run_to_end(q)
    return table


def hourly_write_counts(
    spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct requests per (hour of ``ts``, op). Repeated deliveries are dropped by req_id in
    the stream's state; there is no watermark, so a late row always counts in its own hour
    (the deduplication state grows with the number of requests: use a RocksDB state store)."""
    reqs = stream_collection(spark, source, schema, files_per_batch)
    valid = reqs.filter(F.col("op").isin(*VALID_OPS)).dropDuplicates(["req_id"])
    agg = valid.groupBy(F.window("ts", "1 hour").alias("w"), "op").agg(F.count(F.lit(1)).alias("requests"))
    table = _complete_sink(spark, agg, out_dir, checkpoint)
    result = table.read()
    return result.select(F.col("w.start").alias("window_start"), "op", "requests")


def shard_counts(
    spark: SparkSession,
    source: str,
    chunks: list[S.Chunk],
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Documents per shard, kept current as documents stream in; every shard of the chunk map
    appears, with 0 when it has none."""
    docs = stream_collection(spark, source, COLLECTION_SCHEMA, files_per_batch)
    routed = S.route(docs.withColumn("key", S.key_of(F.col("doc"))), chunks)
    agg = routed.groupBy("shard").agg(F.count(F.lit(1)).alias("docs"))
    table = _complete_sink(spark, agg, out_dir, checkpoint)
    shards = spark.createDataFrame([(s,) for s in S.shard_names(chunks)], "shard STRING")
    counted = table.read()
    if counted is None:
        return shards.select("shard", F.lit(0).cast("long").alias("docs"))
    return shards.join(counted, "shard", "left").select("shard", F.coalesce("docs", F.lit(0)).cast("long").alias("docs"))
