"""Applying a stream of write requests to a collection, surviving stops and restarts.

Every micro-batch first drops requests already in the request log (repeated deliveries, or a
batch replayed after a restart), appends the rest to the log, then commits a new version of
the collection equal to applying every request received so far in req_id order.

The new version starts from the newest committed version that no later arrival undercuts:
version ``b`` holds every request of batches up to ``b``, so it is a valid starting point
when every request logged after it has a larger req_id than any it holds. In order, that is
the current version and only the new requests are applied; a late request rewinds only to
the last version before it, not to the starting collection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.operators import writes as W
from shardwise.streaming.versioned import VersionedTable, run_to_end, stream_collection


def apply_stream(
    spark: SparkSession,
    source: str,
    schema,
    start: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    table = VersionedTable(spark, f"{out_dir}/collection")
    log_root = f"{out_dir}/requests"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        log_path = f"{log_root}/batch={batch_id}"
        fresh = W.dedupe(batch)
        had_log = fs.exists(spark, log_root)
        if had_log:
            known = spark.read.parquet(log_root).filter(F.col("batch") < F.lit(batch_id)).select("req_id")
            fresh = fresh.join(known, "req_id", "left_anti")
        fresh.write.mode("overwrite").parquet(log_path)
        fresh = spark.read.parquet(log_path)
        if fresh.limit(1).count() == 0:
            return
        log = spark.read.parquet(log_root).filter(F.col("batch") <= F.lit(batch_id))
        spans = {
            int(r["batch"]): (r["lo"], r["hi"])
            for r in log.groupBy("batch").agg(F.min("req_id").alias("lo"), F.max("req_id").alias("hi")).collect()
            if r["lo"] is not None
        }
        base, held_upto = start, None
        for b in reversed(table.committed_batches()):
            upto = max((hi for bb, (_, hi) in spans.items() if bb <= b), default=None)
            later = min((lo for bb, (lo, _) in spans.items() if bb > b), default=None)
            if upto is None or later is None or later > upto:
                base, held_upto = table.read_version(b), upto
                break
        pending = log.drop("batch") if held_upto is None else log.filter(F.col("req_id") > F.lit(held_upto)).drop("batch")
        # A folder of its own for each attempt: a batch that was cut off starts anew.
        work = f"{out_dir}/work/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        W.valid_requests(pending).write.parquet(f"{work}/requests")
        result = W.apply_log(spark, base, spark.read.parquet(f"{work}/requests"), f"{work}/apply")
        table.commit(batch_id, result)

    stream = stream_collection(spark, source, schema, files_per_batch)
    q = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)
    result = table.read()
    return start if result is None else result
