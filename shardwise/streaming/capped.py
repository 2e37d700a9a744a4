"""A capped collection maintained while documents arrive as a stream.

After every micro-batch the kept set is recomputed from the previously kept documents plus
the new ones. That equals capping everything seen so far: a document dropped earlier is older
than every kept one, so it could only rank lower once more documents arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwise.operators.retention import keep_newest
from shardwise.sources.tables import COLLECTION_SCHEMA
from shardwise.streaming.versioned import VersionedTable, run_to_end, stream_collection


def maintain_capped(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_docs: int | None,
    max_bytes: int | None,
    files_per_batch: int | None = None,
) -> DataFrame:
    table = VersionedTable(spark, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        current = table.read()
        docs = batch.select("_id", "_seq", "doc")
        seen = docs if current is None else current.unionByName(docs)
        kept = keep_newest(seen, max_docs=max_docs, max_bytes=max_bytes).select("_id")
        table.commit(batch_id, seen.join(kept, "_id", "left_semi"))

    stream = stream_collection(spark, source, COLLECTION_SCHEMA, files_per_batch)
    q = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)
    return table.read()
