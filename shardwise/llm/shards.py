"""Shuffling a corpus into shards in two passes.

The first pass scatters records over buckets by seeded hashes, so that every bucket fits in
memory. The second shuffles each bucket (Spark's ``shuffle`` swaps elements as Fisher and Yates
do) and writes it. A shard is a run of buckets, and its order a uniformly random one.

Which shard a record belongs to depends on its key and the number of shards alone: each shard
draws a number for the key, and the highest wins. With one more shard, records only move there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardwise.workspace import freeze, run_dir

#: Bytes of records that a bucket holds on average.
BUCKET_BYTES = 8 << 20


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard that draws the highest number for the key."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), F.col(key).cast("string")).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` to ``path``, a Parquet dataset partitioned by ``shard``.

    ``slot`` numbers the records of a shard from 0 without gaps in their new order. Rows with the
    same key, also null, go to the same shard; null texts are records without bytes. An own
    column called shard, bucket or slot is replaced.
    """
    docs = docs.drop("shard", "bucket", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 8
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    # Rows with equal keys would share a bucket, so the text decides as well.
    placed = docs.withColumn("shard", shard_of(key, shards, seed)).withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key).cast("string"), F.xxhash64(text)), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = freeze(counts.select("shard", "bucket", F.coalesce(before, F.lit(0)).alias("start")))

    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    # Sorted first: the order in which a shuffle delivers records must not decide theirs.
    shuffled = placed.groupBy("shard", "bucket").agg(F.shuffle(F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed + 2), *record_columns(docs)).alias("hash"), record.alias("record")))), F.lit(seed)).alias("records"))
    slots = shuffled.join(starts, ["shard", "bucket"]).select("shard", "start", F.posexplode("records").alias("place", "item"))
    slots.select("shard", (F.col("start") + F.col("place")).alias("slot"), "item.record.*").write.partitionBy("shard").parquet(path)


def record_columns(docs: DataFrame) -> list[Column]:
    """The columns that can be hashed."""
    return [F.col(f"`{f.name}`") for f in docs.schema.fields if not f.dataType.simpleString().startswith(("map", "variant"))]


def sharded(docs: DataFrame, shards: int, **options) -> DataFrame:
    """``docs`` written to shards in the shared folder and read again, with ``shard`` and ``slot``."""
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'shards')}/records"
    write_shards(docs, path, shards, **options)
    schema = docs.drop("shard", "bucket", "slot").schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path)  # without documents there is no file to tell it
