"""Jobs comparing ``things`` (the primary) with ``things_replica`` (a secondary copy)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import replication as R
from shardwise.operators import sharding as S
from shardwise.plans.things import NS
from shardwise.sources.tables import read_collection, read_table
from shardwise.workspace import run_dir

ACTIONS = ("inserted", "replaced", "deleted", "unchanged")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_collection(spark, data_dir, "things"), read_collection(spark, data_dir, "things_replica")


def compare_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every _id missing from, extra in, or changed in the copy."""
    primary, copy = _pair(spark, data_dir)
    return R.drift(primary, copy, f"{run_dir(spark, 'things_compare_replica')}/differing").select("_id", "status")


def spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document counts on both sides and the five oldest ids of each."""
    primary, copy = _pair(spark, data_dir)
    rows = []
    for side, df in (("primary", primary), ("secondary", copy)):
        n = df.count()
        first = [r["_id"] for r in df.orderBy("_seq").limit(5).select("_id").collect()]
        rows.append((side, n, first))
    same = rows[0][1] == rows[1][1]
    return spark.createDataFrame(
        [(s, n, ids, same) for s, n, ids in rows], "side STRING, docs BIGINT, first_ids ARRAY<BIGINT>, same_count BOOLEAN"
    )


def merge_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and delete so the copy holds exactly the primary's documents; count each action.
    The merged copy is written in place of the replica (below the run folder)."""
    work = run_dir(spark, "things_replica_merge")
    primary, copy = _pair(spark, data_dir)
    actions = R.merge_actions(R.diff(primary, copy))
    actions.write.parquet(f"{work}/actions")
    actions = spark.read.parquet(f"{work}/actions")
    R.merged_copy(actions).write.parquet(f"{work}/things_replica")
    counts = actions.groupBy("action").agg(F.count(F.lit(1)).alias("docs"))
    every = spark.createDataFrame([(a,) for a in ACTIONS], "action STRING")
    return every.join(counts, "action", "left").select(
        "action", F.coalesce("docs", F.lit(0)).cast("long").alias("docs")
    )


def drift_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and changed documents per shard of the primary's chunk map."""
    chunks = S.load_chunks(read_table(spark, data_dir, "chunks"), NS)
    primary, copy = _pair(spark, data_dir)
    d = R.drift(primary, copy, f"{run_dir(spark, 'replica_drift_by_shard')}/differing")
    keyed = d.withColumn(
        "key",
        F.when(F.col("status") == "extra", S.key_of(F.col("c_doc"))).otherwise(S.key_of(F.col("p_doc"))),
    )
    routed = S.route(keyed, chunks)
    per_shard = routed.groupBy("shard").agg(
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "extra").alias("extra"),
        F.count_if(F.col("status") == "changed").alias("changed"),
    )
    shards = spark.createDataFrame([(s,) for s in S.shard_names(chunks)], "shard STRING")
    return shards.join(per_shard, "shard", "left").select(
        "shard", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing", "extra", "changed")]
    )


def replica_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest primary document the copy holds, and how many newer ones it lacks."""
    primary, copy = _pair(spark, data_dir)
    held = copy.join(primary.select("_id"), "_id", "left_semi")
    h = held.agg(F.max("_seq")).first()[0]
    stats = primary.agg(
        F.max("_seq").alias("primary_max_seq"),
        (F.count(F.lit(1)) if h is None else F.count_if(F.col("_seq") > F.lit(h))).alias("docs_behind"),
    ).first()
    missing = primary.join(copy.select("_id"), "_id", "left_anti").count()
    return spark.createDataFrame(
        [(stats["primary_max_seq"], h, stats["docs_behind"], missing)],
        "primary_max_seq BIGINT, replica_max_seq BIGINT, docs_behind BIGINT, missing_total BIGINT",
    )


SPOT_CHECK_SQL = """
SELECT side, docs, first_ids, (SELECT count(*) FROM things) = (SELECT count(*) FROM things_replica) AS same_count
FROM (
  SELECT 'primary' AS side, (SELECT count(*) FROM things)::BIGINT AS docs,
         (SELECT list(_id ORDER BY _seq) FROM (SELECT _id, _seq FROM things ORDER BY _seq LIMIT 5)) AS first_ids
  UNION ALL
  SELECT 'secondary', (SELECT count(*) FROM things_replica)::BIGINT,
         (SELECT list(_id ORDER BY _seq) FROM (SELECT _id, _seq FROM things_replica ORDER BY _seq LIMIT 5)))
"""

LAG_SQL = """
WITH h AS (SELECT max(r._seq) AS h FROM things_replica r WHERE r._id IN (SELECT _id FROM things))
SELECT (SELECT max(_seq) FROM things) AS primary_max_seq, (SELECT h FROM h) AS replica_max_seq,
       (SELECT count(*) FROM things WHERE (SELECT h FROM h) IS NULL OR _seq > (SELECT h FROM h))::BIGINT AS docs_behind,
       (SELECT count(*) FROM things WHERE _id NOT IN (SELECT _id FROM things_replica))::BIGINT AS missing_total
"""
