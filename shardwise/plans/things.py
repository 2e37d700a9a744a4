"""Jobs on the sharded ``things`` collection and its chunk map ``chunks``.

``things`` is sharded on ``empno`` by key range. The chunk map assigns each contiguous range
``[min_empno, max_empno)`` (null bounds open) to a shard. One key, 5000017, holds about a tenth
of all documents, so nothing here groups documents by key into one task: counts per key are
combined per task before any shuffle, and routing is a per-row binary search.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.functions import json_doc as J
from shardwise.operators import shard_keys
from shardwise.operators import sharding as S
from shardwise.operators.ordered import running_totals
from shardwise.sources.tables import read_collection, read_table, table_path
from shardwise.workspace import run_dir, shared_dir

NS = "lab.things"
HOT_KEY = 5000017.0
RANGE_FIND = (2_900_000.0, 3_500_000.0)
JUMBO_BYTES = 64 * 1024 * 1024
SPLIT_PARTS = 30  # auto-split limit: ceil(documents / 30) per chunk
REBALANCE_SHARDS = ("shard-a", "shard-b", "shard-c")
LAYOUT_VERSION = 2  # bump when the layout's columns or partitioning change
LAYOUT_SALT = 64  # writers per chunk in the routed layout, so one hot chunk is not one task


def _things(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "things")


def _chunks(spark: SparkSession, data_dir: str) -> list[S.Chunk]:
    return S.load_chunks(read_table(spark, data_dir, "chunks"), NS)


def _routed(spark: SparkSession, data_dir: str, chunks: list[S.Chunk]) -> DataFrame:
    docs = _things(spark, data_dir).withColumn("key", S.key_of(F.col("doc")))
    return S.route(docs, chunks)


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in its chunk and shard; write the collection partitioned by shard."""
    out = f"{run_dir(spark, 'things_shard_load')}/things"
    routed = _routed(spark, data_dir, _chunks(spark, data_dir))
    routed.select("_id", "_seq", "doc", "chunk_id", "shard").write.partitionBy("shard").parquet(out)
    return spark.read.parquet(out).select("_id", "chunk_id", "shard")


def layout_by_chunk(spark: SparkSession, data_dir: str, chunks: list[S.Chunk]) -> str:
    """The collection written partitioned by ``chunk_id`` below the shared folder.

    Reused while the inputs are unchanged, so routed finds read only the chunks they need."""
    key = fs.fingerprint(spark, table_path(data_dir, "things"), table_path(data_dir, "chunks"))
    path = f"{shared_dir(spark)}/shardwise/layouts/things-by-chunk-v{LAYOUT_VERSION}-{key}"
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        routed = _routed(spark, data_dir, chunks)
        (
            routed.select("_id", "_seq", "doc", "key", "chunk_id")
            .repartition("chunk_id", F.pmod(F.xxhash64("_id"), F.lit(LAYOUT_SALT)))  # spreads hot chunks
            .sortWithinPartitions("key")
            .write.mode("overwrite")
            .partitionBy("chunk_id")
            .parquet(path)
        )
    return path


def point_find_routed(spark: SparkSession, data_dir: str, key: float = HOT_KEY) -> DataFrame:
    """Documents whose empno is the number ``key``, reading only the chunk holding it."""
    chunks = _chunks(spark, data_dir)
    path = layout_by_chunk(spark, data_dir, chunks)
    ids = [c.chunk_id for c in S.holding(chunks, key)]
    laid = spark.read.parquet(path).filter(F.col("chunk_id").isin(ids))
    return laid.filter(F.col("key") == F.lit(key)).select("_id", F.col("chunk_id").cast("int").alias("chunk_id"))


def range_find_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a numeric empno in [2,900,000, 3,500,000), reading only overlapping chunks."""
    lo, hi = RANGE_FIND
    chunks = _chunks(spark, data_dir)
    path = layout_by_chunk(spark, data_dir, chunks)
    ids = [c.chunk_id for c in S.overlapping(chunks, lo, hi)]
    laid = spark.read.parquet(path).filter(F.col("chunk_id").isin(ids))
    return laid.filter((F.col("key") >= F.lit(lo)) & (F.col("key") < F.lit(hi))).select(
        "_id", F.col("key").alias("empno")
    )


def shard_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: chunk count, documents, smallest and largest numeric empno."""
    chunks = _chunks(spark, data_dir)
    routed = _routed(spark, data_dir, chunks)
    num = F.when(~F.col("key").isin(float("-inf"), float("inf")), F.col("key"))
    per_shard = routed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("docs"), F.min(num).alias("min_empno"), F.max(num).alias("max_empno")
    )
    counts = {}
    for c in chunks:
        counts[c.shard] = counts.get(c.shard, 0) + 1
    shards = spark.createDataFrame(sorted(counts.items()), "shard STRING, chunks INT")
    return shards.join(per_shard, "shard", "left").select(
        "shard", "chunks", F.coalesce("docs", F.lit(0)).cast("long").alias("docs"), "min_empno", "max_empno"
    )


def chunk_sizes_jumbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and bytes per chunk, empty chunks included; jumbo above 64 MiB."""
    chunks = _chunks(spark, data_dir)
    routed = _routed(spark, data_dir, chunks)
    per_chunk = routed.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.octet_length("doc")).cast("long").alias("data_bytes")
    )
    meta = spark.createDataFrame([(c.chunk_id, c.shard) for c in chunks], "chunk_id INT, shard STRING")
    return meta.join(per_chunk, "chunk_id", "left").select(
        "chunk_id",
        "shard",
        F.coalesce("docs", F.lit(0)).cast("long").alias("docs"),
        F.coalesce("data_bytes", F.lit(0)).cast("long").alias("data_bytes"),
        (F.coalesce("data_bytes", F.lit(0)) > F.lit(JUMBO_BYTES)).alias("jumbo"),
    )


def first_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five oldest documents by insertion order (a top-k, not a sort of everything)."""
    return _things(spark, data_dir).orderBy("_seq").limit(5)


def _numeric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    x = J.field(J.parse_object(F.col("doc")), "empno")
    return _things(spark, data_dir).select(J.as_number(x).alias("empno")).filter(F.col("empno").isNotNull())


def empno_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct numeric empno values (HyperLogLog++, 1% relative standard deviation)."""
    keys = _numeric_keys(spark, data_dir).select((F.col("empno") + F.lit(0.0)).alias("empno"))
    return keys.agg(F.approx_count_distinct("empno", 0.01).alias("distinct_empno"))


def split_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two empno values that cut the numeric keys into thirds (Greenwald-Khanna sketch)."""
    qs = _numeric_keys(spark, data_dir).approxQuantile("empno", [1 / 3, 2 / 3], 0.001)
    return spark.createDataFrame([(i + 1, float(q)) for i, q in enumerate(qs)], "k INT, split DOUBLE")


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-lay the collection over three shards of near-equal size by contiguous key ranges.

    For a document let b be the number of documents with a strictly lower key; its shard is
    the first when 3b < N, the second when 3b < 2N, else the third. Counts per distinct key
    are combined before the shuffle and ranked with distributed running totals; the two
    boundary keys are the only values brought to the driver."""
    work = run_dir(spark, "things_rebalance")
    docs = _things(spark, data_dir).withColumn("k", S.key_parts(F.col("doc")))
    per_key = docs.groupBy(F.col("k.cls").alias("cls"), F.col("k.num").alias("num"), F.col("k.txt").alias("txt")).agg(
        F.count(F.lit(1)).alias("c")
    )
    ranked = running_totals(per_key, [F.col("cls"), F.col("num"), F.col("txt")], {"upto": F.col("c")})
    ranked.withColumn("below", F.col("upto") - F.col("c")).write.parquet(f"{work}/key_ranks")
    ranked = spark.read.parquet(f"{work}/key_ranks")
    total = int(ranked.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0])
    key = F.struct("cls", "num", "txt")
    firsts = ranked.agg(
        *[F.min(F.when(F.lit(3) * F.col("below") >= F.lit(part * total), key)).alias(f"b{part}") for part in (1, 2)]
    ).first()
    bounds = [firsts["b1"], firsts["b2"]]
    k = F.struct(F.col("k.cls"), F.col("k.num"), F.col("k.txt"))
    shard = (
        F.when(_lt(k, bounds[0]), F.lit(REBALANCE_SHARDS[0]))
        .when(_lt(k, bounds[1]), F.lit(REBALANCE_SHARDS[1]))
        .otherwise(F.lit(REBALANCE_SHARDS[2]))
    )
    laid = docs.withColumn("shard", shard)
    laid.select("_id", "_seq", "doc", "shard").write.partitionBy("shard").parquet(f"{work}/things")
    fs.write_text(
        spark,
        f"{work}/split_points.json",
        json.dumps([None if b is None else {"cls": b.cls, "num": b.num, "txt": b.txt} for b in bounds]),
    )
    return spark.read.parquet(f"{work}/things").select("_id", "shard")


def _lt(k, bound) -> "F.Column":
    """Key struct strictly below a boundary key (no boundary: always below)."""
    if bound is None:
        return F.lit(True)
    return k < F.struct(F.lit(bound.cls).alias("cls"), F.lit(bound.num).alias("num"), F.lit(bound.txt).alias("txt"))


def shard_key_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the collection as a candidate shard key: its distinct keys, the documents of its
    most frequent one, and how many each of three shards would hold."""
    found = shard_keys.compare(_things(spark, data_dir), len(REBALANCE_SHARDS), run_dir(spark, "things_shard_key_compare"))
    docs = [F.col("docs")[i].alias(f"{name.replace('-', '_')}_docs") for i, name in enumerate(REBALANCE_SHARDS)]
    return found.select("field", "distinct_keys", "largest_key_docs", *docs)


def chunk_auto_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chunks holding more than ceil(N/30) documents at their median key, repeatedly.

    A chunk of c documents splits at the smallest numeric key v with at least c/2 of its
    documents below v, when both halves hold documents. Documents are reduced once to counts
    per distinct key, each key's count of lower documents is taken once by distributed running
    totals, and every round is then a small aggregate over that key table."""
    work = run_dir(spark, "chunk_auto_split")
    chunks = _chunks(spark, data_dir)
    keys = _things(spark, data_dir).select(S.key_of(F.col("doc")).alias("key"))
    per_key = keys.groupBy("key").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(per_key, [F.col("key")], {"upto": F.col("c")})
    ranked = ranked.select("key", "c", (F.col("upto") - F.col("c")).alias("below"))
    ranked.write.parquet(f"{work}/key_counts")
    table = spark.read.parquet(f"{work}/key_counts").cache()
    n = int(table.agg(F.sum("c")).first()[0] or 0)
    limit = math.ceil(n / SPLIT_PARTS) if n else 0
    finite = ~F.col("key").isin(float("-inf"), float("inf"))

    while True:
        indexed = S.chunk_index(table, "key", chunks)
        stats = indexed.groupBy("__chunk_idx").agg(F.sum("c").alias("c"), F.min("below").alias("start"))
        big = stats.filter(F.col("c") > F.lit(limit))
        cand = (
            indexed.join(F.broadcast(big.withColumnRenamed("c", "chunk_c")), "__chunk_idx")
            .filter(finite & (F.col("below") - F.col("start") >= F.col("chunk_c") / F.lit(2.0)))
            .groupBy("__chunk_idx")
            .agg(F.min("key").alias("v"))
            .collect()
        )
        cuts = {r["__chunk_idx"]: r["v"] for r in cand}
        # A cut at the chunk's lower bound would leave an empty lower half.
        cuts = {i: v for i, v in cuts.items() if chunks[i].min_key is None or v > chunks[i].min_key}
        if not cuts:
            break
        new = []
        for i, c in enumerate(chunks):
            if i in cuts:
                v = float(cuts[i])
                new.append(S.Chunk(None, c.min_key, v, c.shard))
                new.append(S.Chunk(None, v, c.max_key, c.shard))
            else:
                new.append(c)
        chunks = new

    indexed = S.chunk_index(table, "key", chunks)
    sizes = {r["__chunk_idx"]: int(r["c"]) for r in indexed.groupBy("__chunk_idx").agg(F.sum("c").alias("c")).collect()}
    table.unpersist()
    rows = [
        (c.min_key, c.max_key, c.shard, sizes.get(i, 0), sizes.get(i, 0) > limit) for i, c in enumerate(chunks)
    ]
    result = spark.createDataFrame(rows, "min_empno DOUBLE, max_empno DOUBLE, shard STRING, docs BIGINT, jumbo BOOLEAN")
    result.write.parquet(f"{work}/chunks")
    return spark.read.parquet(f"{work}/chunks")


def _balanced(chunks: DataFrame) -> DataFrame:
    """``ns, chunk_id, shard_before, shard_after, moves`` once the balancer has moved chunks, one at
    a time, from the fullest to the emptiest shard until their numbers differ by one at most.

    No chunk moves twice, so the moves need not be played through. A shard of n chunks can give
    at levels n, n - 1, ... and take at levels n, n + 1, ... The i-th move takes the i-th highest
    giving level and the i-th lowest taking level, and the moves end where these differ by one.
    Both places follow from the shards' sizes.
    """
    sizes = chunks.groupBy("ns", "shard").agg(F.count("*").alias("n"))
    shards = sizes.groupBy("ns").agg(F.collect_list(F.struct("shard", "n")).alias("shards"), F.sum("n").alias("total"))

    def place(level: Column, sign: int) -> Column:
        """How many steps other shards take before this one, those of equal level by name."""
        ahead = F.transform("shards", lambda s: F.greatest(F.lit(0), (s["n"] - level) * sign) + ((s["shard"] < F.col("shard")) & ((s["n"] - level) * sign >= 0)).cast("long"))
        return F.aggregate(ahead, F.lit(0).cast("long"), lambda a, x: a + x)

    mean = F.col("total") / F.size("shards")
    order = Window.partitionBy("ns", "shard").orderBy(F.col("min_empno").asc_nulls_first(), "chunk_id")
    gives = chunks.withColumn("k", F.row_number().over(order)).join(sizes, ["ns", "shard"]).join(shards, "ns").withColumn("high", F.col("n") - F.col("k") + 1)
    gives = gives.select("ns", "chunk_id", "shard", "high", place(F.col("high"), 1).alias("place"))
    takes = sizes.join(shards, "ns").filter(F.col("n") < mean)
    takes = takes.select("ns", "shard", "shards", F.explode(F.sequence("n", F.ceil(mean) - 1)).alias("low"))
    takes = takes.select("ns", F.col("shard").alias("taker"), "low", place(F.col("low"), -1).alias("place"))
    moves = (F.col("high") - F.col("low")) > 1
    return gives.join(takes, ["ns", "place"], "left").select(
        "ns", "chunk_id", F.col("shard").alias("shard_before"), F.when(moves, F.col("taker")).otherwise(F.col("shard")).alias("shard_after"), F.coalesce(moves.cast("int"), F.lit(0)).alias("moves")
    )


def balancer_chunk_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move chunks one at a time from the fullest to the emptiest shard until chunk counts
    differ by at most one; each collection (namespace) by itself."""
    work = run_dir(spark, "balancer_chunk_moves")
    chunks = read_table(spark, data_dir, "chunks")
    moved = _balanced(chunks)
    moved.write.parquet(f"{work}/moves")
    moved = spark.read.parquet(f"{work}/moves")
    new_map = chunks.join(moved.select("ns", "chunk_id", "shard_after"), ["ns", "chunk_id"]).select(
        "chunk_id", "ns", "min_empno", "max_empno", F.col("shard_after").alias("shard")
    )
    new_map.write.parquet(f"{work}/chunks")
    return moved.filter(F.col("ns") == NS).select("chunk_id", "shard_before", "shard_after", "moves")


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
_KEY = """
  CASE WHEN NOT json_valid(doc) OR json_type(doc) <> 'OBJECT' THEN '-inf'::DOUBLE
       WHEN json_type(doc, '$.empno') IS NULL OR json_type(doc, '$.empno') = 'NULL' THEN '-inf'::DOUBLE
       WHEN json_type(doc, '$.empno') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.empno') AS DOUBLE)
       ELSE 'inf'::DOUBLE END"""

_ROUTED = f"""
WITH t AS (SELECT _id, _seq, doc, {_KEY} AS k FROM things),
routed AS (
  SELECT t.*, c.chunk_id, c.shard FROM t JOIN chunks c
    ON (c.min_empno IS NULL OR t.k >= c.min_empno) AND (c.max_empno IS NULL OR t.k < c.max_empno)
  WHERE c.ns = 'lab.things')
"""

SHARD_LOAD_SQL = _ROUTED + "SELECT _id, chunk_id, shard FROM routed"

SHARD_STATUS_SQL = _ROUTED + """
SELECT s.shard, s.chunks, coalesce(r.docs, 0)::BIGINT AS docs, r.min_empno, r.max_empno
FROM (SELECT shard, count(*)::INT AS chunks FROM chunks GROUP BY shard) s
LEFT JOIN (SELECT shard, count(*) AS docs,
                  min(k) FILTER (WHERE isfinite(k)) AS min_empno, max(k) FILTER (WHERE isfinite(k)) AS max_empno
           FROM routed GROUP BY shard) r USING (shard)
"""

CHUNK_SIZES_SQL = _ROUTED + """
SELECT c.chunk_id, c.shard, coalesce(r.docs, 0)::BIGINT AS docs, coalesce(r.b, 0)::BIGINT AS data_bytes,
       coalesce(r.b, 0) > 67108864 AS jumbo
FROM chunks c LEFT JOIN (SELECT chunk_id, count(*) AS docs, sum(strlen(doc)) AS b FROM routed GROUP BY chunk_id) r
USING (chunk_id)
"""

POINT_FIND_SQL = _ROUTED + "SELECT _id, chunk_id FROM routed WHERE k = 5000017"

RANGE_FIND_SQL = _ROUTED + "SELECT _id, k AS empno FROM routed WHERE k >= 2900000 AND k < 3500000"

FIRST_FIVE_SQL = "SELECT _id, _seq, doc FROM things ORDER BY _seq LIMIT 5"

REBALANCE_SQL = """
WITH t AS (
  SELECT _id,
    CASE WHEN NOT json_valid(doc) OR json_type(doc) <> 'OBJECT' THEN 0
         WHEN json_type(doc, '$.empno') IS NULL OR json_type(doc, '$.empno') = 'NULL' THEN 0
         WHEN json_type(doc, '$.empno') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 1
         WHEN json_type(doc, '$.empno') = 'VARCHAR' THEN 2 ELSE 3 END AS cls,
    CASE WHEN json_valid(doc) AND json_type(doc, '$.empno') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(doc, '$.empno') AS DOUBLE) ELSE 0 END AS num,
    CASE WHEN json_valid(doc) AND json_type(doc, '$.empno') = 'VARCHAR' THEN json_extract_string(doc, '$.empno')
         WHEN json_valid(doc) AND json_type(doc, '$.empno') IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN json_extract(doc, '$.empno')::VARCHAR
         ELSE '' END AS txt
  FROM things),
b AS (SELECT _id, rank() OVER (ORDER BY cls, num, txt) - 1 AS below, count(*) OVER () AS n FROM t)
SELECT _id, CASE WHEN 3 * below < n THEN 'shard-a' WHEN 3 * below < 2 * n THEN 'shard-b' ELSE 'shard-c' END AS shard FROM b
"""


def chunk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a balancer run, the documents and bytes that must travel between shards.

    Every document is routed and the collection written laid out by the balancer's new chunk map.
    One row per (from_shard, to_shard) reports the moved chunks, empty ones too, with their
    documents and bytes."""
    work = run_dir(spark, "things_chunk_migration")
    table = read_table(spark, data_dir, "chunks").filter(F.col("ns") == NS)
    moved = _balanced(table).select("chunk_id", "shard_before", "shard_after")
    laid = _routed(spark, data_dir, _chunks(spark, data_dir)).join(moved, "chunk_id")
    laid.select("_id", "_seq", "doc", "chunk_id", F.col("shard_after").alias("shard")).write.partitionBy("shard").parquet(f"{work}/things")
    sizes = spark.read.parquet(f"{work}/things").groupBy("chunk_id").agg(F.count("*").alias("docs"), F.sum(F.octet_length("doc")).alias("data_bytes"))
    return (
        moved.filter("shard_before != shard_after")
        .join(sizes, "chunk_id", "left")
        .groupBy(F.col("shard_before").alias("from_shard"), F.col("shard_after").alias("to_shard"))
        .agg(
            F.count("*").cast("int").alias("chunks"),
            F.coalesce(F.sum("docs"), F.lit(0)).cast("long").alias("docs"),
            F.coalesce(F.sum("data_bytes"), F.lit(0)).cast("long").alias("data_bytes"),
        )
    )
