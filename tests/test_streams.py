"""Streaming jobs stopped and restarted on the same folders end where one batch run ends."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq

import brute_writes as B
from shardwise.operators import sharding as S
from shardwise.operators.retention import keep_newest
from shardwise.sources.tables import read_collection, read_table
from shardwise.streaming.apply_writes import apply_stream
from shardwise.streaming.capped import maintain_capped
from shardwise.streaming.counts import hourly_write_counts, shard_counts


def _split(src: str, folder: str, parts: int, order: str) -> list[str]:
    """Write the table as ``parts`` files, in ``order``; returns the file paths."""
    import os

    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(f"{folder}/part-{i:03d}.parquet")
        pq.write_table(piece, paths[-1])
    return paths


def _stage(paths, live):
    """Move the first ``live`` files into view of the stream (by hard link)."""
    import os

    for p in paths[:live]:
        target = os.path.join(os.path.dirname(p), "live", os.path.basename(p))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if not os.path.exists(target):
            os.link(p, target)
    return os.path.join(os.path.dirname(paths[0]), "live")


def test_capped_stream_restart_equals_batch(spark, sf001, scratch):
    paths = _split(f"{sf001}/articles.parquet", f"{scratch}/src", 4, "_seq")
    live = _stage(paths, 2)
    args = (f"{scratch}/out", f"{scratch}/ckpt", 200, 150_000)
    maintain_capped(spark, live, *args, files_per_batch=1)
    _stage(paths, 4)
    got = {r["_id"] for r in maintain_capped(spark, live, *args, files_per_batch=1).collect()}
    want = {r["_id"] for r in keep_newest(read_collection(spark, sf001, "articles"), 200, 150_000).collect()}
    assert got == want


def test_write_counts_stream_restart_counts_each_request_once(spark, sf001, scratch):
    paths = _split(f"{sf001}/emp_writes.parquet", f"{scratch}/src", 3, "ts")
    live = _stage(paths, 1)
    schema = read_table(spark, sf001, "emp_writes").schema
    hourly_write_counts(spark, live, schema, f"{scratch}/out", f"{scratch}/ckpt")
    _stage(paths, 3)
    got = {(r["window_start"], r["op"]): r["requests"] for r in hourly_write_counts(spark, live, schema, f"{scratch}/out", f"{scratch}/ckpt").collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"SELECT date_trunc('hour', ts)::TIMESTAMP, op, count(DISTINCT req_id) FROM '{sf001}/emp_writes.parquet' "
        "WHERE op IN ('insert','save','update','remove') GROUP BY ALL"
    ).fetchall()
    assert got == {(w, o): n for w, o, n in rows}


def test_shard_counts_stream_restart(spark, sf001, scratch):
    paths = _split(f"{sf001}/things.parquet", f"{scratch}/src", 3, "_id")
    live = _stage(paths, 2)
    chunks = S.load_chunks(read_table(spark, sf001, "chunks"), "lab.things")
    shard_counts(spark, live, chunks, f"{scratch}/out", f"{scratch}/ckpt")
    _stage(paths, 3)
    got = {r["shard"]: r["docs"] for r in shard_counts(spark, live, chunks, f"{scratch}/out", f"{scratch}/ckpt").collect()}
    docs = read_collection(spark, sf001, "things")
    from pyspark.sql import functions as F

    routed = S.route(docs.withColumn("key", S.key_of(F.col("doc"))), chunks)
    want = {r["shard"]: r["count"] for r in routed.groupBy("shard").count().collect()}
    assert got == want


def test_write_stream_with_late_requests_equals_sequential(spark, sf0001, scratch):
    # Files ordered by arrival time: late requests land before ones already applied.
    paths = _split(f"{sf0001}/emp_writes.parquet", f"{scratch}/src", 5, "ts")
    live = _stage(paths, 2)
    schema = read_table(spark, sf0001, "emp_writes").schema
    start = read_collection(spark, sf0001, "emp")
    apply_stream(spark, live, schema, start, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    _stage(paths, 5)
    final = apply_stream(spark, live, schema, start, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    got = {(r["_id"], r["_seq"]) for r in final.collect()}
    con = duckdb.connect()
    base = con.execute(f"SELECT _id, _seq, doc FROM '{sf0001}/emp.parquet'").fetchall()
    cols = ["req_id", "op", "doc_id", "filter", "body", "just_one"]
    reqs = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM '{sf0001}/emp_writes.parquet'").fetchall()]
    assert got == {(i, s) for i, (s, _) in B.apply(base, reqs).items()}


def test_replication_stream_restart_upserts_everything_once(spark, sf001, scratch):
    from shardwise.streaming.replicate import replicate

    paths = _split(f"{sf001}/things.parquet", f"{scratch}/src", 4, "_id")
    live = _stage(paths, 1)
    copy = read_collection(spark, sf001, "things_replica")
    replicate(spark, live, copy, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    _stage(paths, 4)
    got = replicate(spark, live, copy, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1).collect()
    assert len({r["_id"] for r in got}) == len(got)
    primary = {r["_id"]: (r["_seq"], r["doc"]) for r in read_collection(spark, sf001, "things").collect()}
    only_copy = {r["_id"] for r in copy.collect()} - set(primary)
    assert {r["_id"] for r in got} == set(primary) | only_copy
    assert all((r["_seq"], r["doc"]) == primary[r["_id"]] and r["in_primary"] for r in got if r["_id"] in primary)
    assert not any(r["in_primary"] for r in got if r["_id"] in only_copy)


def test_versioned_commits_are_idempotent(spark, scratch):
    from shardwise.streaming.versioned import VersionedTable

    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None and table.committed_batches() == []
    table.commit(0, spark.range(3))
    table.commit(1, spark.range(5))
    # A batch replayed after a restart finds itself committed and leaves the table alone.
    table.commit(1, spark.range(100))
    table.commit(0, spark.range(100))
    assert table.read().count() == 5
    assert table.committed_batches() == [0, 1]
    assert table.committed(1) and not table.committed(2)


def test_write_stream_starts_a_cut_off_batch_anew(spark, scratch):
    # Made-up requests, and what an attempt at the first batch left behind when it was stopped.
    schema = "req_id bigint, op string, doc_id bigint, filter string, body string, just_one boolean"
    requests = [(10, "insert", 2, None, '{"empno":2}', None), (11, "remove", None, '{"empno":1}', None, True)]
    spark.createDataFrame(requests, schema).write.parquet(f"{scratch}/src")
    spark.range(1).write.parquet(f"{scratch}/out/work/batch-0/keys")
    start = spark.createDataFrame([(1, 1, '{"empno":1}')], "_id bigint, _seq bigint, doc string")
    final = apply_stream(spark, f"{scratch}/src", spark.read.parquet(f"{scratch}/src").schema, start, f"{scratch}/out", f"{scratch}/ckpt")
    assert [tuple(r) for r in final.collect()] == [(2, 10, '{"empno":2}')]
