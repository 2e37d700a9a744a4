"""Routing, rebalancing, splitting and balancing against direct computations."""

from __future__ import annotations

import json
import math
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from shardwise.operators import sharding as S
from shardwise.plans import things


def _chunks(spark, rows):
    return spark.createDataFrame(rows, "chunk_id INT, ns STRING, min_empno BIGINT, max_empno BIGINT, shard STRING")


def test_key_order_routes_missing_low_and_strings_high(spark):
    chunks = S.load_chunks(
        _chunks(spark, [(1, "n", None, 10, "a"), (2, "n", 10, 20, "b"), (3, "n", 20, None, "c")])
    )
    docs = spark.createDataFrame(
        [(1, '{"empno":5}'), (2, '{"empno":10.0}'), (3, '{"empno":"5"}'), (4, "{}"), (5, '{"empno":null}'),
         (6, "broken"), (7, '{"empno":19.5}'), (8, '{"empno":true}')],
        "_id BIGINT, doc STRING",
    )
    routed = S.route(docs.withColumn("key", S.key_of(F.col("doc"))), chunks)
    got = {r["_id"]: r["chunk_id"] for r in routed.collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1, 5: 1, 6: 1, 7: 2, 8: 3}


def test_chunk_map_must_be_contiguous(spark):
    with pytest.raises(ValueError):
        S.load_chunks(_chunks(spark, [(1, "n", None, 10, "a"), (2, "n", 11, None, "b")]))


def _keys(data_dir):
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc FROM '{data_dir}/things.parquet'").fetchall()
    keys = []
    for (d,) in docs:
        try:
            v = json.loads(d)
        except (TypeError, ValueError):
            v = None
        x = v.get("empno") if isinstance(v, dict) else None
        if x is None:
            keys.append(-math.inf)
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            keys.append(float(x))
        else:
            keys.append(math.inf)
    return keys


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_auto_split_matches_direct_simulation(spark, data_root, folder):
    sf0001 = f"{data_root}/{folder}"
    keys = sorted(_keys(sf0001))
    n = len(keys)
    limit = math.ceil(n / 30)
    con = duckdb.connect()
    rows = con.execute(f"SELECT min_empno, max_empno, shard FROM '{sf0001}/chunks.parquet' ORDER BY min_empno NULLS FIRST").fetchall()
    chunks = [(None if a is None else float(a), None if b is None else float(b), s) for a, b, s in rows]

    def inside(k, c):
        return (c[0] is None or k >= c[0]) and (c[1] is None or k < c[1])

    changed = True
    while changed:
        changed = False
        out = []
        for c in chunks:
            ks = [k for k in keys if inside(k, c)]
            cut = None
            if len(ks) > limit:
                for v in sorted({k for k in ks if math.isfinite(k)}):
                    if sum(1 for k in ks if k < v) >= len(ks) / 2:
                        cut = v
                        break
            if cut is not None and (c[0] is None or cut > c[0]):
                out += [(c[0], cut, c[2]), (cut, c[1], c[2])]
                changed = True
            else:
                out.append(c)
        chunks = out
    want = sorted(
        [(c[0], c[1], c[2], sum(1 for k in keys if inside(k, c))) for c in chunks],
        key=lambda t: -math.inf if t[0] is None else t[0],
    )
    got = sorted(
        ((r["min_empno"], r["max_empno"], r["shard"], r["docs"]) for r in things.chunk_auto_split(spark, sf0001).collect()),
        key=lambda t: -math.inf if t[0] is None else t[0],
    )
    assert got == want


def _balance_one_by_one(chunks):
    """The balancer played through: the fullest shard gives its lowest chunk to the emptiest."""
    owner, moves = {c: s for c, _, s in chunks}, dict.fromkeys((c for c, _, _ in chunks), 0)
    low = {c: -math.inf if k is None else k for c, k, _ in chunks}
    shards = sorted(set(owner.values()))
    while True:
        count = {s: list(owner.values()).count(s) for s in shards}
        fullest, emptiest = min(shards, key=lambda s: (-count[s], s)), min(shards, key=lambda s: (count[s], s))
        if count[fullest] - count[emptiest] <= 1:
            return {c: (owner[c], moves[c]) for c in owner}
        chunk = min((c for c, s in owner.items() if s == fullest), key=lambda c: (low[c], c))
        owner[chunk], moves[chunk] = emptiest, moves[chunk] + 1


def test_balancer_equals_single_moves(spark):
    random = Random(7)
    maps = {f"n{i}": [(c, None if c == 0 else 10 * c, random.choice("aaabbcd"[: 2 + i % 6])) for c in range(random.randint(1, 30))] for i in range(40)}
    rows = [(ns, *chunk) for ns, chunks in maps.items() for chunk in chunks]
    found = things._balanced(spark.createDataFrame(rows, "ns STRING, chunk_id INT, min_empno BIGINT, shard STRING")).collect()
    got = {ns: {r["chunk_id"]: (r["shard_after"], r["moves"]) for r in found if r["ns"] == ns} for ns in maps}
    assert got == {ns: _balance_one_by_one(chunks) for ns, chunks in maps.items()}


def test_split_points_within_error(spark, sf001):
    keys = sorted(k for k in _keys(sf001) if math.isfinite(k))
    m = len(keys)
    for r in things.split_points_approx(spark, sf001).collect():
        v = r["split"]
        lo = sum(1 for k in keys if k < v)
        hi = sum(1 for k in keys if k <= v)
        target = r["k"] * m / 3
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_distinct_estimate_within_five_percent(spark, sf001):
    exact = len({k for k in _keys(sf001) if math.isfinite(k)})
    est = things.empno_distinct_approx(spark, sf001).first()["distinct_empno"]
    assert abs(est - exact) <= 0.05 * exact


def test_chunk_migration_moves_whole_chunks(spark, sf001):
    moves = {r["chunk_id"]: (r["shard_before"], r["shard_after"]) for r in things.balancer_chunk_moves(spark, sf001).collect()}
    sizes = {r["chunk_id"]: (r["docs"], r["data_bytes"]) for r in things.chunk_sizes_jumbo(spark, sf001).collect()}
    want = {}
    for cid, (a, b) in moves.items():
        if a != b:
            d, n = want.get((a, b), (0, 0))
            want[(a, b)] = (d + sizes[cid][0], n + sizes[cid][1])
    got = {(r["from_shard"], r["to_shard"]): (r["docs"], r["data_bytes"]) for r in things.chunk_migration(spark, sf001).collect()}
    assert got == want
