"""Distributed running totals and capped retention against pandas."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shardwise.operators.ordered import running_totals
from shardwise.operators.retention import keep_newest


def test_running_totals_match_cumsum_for_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50)) for i in rnd.sample(range(10_000), 3000)]
    df = spark.createDataFrame(rows, "k BIGINT, w BIGINT").repartition(13)
    for parts in (1, 5, 16):
        got = {r["k"]: (r["n"], r["s"]) for r in running_totals(df, [F.col("k").desc()], {"n": F.lit(1), "s": F.col("w")}, parts).collect()}
        n = s = 0
        for k, w in sorted(rows, reverse=True):
            n, s = n + 1, s + w
            assert got[k] == (n, s)


def test_tighter_cap_wins_and_keeps_newest_run(spark):
    # Made-up documents; one holds multi-byte characters, counted in UTF-8 bytes.
    docs = [(i, i, "x" * 10) for i in range(1, 21)] + [(21, 21, "é" * 10)]
    df = spark.createDataFrame(docs, "_id BIGINT, _seq BIGINT, doc STRING")
    by_bytes = {r["_id"] for r in keep_newest(df, max_bytes=60).collect()}
    assert by_bytes == {21, 20, 19, 18, 17}
    both = {r["_id"] for r in keep_newest(df, max_docs=3, max_bytes=60).collect()}
    assert both == {21, 20, 19}
    assert {r["_id"] for r in keep_newest(df, max_docs=3).collect()} == {21, 20, 19}
