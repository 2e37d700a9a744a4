"""Range reads and self-appends that double exactly, for every layout and after a restart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.operators import transfer
from shardwise.sources.jdbc import range_cuts
from shardwise.sources.tables import read_projects


def test_range_cuts_follow_the_jdbc_stride():
    assert range_cuts(10, 80, 5) == [24, 38, 52, 66]
    assert range_cuts(0, 10, 1) == []
    assert range_cuts(3, 10, 4) == [6, 7, 8]


def _seed(spark, path):
    # Four made-up projects with gapped ids and a null payload.
    rows = [(1, "Lantern", "http://lantern.example.org", "Odrel"), (2, "Harbour", None, "Tamsin"),
            (27, "Granite", "http://granite.example.org", "Miravel"), (89, None, None, None)]
    spark.createDataFrame(rows, "id BIGINT, name STRING, website STRING, manager STRING").write.parquet(path)


def test_range_read_puts_each_range_in_its_own_partition(spark, scratch):
    _seed(spark, f"{scratch}/t")
    df = transfer.read_ranges(read_projects(spark, f"{scratch}/t"), "id", 10, 80, 5)
    parts = df.withColumn("p", F.spark_partition_id()).groupBy("p").agg(F.collect_list("id").alias("ids")).collect()
    assert df.rdd.getNumPartitions() == 5
    assert {r["p"]: sorted(r["ids"]) for r in parts} == {0: [1, 2], 1: [27], 4: [89]}


@pytest.mark.parametrize(
    "spec,writers,layout",
    [(None, None, "repartition"), ((10, 80, 5), 5, "repartition"), (None, 1, "coalesce"), ((10, 80, 5), 1, "coalesce"),
     ((10, 80, 5), 3, "coalesce"), (None, 3, "repartition")],
)
def test_self_append_doubles_exactly(spark, scratch, spec, writers, layout):
    path = f"{scratch}/t"
    _seed(spark, path)
    for round_no in range(4):
        out = transfer.self_append(spark, path, f"{scratch}/w{round_no}", read_ranges_spec=spec, writers=writers, layout=layout).first()
        assert out["rows_after"] == 2 * out["rows_before"] == out["distinct_ids_after"]
    table = read_projects(spark, path).collect()
    assert len(table) == 64
    payloads = Counter((r["name"], r["website"], r["manager"]) for r in table)
    assert set(payloads.values()) == {16}


def test_restart_does_not_append_twice(spark, scratch):
    path = f"{scratch}/t"
    _seed(spark, path)
    first = transfer.self_append(spark, path, f"{scratch}/w").first()
    again = transfer.self_append(spark, path, f"{scratch}/w").first()
    assert first == again
    assert read_projects(spark, path).count() == 8


def test_writer_layouts_give_exact_file_counts(spark, scratch):
    from shardwise import fs

    _seed(spark, f"{scratch}/t")
    one_part = read_projects(spark, f"{scratch}/t").coalesce(1)
    for writers, layout in ((3, "coalesce"), (3, "repartition"), (1, "coalesce")):
        out = f"{scratch}/w-{writers}-{layout}"
        transfer.with_writers(one_part, writers, layout).write.parquet(out)
        assert len(fs.data_files(spark, out)) <= writers
        assert transfer.with_writers(one_part, writers, layout).rdd.getNumPartitions() == writers


def test_reads_declare_the_key_not_null(spark, sf001):
    from shardwise.plans import projects

    single = projects.single_read(spark, sf001)
    assert single.rdd.getNumPartitions() == 1
    for df in (single, projects.range_read(spark, sf001)):
        assert [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields] == [
            ("id", "bigint", False), ("name", "string", True), ("website", "string", True), ("manager", "string", True)
        ]


def test_self_append_finishes_what_a_stop_left(spark, scratch):
    _seed(spark, f"{scratch}/t")
    whole = transfer.self_append(spark, f"{scratch}/t", f"{scratch}/w").first()
    rows = read_projects(spark, f"{scratch}/t")
    rows.filter("id != 91").write.parquet(f"{scratch}/part")  # one appended row is missing
    fs.write_text(spark, f"{scratch}/w2/append-plan.json", fs.read_text(spark, f"{scratch}/w/append-plan.json"))
    spark.read.parquet(f"{scratch}/w/snapshot").write.parquet(f"{scratch}/w2/snapshot")
    assert transfer.self_append(spark, f"{scratch}/part", f"{scratch}/w2").first() == whole


def test_self_append_reads_in_parallel(spark, scratch):
    spark.range(800).selectExpr("id", "'n' name", "'w' website", "'m' manager").repartition(8).write.parquet(f"{scratch}/t")
    transfer.self_append(spark, f"{scratch}/t", f"{scratch}/w")
    assert len(fs.data_files(spark, f"{scratch}/w/snapshot")) > 1
