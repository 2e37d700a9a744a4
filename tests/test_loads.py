"""Loading under key rules, repairing copies, range exports and the hand-over to documents."""

from __future__ import annotations

import glob
import json

import pytest
from oracle import duckdb_rows

from shardwise.operators import transfer
from shardwise.plans import loads
from shardwise.sources.tables import PROJECTS_SCHEMA

INSERTS = "ins_seq bigint, id bigint, name string, website string, manager string"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes a small data folder of its own."""

    def write(projects, inserts=()):
        spark.createDataFrame(projects, PROJECTS_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/projects.parquet")
        spark.createDataFrame(list(inserts), INSERTS).repartition(3).write.parquet(f"{tmp_path}/project_inserts.parquet")
        return str(tmp_path)

    return write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_input_row_is_accounted_for(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.source, r.source_key): (r.status, r.id) for r in loads.enforced_load(spark, data_dir).collect()}
    want = {(s, k): (status, given) for s, k, status, given in map(tuple, duckdb_rows(data_dir, loads.ENFORCED_LOAD_SQL))}
    assert got.keys() == want.keys()
    given = {i for _, i in want.values() if i is not None}
    filled = []
    for place, (status, i) in got.items():
        assert status == want[place][0]
        if want[place][1] is not None or status != "loaded":
            assert i == want[place][1]
        else:
            filled.append((place[1], i))
    ids = [i for _, i in sorted(filled)]
    assert ids == sorted(set(ids)) and (not ids or ids[0] > max(given))


def test_rules_in_order(spark, tables):
    long = "é" * 256
    path = tables(
        [(-5, "a", None, None), (1, long, None, None), (2, "é" * 255, None, ""), (7, None, None, None)],
        [(10, 1, "takes a rejected row's id", None, None), (11, 1, "too late", None, None), (12, None, "new", None, None), (13, -1, long, None, None),
         (14, 2, long, None, None), (15, None, None, long, None), (16, 900, None, None, None), (17, None, "new", None, None), (18, 7, None, None, None)],
    )
    rows = loads.enforced_load(spark, path).collect()
    existing, inserts = ({r.source_key: (r.status, r.id) for r in rows if r.source == s} for s in ("projects", "project_inserts"))
    assert existing == {-5: ("negative_id", None), 1: ("too_long", None), 2: ("loaded", 2), 7: ("loaded", 7)}
    assert inserts[10] == ("loaded", 1) and inserts[11] == ("duplicate_key", None) and inserts[13] == ("negative_id", None)
    assert inserts[14] == inserts[15] == ("too_long", None) and inserts[16] == ("loaded", 900) and inserts[18] == ("duplicate_key", None)
    assert 900 < inserts[12][1] < inserts[17][1]


def test_repair_after_self_appends(spark, tables):
    rows = [(1, "a", "w", None), (2, "a", "w", None), (3, "a", "w", ""), (4, None, "w", "a"), (5, "A", "w", None), (6, "1:a", "-", None), (9, None, None, None)]
    path = tables(rows)
    first = loads.remove_copies(spark, path)
    assert {tuple(r) for r in first.collect()} == {(*r, 2 if r[0] == 1 else 1) for r in rows if r[0] != 2}
    again = f"{path}/again"
    first.drop("copies").write.parquet(f"{again}/projects.parquet")
    assert {r.copies for r in loads.remove_copies(spark, again).collect()} == {1}
    transfer.self_append(spark, f"{again}/projects.parquet", f"{again}/append")
    repaired = loads.remove_copies(spark, again)
    assert {r.copies for r in repaired.collect()} == {2}
    assert {tuple(r)[:4] for r in repaired.collect()} == {r for r in rows if r[0] != 2}


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3], [-(2**63), -1, 0, 2**63 - 1], [0, 1, 2, 3, 4, 5, 6]])
def test_range_export_of_odd_bounds(spark, tables, ids):
    got = [tuple(r) for r in loads.range_export(spark, tables([(i, None, "", "x") for i in ids])).orderBy("part_index").collect()]
    want = []
    for k in range(5):
        width = max(ids) - min(ids) + 1 if ids else 1
        own = [i for i in ids if k * width <= 5 * (i - min(ids)) < (k + 1) * width]
        want.append((k, len(own), min(own, default=None), max(own, default=None)))
    assert got == want


def test_documents_leave_nulls_out(spark, tables):
    path = tables([(3, None, "w", "b"), (4, None, "w", None), (1, "", None, None), (2, None, "w", "B"), (8, "n", "w", "é"), (9, "n", "w", "z"), (10, "n", "w", "z")])
    got = {r._id: (r.name, r.website, r.managers, r.source_rows) for r in loads.to_documents(spark, path).collect()}
    assert got == {2: (None, "w", ["B", "b"], 3), 1: ("", None, [], 1), 8: ("n", "w", ["z", "é"], 3)}
    written = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/shardwise/projects_to_documents-*/collection")
    docs = [json.loads(r.doc) for f in written for r in spark.read.parquet(f).filter("_id = 1").collect()]
    assert {"name": "", "managers": []} in docs


def test_created_table_keeps_its_rules(spark, tables):
    columns = [tuple(r) for r in loads.create_table(spark, tables([(1, "x" * 300, None, None), (2, "y", None, None)])).collect()]
    assert columns == [(1, "id", "bigint", False), (2, "name", "varchar(255)", True), (3, "website", "varchar(255)", True), (4, "manager", "varchar(255)", True)]
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith("load_")]
