"""Jobs without a reference SQL, checked against their laws and direct Python computations."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest

from shardwise.operators import replication as R
from shardwise.plans import books, projects, replica, things


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(data_dir, sql):
    return duckdb.connect().execute(sql.format(d=data_dir)).fetchall()


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    t = (text or "").strip()
    return v if isinstance(v, dict) and t.startswith("{") and t.endswith("}") else None


# --- projects ------------------------------------------------------------------------------

def test_insert_rows_statuses(spark, data_dir):
    existing = {r[0] for r in _rows(data_dir, "SELECT id FROM '{d}/projects.parquet'")}
    batch = _rows(data_dir, "SELECT ins_seq, id FROM '{d}/project_inserts.parquet' ORDER BY ins_seq")
    taken, want = set(existing), {}
    for seq, i in batch:
        if i is None:
            want[seq] = "inserted"
        elif i in taken:
            want[seq] = "duplicate_key"
        else:
            taken.add(i)
            want[seq] = "inserted"
    got = projects.insert_rows(spark, data_dir).collect()
    assert {r["ins_seq"]: r["status"] for r in got} == want
    explicit = dict(batch)
    top = max(existing | {i for i in explicit.values() if i is not None})
    assigned = sorted((r["ins_seq"], r["id"]) for r in got if explicit[r["ins_seq"]] is None)
    assert all(i > top for _, i in assigned)
    assert [i for _, i in assigned] == sorted(i for _, i in assigned) and len({i for _, i in assigned}) == len(assigned)
    assert all(r["id"] == explicit[r["ins_seq"]] for r in got if explicit[r["ins_seq"]] is not None)


def test_assign_ids_laws(spark, data_dir):
    top = _rows(data_dir, "SELECT greatest((SELECT max(id) FROM '{d}/projects.parquet'), (SELECT max(id) FROM '{d}/project_inserts.parquet'))")[0][0]
    defaults = {r[0] for r in _rows(data_dir, "SELECT ins_seq FROM '{d}/project_inserts.parquet' WHERE id IS NULL")}
    got = sorted((r["ins_seq"], r["id"]) for r in projects.assign_ids(spark, data_dir).collect())
    assert {s for s, _ in got} == defaults
    ids = [i for _, i in got]
    assert all(i > top for i in ids) and all(a < b for a, b in zip(ids, ids[1:]))


def test_truncate_reload_keeps_first_claims(spark, data_dir):
    batch = _rows(data_dir, "SELECT ins_seq, id, name, website, manager FROM '{d}/project_inserts.parquet' ORDER BY ins_seq")
    seen, loaded = set(), []
    for _, i, *payload in batch:
        if i is not None and i in seen:
            continue
        if i is not None:
            seen.add(i)
        loaded.append(tuple(payload))
    got = projects.truncate_reload(spark, data_dir).collect()
    assert Counter((r["name"], r["website"], r["manager"]) for r in got) == Counter(loaded)
    assert len({r["id"] for r in got}) == len(got)


def test_self_append_family(spark, data_dir):
    n, lo, hi = _rows(data_dir, "SELECT count(*), min(id), max(id) FROM '{d}/projects.parquet'")[0]
    for job in (projects.self_append, projects.self_append_five_writers, projects.self_append_one_writer,
                projects.self_append_three_writers):
        r = job(spark, data_dir).first()
        assert (r["rows_before"], r["rows_after"], r["min_id_after"], r["distinct_ids_after"]) == (n, 2 * n, lo, 2 * n)
        assert r["max_id_after"] >= hi + n
    r = projects.seed_doubling(spark, data_dir).first()
    assert (r["row_count"], r["min_id"], r["distinct_ids"]) == (16 * n, lo, 16 * n) and r["max_id"] >= hi + 15 * n
    audit = projects.append_audit(spark, data_dir).collect()
    assert all(a["copies_after"] == 2 * a["copies_before"] for a in audit)
    assert sum(a["copies_before"] for a in audit) == n


def test_parallel_append_counts(spark, data_dir):
    n, hi = _rows(data_dir, "SELECT count(*), max(id) FROM '{d}/projects.parquet'")[0]
    k = _rows(data_dir, "SELECT count(*) FROM '{d}/project_inserts.parquet'")[0][0]
    r = projects.parallel_append(spark, data_dir).first()
    assert (r["rows_before"], r["appended"], r["rows_after"], r["distinct_ids_after"]) == (n, k, n + k, n + k)
    assert r["max_id_after"] > hi


def test_drop_tolerates_absence(spark, data_dir):
    steps = [(r["step"], r["existed"]) for r in projects.drop_table_if_exists(spark, data_dir).orderBy("step").collect()]
    assert steps == [(1, True), (2, False), (3, True)]


# --- books ---------------------------------------------------------------------------------

def test_bulk_load_types(spark, data_dir):
    docs = {i: _obj(d) for i, d in _rows(data_dir, "SELECT _id, doc FROM '{d}/books.parquet'")}
    got = {r["_id"]: r for r in books.bulk_load(spark, data_dir).collect()}
    assert set(got) == {i for i, d in docs.items() if d is not None}
    kinds = {str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    for i, r in got.items():
        d = docs[i]
        p = d.get("price", "<absent>")
        assert r["price_type"] == ("missing" if p == "<absent>" else kinds.get(type(p), "other"))
        assert r["writer"] == (d["writer"] if isinstance(d.get("writer"), str) else None)
        assert r["desc_text"] == (d["desc"] if isinstance(d.get("desc"), str) else None)
        assert r["n_fields"] == len(d)


def test_exports_round_trip(spark, data_dir):
    docs = {i: _obj(d) for i, d in _rows(data_dir, "SELECT _id, doc FROM '{d}/books.parquet'")}
    lines = {r["_id"]: json.loads(r["line"]) for r in books.json_export(spark, data_dir).collect()}
    assert set(lines) == {i for i, d in docs.items() if d is not None}
    for i, obj in lines.items():
        assert obj == {"_id": i, **docs[i]}
    finds = Counter(r["find"] for r in books.find_export(spark, data_dir).collect())
    assert finds["all"] == len(lines)
    assert finds["writer_eq"] == books.filter_eq(spark, data_dir).count()
    assert finds["title_or_writer"] == books.filter_or(spark, data_dir).count()


def test_distinct_estimates_within_five_percent(spark, data_dir):
    exact = {}
    for (d,) in _rows(data_dir, "SELECT doc FROM '{d}/books.parquet'"):
        o = _obj(d)
        for k, v in (o or {}).items():
            if isinstance(v, str):
                exact.setdefault(k, set()).add(v)
    got = {r["field"]: r["distinct_values"] for r in books.field_distinct_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, vals in exact.items():
        assert abs(got[k] - len(vals)) <= 0.05 * len(vals)


# --- replica -------------------------------------------------------------------------------

def _python_diff(data_dir):
    p = dict(_rows(data_dir, "SELECT _id, doc FROM '{d}/things.parquet'"))
    c = dict(_rows(data_dir, "SELECT _id, doc FROM '{d}/things_replica.parquet'"))
    out = {}
    for i in p.keys() | c.keys():
        if i not in c:
            out[i] = "missing"
        elif i not in p:
            out[i] = "extra"
        elif p[i] != c[i]:
            a, b = _obj(p[i]), _obj(c[i])
            if a is None or b is None or R.canonical_json(p[i]) != R.canonical_json(c[i]):
                out[i] = "changed"
    return out


def test_compare_merge_and_drift(spark, data_dir):
    want = _python_diff(data_dir)
    got = {r["_id"]: r["status"] for r in replica.compare_replica(spark, data_dir).collect()}
    assert got == want
    counts = {r["action"]: r["docs"] for r in replica.merge_replica(spark, data_dir).collect()}
    c = Counter(want.values())
    assert (counts["inserted"], counts["deleted"], counts["replaced"]) == (c["missing"], c["extra"], c["changed"])
    drift = replica.drift_by_shard(spark, data_dir).collect()
    assert sum(r["missing"] for r in drift) == c["missing"] and sum(r["changed"] for r in drift) == c["changed"]


def test_merged_copy_needs_no_second_merge(spark, data_dir, scratch):
    from shardwise.sources.tables import read_collection

    primary = read_collection(spark, data_dir, "things")
    copy = read_collection(spark, data_dir, "things_replica")
    merged = R.merged_copy(R.merge_actions(R.diff(primary, copy)))
    merged.write.parquet(f"{scratch}/merged")
    again = R.merge_actions(R.diff(primary, spark.read.parquet(f"{scratch}/merged")))
    assert again.filter("action != 'unchanged'").count() == 0


# --- emp -----------------------------------------------------------------------------------


@pytest.mark.parametrize("job", [things.shard_status])
def test_status_totals(spark, data_dir, job):
    assert sum(r["docs"] for r in job(spark, data_dir).collect()) == _rows(data_dir, "SELECT count(*) FROM '{d}/things.parquet'")[0][0]
