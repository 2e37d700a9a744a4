"""Moving collections into tables and tables into collections."""

from __future__ import annotations

import glob
import json

import pytest
from oracle import as_bag, duckdb_rows

from shardwise.plans import exchange
from shardwise.sources.tables import COLLECTION_SCHEMA

# Made-up documents: each field meets one of the rules for types, or a name that a table can't have twice.
DOCS = [
    {"b": True, "i": 5000017.0, "big": 2**63, "d": 1, "mix": 7, "long": "é" * 255, "s": "😀" * 255, "null": None, "list": [1], "e": 1e3, "Name": "x", "name": 1, "_id": 4, "": 0, "a b.c": "q"},
    {"b": False, "i": -(2**63), "big": 0, "d": 0.5, "mix": "12000", "long": "é" * 256, "s": "", "null": None, "list": None, "e": -0.0, "Name": None},
    {"b": None, "i": 9007199254740993, "mix": True},
]
TEXTS = [*map(json.dumps, DOCS), "", "[1]", '{"cut": ']


def definitions(texts):
    """The columns that the documents need, by looking at one value after the other."""
    docs = []
    for text in texts:
        try:
            docs.append(json.loads(text))
        except ValueError:
            pass
    docs = [d for d in docs if isinstance(d, dict)]
    for field in {f for d in docs for f in d}:
        values = [d[field] for d in docs if d.get(field) is not None]
        kinds = {type(v) for v in values}
        chars = max((len(v) for v in values if isinstance(v, str)), default=None)
        if not values:
            kind = "varchar(255)"
        elif kinds == {bool}:
            kind = "boolean"
        elif kinds <= {int, float}:
            kind = "bigint" if all(v == int(v) and -(2**63) <= v < 2**63 for v in values) else "double"
        else:
            kind = "varchar(255)" if kinds <= {int, float, str, bool} and (chars or 0) <= 255 else "text"
        yield field, kind, len(values) < len(docs), len(values), chars


@pytest.fixture(params=["sf0.01", "odd", "made up", "empty"])
def folder(request, spark, data_root, tmp_path):
    if request.param in ("sf0.01", "odd"):
        return f"{data_root}/{request.param}"
    texts = TEXTS if request.param == "made up" else []
    for name in exchange.MOVED_COLLECTIONS:
        spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], COLLECTION_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_collections_to_tables(spark, folder):
    want = set()
    for name in exchange.MOVED_COLLECTIONS:
        source = f"{folder}/{name}.parquet"
        texts = [r.doc for r in spark.read.parquet(source).collect()]
        want |= {(name, *d) for d in definitions(texts)}
    got = exchange.collections_to_tables(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_values_of_a_table(spark, tmp_path):
    for name in exchange.MOVED_COLLECTIONS:
        spark.createDataFrame([(i, i, t) for i, t in enumerate(TEXTS)], COLLECTION_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/shardwise/collections_to_tables-*"))
    exchange.collections_to_tables(spark, str(tmp_path))
    (work,) = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/shardwise/collections_to_tables-*")) - before
    rows = {r["_id"]: r.asDict() for r in spark.read.parquet(f"{work}/tables/emp").collect()}
    assert len(rows) == 3 and {r.doc for r in spark.read.parquet(f"{work}/rejected").collect()} == set(TEXTS[3:])
    assert [rows[i]["i"] for i in range(3)] == [5000017, -(2**63), 9007199254740993]
    assert [rows[i]["mix"] for i in range(3)] == ["7", "12000", "true"]
    assert (rows[0]["big"], rows[1]["d"], rows[0]["list"], rows[0]["Name"], rows[0]["name_2"], rows[0]["_id_2"], rows[0]["field"], rows[0]["a b.c"]) == (2.0**63, 0.5, "[1]", "x", 1, 4, 0, "q")
    assert rows[2]["b"] is None and rows[2]["s"] is None


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_customer_orders(spark, data_root, source):
    data_dir = f"{data_root}/{source}"
    assert as_bag(exchange.customer_orders(spark, data_dir).collect()) == as_bag(duckdb_rows(data_dir, exchange.CUSTOMER_ORDERS_SQL))


def test_orders_without_customer_or_lines(spark, tmp_path):
    spark.createDataFrame([(1, 7, None), (2, None, "O"), (3, 9, "F")], "o_orderkey bigint, o_custkey bigint, o_orderstatus string").write.parquet(f"{tmp_path}/orders.parquet")
    spark.createDataFrame([(7, 'a "b" é'), (8, "unused")], "c_custkey bigint, c_name string").write.parquet(f"{tmp_path}/customer.parquet")
    lines = [(1, 5, 2), (1, 5, 2), (1, None, 1), (3, None, None), (4, 6, 1)]
    spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint, l_linenumber int").write.parquet(f"{tmp_path}/lineitem.parquet")
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/shardwise/customer_orders-*"))
    got = sorted(tuple(r) for r in exchange.customer_orders(spark, str(tmp_path)).collect())
    assert got == [(1, 'a "b" é', 3, [5, 5]), (2, None, 0, []), (3, None, 1, [])]
    (work,) = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/shardwise/customer_orders-*")) - before
    docs = {r["_id"]: json.loads(r.doc) for r in spark.read.parquet(f"{work}/collection").collect()}
    assert docs[2] == {"o_orderkey": 2, "o_orderstatus": "O", "lines": []}
    assert docs[1]["customer"] == {"c_custkey": 7, "c_name": 'a "b" é'} and docs[1]["lines"][0] == {"l_linenumber": 1, "l_orderkey": 1}
    assert [tuple(r) for r in spark.read.parquet(f"{work}/unmatched_lines").collect()] == [(4, 6, 1)]
