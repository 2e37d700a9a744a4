"""Title catalogue and shard-key comparison against plain Python."""

from __future__ import annotations

import json

import pytest
from oracle import duckdb_rows

from shardwise.plans import books, things
from shardwise.sources.tables import COLLECTION_SCHEMA


def parsed(texts):
    """The JSON objects among the texts; the others are None."""
    for text in texts:
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        yield doc if isinstance(doc, dict) else None


@pytest.fixture(params=["sf0.01", "odd", "made up"])
def folder(request, spark, data_root, tmp_path):
    if request.param != "made up":
        return f"{data_root}/{request.param}"
    docs = [
        {"title": " A b ", "writer": "x", "price": 5}, {"title": None, "name": "a B", "author": "é", "writer": "z", "price": 2.5}, {"title": "", "name": "a b"},
        {"name": "  "}, {"writer": "x"}, {"title": "C", "price": "7", "publisher": ""}, {"title": 3, "name": "c", "price": True, "empno": 9007199254740993},
        {"empno": 9007199254740992.0}, {"empno": 9007199254740992}, {"empno": -0.0}, {"empno": 0}, {"empno": "0"}, {"empno": [1]}, {"empno": {"a": 1}}, {"empno": None}, {"Empno": None}, {"": 1}, {"": 1.0}, {}, {},
    ]
    texts = [json.dumps(d) for d in docs] + ["", "[1]", '{"title": "cut']
    rows = [(i, i, t) for i, t in enumerate(texts)]
    for name in ("books", "things"):
        spark.createDataFrame(rows, COLLECTION_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_title_catalogue(spark, folder):
    want = {}
    for doc in parsed(r[0] for r in duckdb_rows(folder, "SELECT doc FROM books")):
        title = next((doc[f] for f in ("title", "name") if isinstance(doc.get(f), str)), "") if doc else ""
        if key := title.strip(" ").lower():
            entry = want.setdefault(key, [0, set(), set(), []])
            entry[0] += 1
            entry[1] |= {doc[f] for f in ("writer", "author") if isinstance(doc.get(f), str)}
            entry[2] |= {doc["publisher"]} if isinstance(doc.get("publisher"), str) else set()
            entry[3] += [doc["price"]] if type(doc.get("price")) in (int, float) else []
    got = {r.title_key: (r.documents, r.writers, r.publishers, r.min_price, r.max_price) for r in books.title_catalogue(spark, folder).collect()}
    assert got == {k: (n, sorted(w), sorted(p), min(x, default=None), max(x, default=None)) for k, (n, w, p, x) in want.items()}


def order(value):
    if value is None:
        return (0,)
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return (3,)
    return (2, value) if isinstance(value, str) else (1, value)


def test_shard_key_compare(spark, folder):
    docs = [d or {} for d in parsed(r[0] for r in duckdb_rows(folder, "SELECT doc FROM things"))]
    want = {}
    for field in {f for d in docs for f in d}:
        keys = sorted(order(d.get(field)) for d in docs)
        first, sizes, shards = {}, {}, [0, 0, 0]
        for place, key in enumerate(keys):
            shards[3 * first.setdefault(key, place) // len(keys)] += 1
            sizes[key] = sizes.get(key, 0) + 1
        want[field] = (len(sizes), max(sizes.values()), *shards)
    assert {r.field: tuple(r)[1:] for r in things.shard_key_compare(spark, folder).collect()} == want
