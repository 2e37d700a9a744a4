"""Document filters and checks on hand-made collections with hostile values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shardwise.functions import json_doc as J
from shardwise.operators import documents as D
from shardwise.operators import replication as R

# Made-up books of differing fields, with hostile prices that must never match numerically.
BOOKS = [
    (1, '{"title":"lantern","author":"Odrel","price":15000}'),
    (2, '{"name":"harbour","publisher":"it","price":10000}'),
    (3, '{"title":"granite","author":"Miravel","desc":"stones"}'),
    (5, '{"title":"SlowRivers","writer":"Tamsin","desc":"tides"}'),
    (6, '{"title":"ember","publisher":"Miravel","price":12000,"desc":"harbour"}'),
    (7, '{"title":"saddle","publisher":"Brisk","price":5000}'),
    (8, '{"title":"embroidery","publisher":"Quillon","price":10000}'),
    (9, '{"title":"jasmine","publisher":"Quillon","price":13000}'),
    (10, '{"title":"x","price":"12000"}'),
    (11, '{"title":"y","price":true}'),
    (12, '{"title":"z","price":null}'),
    (13, '{"title":"Tams\\u0069n esc","writer":"Tams\\u0069n"}'),
    (14, '[{"writer":"Tamsin"}]'),
    (15, '{"writer":"Tamsin"'),
    (16, ""),
]


def _books(spark):
    return spark.createDataFrame([(i, i, d) for i, d in BOOKS], "_id BIGINT, _seq BIGINT, doc STRING")


def test_finds(spark):
    books = _books(spark)

    def ids(df):
        return sorted(r["_id"] for r in df.collect())

    assert ids(D.find_eq(books, "writer", "Tamsin")) == [5, 13]
    assert ids(D.find_range(books, "price", 10000, 20000)) == [1, 6, 9]
    assert ids(D.find_in(books, "title", ["ember", "saddle"])) == [6, 7]
    assert ids(D.find_or(books, [("title", "embroidery"), ("writer", "Tamsin")])) == [5, 8, 13]


def test_profile_counts_types_and_skips_invalid_rows(spark):
    got = {(r["field"], r["json_type"]): r["docs"] for r in D.field_profile(_books(spark)).collect()}
    assert got[("price", "number")] == 6
    assert got[("price", "string")] == got[("price", "boolean")] == got[("price", "null")] == 1
    assert got[("writer", "string")] == 2


def test_export_round_trips(spark):
    lines = {r["_id"]: json.loads(r["line"]) for r in D.export_lines(_books(spark)).collect()}
    assert 14 not in lines and 15 not in lines and 16 not in lines
    assert lines[12] == {"_id": 12, "title": "z", "price": None}
    assert lines[13]["writer"] == "Tamsin"


def test_match_key_compares_numbers_numerically(spark):
    df = spark.createDataFrame([('{"a":1101}',), ('{"a":1101.0}',), ('{"a":"1101"}',), ('{"a":null}',), ("{}",)], "doc STRING")
    keys = [r[0] for r in df.select(J.match_key(J.field(J.parse_object(F.col("doc")), "a"))).collect()]
    assert keys[0] == keys[1] and keys[2] != keys[0] and keys[3] is None and keys[4] is None


def test_document_equality(spark):
    pairs = [
        (1, '{"a":1000,"b":"x"}', '{"b": "x", "a": 1000.0}', "equal"),
        (2, '{"a":1e3}', '{"a":1000}', "equal"),
        (3, '{"a":null}', "{}", "changed"),
        (4, '{"a":[1,{"b":2}]}', '{"a":[1.0,{"b":2.0}]}', "equal"),
        (5, "oops", "oops", "equal"),
        (6, "oops", "oops ", "changed"),
        (7, '{"a":"1"}', '{"a":1}', "changed"),
    ]
    p = spark.createDataFrame([(i, i, a) for i, a, _, _ in pairs], "_id BIGINT, _seq BIGINT, doc STRING")
    c = spark.createDataFrame([(i, i, b) for i, _, b, _ in pairs], "_id BIGINT, _seq BIGINT, doc STRING")
    got = {r["_id"]: r["status"] for r in R.diff(p, c).collect()}
    assert got == {i: s for i, _, _, s in pairs}


def test_generate_counts_and_constant_fields(spark):
    docs = D.generate(spark, 100000, 300001, "empno", {"ename": "test", "sa1": 1000})
    assert docs.count() == 200001
    first = docs.orderBy("_seq").first()
    assert (first["_id"], first["_seq"], json.loads(first["doc"])) == (1, 1, {"empno": 100000, "ename": "test", "sa1": 1000})
    assert docs.agg(F.max("_id")).first()[0] == 200001


def test_surrounding_json_whitespace_is_allowed(spark):
    # Made-up texts: JSON whitespace around an object, and trailing text after one.
    df = spark.createDataFrame([("\n\t{\"a\": 1}\r\n",), ('{"a":1} x',), (" [1] ",)], "doc STRING")
    got = [r[0] for r in df.select(J.parse_object(F.col("doc")).isNotNull()).collect()]
    assert got == [True, False, False]


ONE_OBJECT = {
    '{"a":1}': True, ' {"a":1}\n': True, '{"a":"}"}': True, '{"a":1}{"b":2}': False, '{"a":1}}': False, '{"a":1}] {}': False,
    '[1] x': False, '[{"a":1}]': False, '{"a":1},{"b":2}': False, '': False, 'null': False, '{"a":1': False,
}


def test_only_one_whole_object_is_a_document(spark):
    df = spark.createDataFrame([(i, i, t) for i, t in enumerate(ONE_OBJECT)], "_id BIGINT, _seq BIGINT, doc STRING")
    good = [i for i, ok in enumerate(ONE_OBJECT.values()) if ok]
    assert sorted(r["_id"] for r in D.export_lines(df).collect()) == good
    assert sorted(r["_id"] for r in D.with_parsed(df).filter("v is not null").collect()) == good
    assert {r["field"]: r["docs"] for r in D.field_profile(df).groupBy("field").agg(F.sum("docs").alias("docs")).collect()} == {"a": 3}


def test_finds_text_beyond_ascii(spark):
    df = spark.createDataFrame([(1, 1, '{"writer":"\u00c9mile"}'), (2, 2, '{"writer":"\\u00c9mile"}'), (3, 3, '{"writer":"Emile"}')], "_id BIGINT, _seq BIGINT, doc STRING")
    assert sorted(r["_id"] for r in D.find_eq(df, "writer", "\u00c9mile").collect()) == [1, 2]


def test_comparison_keeps_large_whole_numbers_apart(spark):
    schema = "_id BIGINT, _seq BIGINT, doc STRING"
    one = spark.createDataFrame([(1, 1, '{"a":9007199254740993}'), (2, 2, '{"a":1000}'), (3, 3, '{"a":1}}'), (4, 4, '{"a":1}')], schema)
    other = spark.createDataFrame([(1, 1, '{"a":9007199254740992}'), (2, 2, '{"a": 1e3}'), (3, 3, '{"a":2}}'), (4, 4, '{"a":true}')], schema)
    assert {r["_id"]: r["status"] for r in R.diff(one, other).collect()} == {1: "changed", 2: "equal", 3: "changed", 4: "changed"}


def test_validation_counts_rows_not_pairs(spark, scratch):
    from shardwise.plans import books

    rows = [(1, 1, '{"price":1}'), (1, 2, '{"price":"1"}'), (1, 3, '{"price":1}'), (2, 4, "[1] x"), (3, 5, "[1]"), (4, 6, " ")]
    spark.createDataFrame(rows, "_id BIGINT, _seq BIGINT, doc STRING").write.parquet(f"{scratch}/books.parquet")
    found = {r["rule"]: r["violations"] for r in books.validate(spark, scratch).collect()}
    assert found == {"empty": 1, "unparseable": 1, "not_object": 1, "duplicate_id": 3, "duplicate_doc": 1, "price_not_number": 1}
