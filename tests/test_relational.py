"""Batch inserts, collation-aware filters and the projects checks on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardwise.operators import relational as rel


def test_batch_insert_honours_explicit_ids_and_rejects_duplicates(spark):
    existing = spark.createDataFrame([(1,), (5,)], "id BIGINT")
    # Made-up batch: an id that exists, an id claimed twice, and DEFAULT rows.
    batch = spark.createDataFrame(
        [(1, 5, "a", None, None), (2, None, "b", None, None), (3, 7, "c", None, None), (4, 7, "d", None, None),
         (5, None, None, None, None)],
        "ins_seq BIGINT, id BIGINT, name STRING, website STRING, manager STRING",
    )
    got = {r["ins_seq"]: (r["status"], r["id"]) for r in rel.plan_batch_insert(existing, batch, 7).collect()}
    assert got[1] == ("duplicate_key", 5)
    assert got[3] == ("inserted", 7) and got[4] == ("duplicate_key", 7)
    assert got[2][0] == got[5][0] == "inserted"
    assert 7 < got[2][1] < got[5][1]


def test_source_collation_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Tavrinel",), ("tavrinel  ",), (" TAVRINEL",), (None,), ("Tavrinelx",)], "manager STRING")
    got = [r["manager"] for r in rel.filter_eq_as_source(df, "manager", "Tavrinel").collect()]
    assert sorted(got) == ["Tavrinel", "tavrinel  "]
    updated = [r["manager"] for r in rel.update_where(df, "manager", "Tavrinel", "Orvane").collect()]
    assert updated == ["Orvane", "Orvane", " TAVRINEL", None, "Tavrinelx"]


def test_like_ignores_case_but_not_leading_spaces(spark):
    df = spark.createDataFrame([(1, "Kafen Shard"), (2, "KAROBRA"), (3, "ka"), (4, " Ka x"), (5, None), (6, "")], "id INT, name STRING")
    assert sorted(r["id"] for r in rel.filter_like(df, "name", "ka%").collect()) == [1, 2, 3]


def test_rules_count_each_offending_row(spark):
    df = spark.createDataFrame(
        [(1, "x" * 256, None, None), (1, "é" * 255, None, None), (-2, None, "y" * 300, None), (None, None, None, "z")],
        "id BIGINT, name STRING, website STRING, manager STRING",
    )
    flagged, rules = rel.rule_flags(df)
    got = {r["rule"]: r["violations"] for r in rel.rule_counts(flagged, rules).collect()}
    assert got == {"null_id": 1, "negative_id": 1, "duplicate_id": 2, "name_too_long": 1, "website_too_long": 1, "manager_too_long": 0}
    assert rel.rule_offenders(flagged, rules, ["id"]).filter(F.col("rule") == "duplicate_id").count() == 2
