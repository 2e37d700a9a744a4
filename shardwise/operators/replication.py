"""Comparing and reconciling a collection with a copy of it.

Two documents are equal when both are JSON objects with the same fields and equal values --
numbers numerically, strings exactly, arrays element by element, objects recursively, field
order and spacing ignored, JSON null apart from absent -- or, when either text is not a JSON
object, when the texts are identical. Most equal pairs have identical text; the rest are
settled by Spark's normalised JSON rendering (keys sorted), and only pairs that still differ
are checked by a vectorised Python helper that also treats 1000 and 1e3 as equal.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.functions import json_doc as J
from shardwise.workspace import ensure_importable


def _plain_numbers(x):
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return int(x) if isinstance(x, float) and x.is_integer() else x
    if isinstance(x, list):
        return [_plain_numbers(i) for i in x]
    return {k: _plain_numbers(v) for k, v in x.items()}


def canonical_json(text: str) -> str:
    """Sorted keys, 1000 and 1e3 alike and whole numbers in full: equal documents give equal text."""
    return json.dumps(_plain_numbers(json.loads(text)), sort_keys=True, ensure_ascii=False)


@F.pandas_udf(T.BooleanType())
def _same_document(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([canonical_json(x) == canonical_json(y) for x, y in zip(a, b)])


def diff(primary: DataFrame, copy: DataFrame) -> DataFrame:
    """Full comparison on ``_id``: ``(_id, status, p_seq, p_doc, c_seq, c_doc)`` for every id,
    status 'missing' (only in primary), 'extra' (only in copy), 'changed' or 'equal'."""
    ensure_importable(primary.sparkSession)
    p = primary.select("_id", F.col("_seq").alias("p_seq"), F.col("doc").alias("p_doc"))
    c = copy.select("_id", F.col("_seq").alias("c_seq"), F.col("doc").alias("c_doc"))
    joined = p.join(c, "_id", "full_outer")
    pv, cv = J.parse_object(F.col("p_doc")), J.parse_object(F.col("c_doc"))
    both_objects = pv.isNotNull() & cv.isNotNull()
    first = joined.withColumn(
        "status",
        F.when(F.col("c_doc").isNull() & F.col("c_seq").isNull(), F.lit("missing"))
        .when(F.col("p_doc").isNull() & F.col("p_seq").isNull(), F.lit("extra"))
        .when(F.col("p_doc") == F.col("c_doc"), F.lit("equal"))
        .when(both_objects & (F.to_json(pv) == F.to_json(cv)), F.lit("equal"))
        .when(both_objects, F.lit("deep"))
        .otherwise(F.lit("changed")),
    )
    settled = first.filter(F.col("status") != "deep")
    deep = first.filter(F.col("status") == "deep").withColumn(
        "status", F.when(_same_document("p_doc", "c_doc"), F.lit("equal")).otherwise(F.lit("changed"))
    )
    return settled.unionByName(deep)


def drift(primary: DataFrame, copy: DataFrame, folder: str) -> DataFrame:
    """What ``diff`` finds, without the documents that are equal.

    Digests of the texts are compared first, so only ids and digests of all documents are shuffled.
    The ids that differ go to ``folder``, a new one; if they are few, as in a healthy copy, Spark
    sends them to the documents instead of moving these.
    """

    def digests(side: DataFrame, name: str) -> DataFrame:
        return side.select("_id", F.unhex(F.sha2(F.coalesce("doc", F.lit("")), 256)).alias(name))

    both = digests(primary, "p_digest").join(digests(copy, "c_digest"), "_id", "full_outer")
    both.filter(~F.col("p_digest").eqNullSafe(F.col("c_digest"))).select("_id").distinct().write.parquet(folder)
    ids = primary.sparkSession.read.parquet(folder)
    found = diff(*(side.join(ids, "_id", "left_semi") for side in (primary, copy)))
    return found.filter(F.col("status") != "equal")


def merge_actions(d: DataFrame) -> DataFrame:
    """Map comparison statuses to the upsert/delete action that reconciles the copy."""
    return d.withColumn(
        "action",
        F.when(F.col("status") == "missing", F.lit("inserted"))
        .when(F.col("status") == "extra", F.lit("deleted"))
        .when(F.col("status") == "changed", F.lit("replaced"))
        .otherwise(F.lit("unchanged")),
    )


def merged_copy(actions: DataFrame) -> DataFrame:
    """The copy after the merge: primary documents for inserts and replacements, the copy's
    own text for unchanged ones, nothing for deletes; ``_seq`` always the primary's."""
    kept = actions.filter(F.col("action") != "deleted")
    return kept.select(
        "_id",
        F.col("p_seq").alias("_seq"),
        F.when(F.col("action") == "unchanged", F.col("c_doc")).otherwise(F.col("p_doc")).alias("doc"),
    )
