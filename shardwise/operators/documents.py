"""Queries over a collection of schemaless JSON documents stored as ``(_id, _seq, doc)``.

Filters follow document-store semantics: a field compares only when it holds the JSON type
of the operand (a string '12000' is not the number 12000), and a missing field never
matches. Parsing JSON is the expensive step, so every filter on a literal first checks the
raw text with a cheap substring test that can only drop rows that cannot match: a field name
or string value can only be spelled differently in JSON through a backslash escape, so rows
whose text neither contains the literal nor any backslash are skipped before parsing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions import json_doc as J

JSON_TYPES = ("string", "number", "boolean", "null", "object", "array")


def may_contain(doc: Column, *literals: str) -> Column:
    """False only when ``doc`` certainly contains none of the literals as JSON text."""
    cond = doc.contains("\\")
    for lit in literals:
        cond = cond | doc.contains(json.dumps(lit, ensure_ascii=False)[1:-1])
    return cond


def with_parsed(df: DataFrame) -> DataFrame:
    """Add ``v``: the document as a VARIANT when it is one JSON object, else NULL."""
    return df.withColumn("v", J.parse_object(F.col("doc")))


def string_equals(field: str, value: str) -> Column:
    return F.coalesce(J.string_field(F.col("v"), field) == F.lit(value), F.lit(False))


def string_in(field: str, values: Iterable[str]) -> Column:
    return F.coalesce(J.string_field(F.col("v"), field).isin(list(values)), F.lit(False))


def number_between_exclusive(field: str, lo: float, hi: float) -> Column:
    x = J.number_field(F.col("v"), field)
    return F.coalesce((x > F.lit(lo)) & (x < F.lit(hi)), F.lit(False))


def find_eq(df: DataFrame, field: str, value: str) -> DataFrame:
    pre = df.filter(may_contain(F.col("doc"), value))
    return with_parsed(pre).filter(string_equals(field, value))


def find_in(df: DataFrame, field: str, values: list[str]) -> DataFrame:
    pre = df.filter(may_contain(F.col("doc"), *values))
    return with_parsed(pre).filter(string_in(field, values))


def find_range(df: DataFrame, field: str, lo: float, hi: float) -> DataFrame:
    pre = df.filter(may_contain(F.col("doc"), field))
    return with_parsed(pre).filter(number_between_exclusive(field, lo, hi))


def find_or(df: DataFrame, branches: list[tuple[str, str]]) -> DataFrame:
    """Documents where any (field, string value) branch holds; each document once."""
    pre = df.filter(may_contain(F.col("doc"), *[v for _, v in branches]))
    cond = F.lit(False)
    for f, v in branches:
        cond = cond | string_equals(f, v)
    return with_parsed(pre).filter(cond)


def typed_load(df: DataFrame, strings: list[str], numbers: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Valid documents with typed columns for known fields.

    A string field is its value when it is a JSON string, a number field its value when it is
    a JSON number; otherwise NULL. ``<number>_type`` tells the stored type, 'missing' when
    the field is absent, so absent and JSON null stay apart.
    """
    renames = renames or {}
    v = F.col("v")
    cols = [F.col("_id"), F.col("_seq")]
    for s in strings:
        cols.append(J.string_field(v, s).alias(renames.get(s, s)))
    for n in numbers:
        x = J.field(v, n)
        cols.append(J.as_number(x).alias(n))
        cols.append(F.coalesce(J.json_type(x), F.lit("missing")).alias(f"{n}_type"))
    cols.append(J.n_fields(v).alias("n_fields"))
    return with_parsed(df).filter(v.isNotNull()).select(*cols)


def invalid_rows(df: DataFrame) -> DataFrame:
    """Rows whose text is not one JSON object."""
    return with_parsed(df).filter(F.col("v").isNull()).drop("v")


def export_lines(df: DataFrame) -> DataFrame:
    """``(_id, line)``: each valid document as one JSON object that also carries its ``_id``."""
    parsed = with_parsed(df).filter(F.col("v").isNotNull())
    return parsed.select("_id", export_line(F.col("_id"), F.col("v")).alias("line"))


def export_line(_id: Column, v: Column) -> Column:
    """JSON text of a parsed document with ``_id`` as its first field (a stored ``_id`` field
    is replaced by the row's)."""
    fields = F.map_filter(J.fields_map(v), lambda k, _: k != F.lit("_id"))
    with_id = F.map_concat(F.create_map(F.lit("_id"), F.parse_json(_id.cast("string"))), fields)
    return F.to_json(with_id)


def field_types(df: DataFrame) -> DataFrame:
    """``(_id, field, json_type, value)``: one row per top-level field of each valid document."""
    parsed = with_parsed(df).filter(F.col("v").isNotNull())
    exploded = parsed.select("_id", F.explode(J.fields_map(F.col("v"))).alias("field", "value"))
    return exploded.select("_id", "field", J.json_type(F.col("value")).alias("json_type"), "value")


def field_profile(df: DataFrame) -> DataFrame:
    """Documents per (field, JSON type); a partial aggregate per task before the shuffle."""
    return field_types(df).groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("docs"))


def distinct_strings_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct string values per field (HyperLogLog++)."""
    strings = field_types(df).filter(F.col("json_type") == "string")
    return strings.groupBy("field").agg(
        F.approx_count_distinct(F.try_variant_get("value", "$", "string"), rsd).alias("distinct_values")
    )


def text_fingerprint(doc: Column) -> Column:
    """A compact join key for long texts; joins still compare the texts themselves."""
    return F.struct(F.xxhash64(doc).alias("h"), F.octet_length(doc).alias("n"))


def with_first_seq(df: DataFrame) -> DataFrame:
    """``df`` with ``first_seq``, the smallest ``_seq`` among rows of equal text.

    It comes from an aggregate (combined per task before the shuffle, so a text repeated
    millions of times does not land in one task's window).
    """
    keyed = df.withColumn("__fp", text_fingerprint(F.col("doc")))
    first = keyed.groupBy("__fp", "doc").agg(F.min("_seq").alias("first_seq"))
    return keyed.join(first, ["__fp", "doc"]).drop("__fp")


def shared_ids(df: DataFrame) -> DataFrame:
    """``_id`` values held by more than one row."""
    return df.groupBy("_id").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("_id")


def generate(spark, start: int, end: int, counter: str, constants: dict | None = None, first_id: int = 1) -> DataFrame:
    """Bulk-create documents from a counter: one document per value in ``[start, end)`` holding
    ``{counter: value, **constants}``, with ``_id`` and ``_seq`` numbered from ``first_id`` in
    counter order. Generated on the executors from ``spark.range``; nothing passes the driver."""
    constants = constants or {}
    fields = [F.col("id").alias(counter)] + [F.lit(v).alias(k) for k, v in constants.items()]
    seq = (F.col("id") - F.lit(start) + F.lit(first_id)).alias("_seq")
    return spark.range(start, end).select(
        (F.col("id") - F.lit(start) + F.lit(first_id)).alias("_id"), seq, F.to_json(F.struct(*fields)).alias("doc")
    )
