"""Typed access to schemaless JSON documents held as text.

A document is valid when its text is one JSON object. Values are read through Spark's
VARIANT type, which keeps two distinctions JSON schema inference loses: an absent field
(SQL NULL from ``try_variant_get``) versus a JSON null (a variant null), and a number
versus a string that looks like one. Every typed getter checks the stored type first, so a
price held as the string "12000" is never read as the number 12000.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it.

    Spark repeats a shared expression inside conditions, which for parsed JSON means parsing the
    text again and again. The variable of a higher-order function holds its result instead.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_object(doc: Column) -> Column:
    """The document as a VARIANT when its text is one JSON object, else NULL."""
    return F.when(doc.rlike(r"^\s*\{"), parse_value(doc))


_END = "end of the document"


def parse_value(doc: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else NULL.

    Spark's parser stops after the first complete value, whatever follows. So the text is read
    as the first element of an array in which a mark has to come second and last.
    """

    def first(v: Column) -> Column:
        alone = F.try_variant_get(v, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(v, "$[0]", "variant"))

    return once(F.try_parse_json(F.concat(F.lit("["), doc, F.lit(f', "{_END}"]'))), first)


def field_path(name: str) -> str:
    if _SIMPLE_NAME.match(name):
        return f"$.{name}"
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, name: str) -> Column:
    """The field's value as a VARIANT; SQL NULL when the field is absent."""
    return F.try_variant_get(v, field_path(name), "variant")


def json_type(x: Column) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'; NULL for an absent value."""
    return once(
        F.schema_of_variant(x),
        lambda s: F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number")),
    )


def as_string(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return once(x, lambda v: F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string")))


def as_number(x: Column) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return once(x, lambda v: F.when(json_type(v) == "number", F.try_variant_get(v, "$", "double")))


def string_field(v: Column, name: str) -> Column:
    return as_string(field(v, name))


def number_field(v: Column, name: str) -> Column:
    return as_number(field(v, name))


def fields_map(v: Column) -> Column:
    """The top-level fields as ``map<string, variant>``."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def n_fields(v: Column) -> Column:
    return F.when(v.isNotNull(), F.size(fields_map(v))).cast("int")


def match_key(x: Column) -> Column:
    """A string that is equal for two values exactly when a filter treats them as equal.

    Numbers compare numerically (1101 equals 1101.0), strings exactly; JSON null and absent
    values give NULL, so they never match.
    """
    return once(x, lambda v: once(json_type(v), lambda t: _match_key(v, t)))


def _match_key(x: Column, t: Column) -> Column:
    # Whole numbers are written in full, whether the text has them as 10000000000000000 or 1e16.
    double = F.try_variant_get(x, "$", "double") + F.lit(0.0)
    whole = F.when(double == F.floor(double), F.try_variant_get(x, "$", "decimal(38,0)"))
    return (
        F.when(t == "string", F.concat(F.lit("s:"), F.try_variant_get(x, "$", "string")))
        .when(t == "number", F.concat(F.lit("n:"), F.coalesce(whole.cast("string"), double.cast("string"))))
        .when(t == "boolean", F.concat(F.lit("b:"), F.to_json(x)))
        .when(t.isin("object", "array"), F.concat(F.lit("j:"), F.to_json(x)))
    )


def utf8_bytes(doc: Column) -> Column:
    """UTF-8 byte length of a text."""
    return F.octet_length(doc).cast("long")
