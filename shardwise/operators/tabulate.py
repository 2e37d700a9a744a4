"""Turning collections of schemaless documents into tables with typed columns.

The type of a column follows from all values of its field, so that each fits as it is. Only the
resulting table definitions, a row for each field, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions import json_doc as J

#: Longest text of a ``varchar`` column, in characters.
MAX_CHARS = 255
TEXT_TYPES = (f"varchar({MAX_CHARS})", "text")


def whole_number(x: Column) -> Column:
    """The value as a bigint if it is a whole JSON number of 64 bits, however written, else NULL."""

    def read(v: Column, stored: Column) -> Column:
        digits = F.to_json(v)
        double = F.try_variant_get(v, "$", "double")
        in_range = (double == F.floor(double)) & (double >= -(2.0**63)) & (double < 2.0**63)
        return (
            F.when(stored == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when(stored.startswith("DECIMAL") & digits.rlike(r"^-?\d+(\.0*)?$"), F.regexp_replace(digits, r"\..*", "").try_cast("bigint"))
            .when((stored == "DOUBLE") & in_range, double.try_cast("bigint"))
        )

    return J.once(x, lambda v: J.once(F.schema_of_variant(v), lambda stored: read(v, stored)))


def parsed_documents(df: DataFrame) -> DataFrame:
    """``df`` with the parsed document as ``v``, without the rows that aren't a JSON object.

    Spark can't move a filter below the generator, so each text is parsed once.
    """
    return df.withColumn("v", F.explode_outer(F.array(J.parse_object(F.col("doc"))))).filter("v is not null").drop("doc")


def row_checksum() -> Column:
    """Equal for two tables that hold the same ``_id, _seq`` pairs equally often."""
    return F.sum(F.xxhash64("_id", "_seq").cast("decimal(20,0)"))


def field_summary(df: DataFrame) -> DataFrame:
    """What the values of each field are, per ``collection`` of ``df``, in one pass over the documents.

    A row whose ``field`` is null stands for the documents themselves: their number as ``rows`` and
    their checksum.
    """
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = parsed_documents(df).select("collection", "_id", "_seq", F.explode(F.concat(itself, F.map_entries(J.fields_map(F.col("v"))))).alias("e"))
    values = entries.select("collection", "_id", "_seq", F.col("e.key").alias("field"), F.col("e.value").alias("x"))
    typed = values.withColumns({"kind": J.json_type(F.col("x")), "chars": F.char_length(J.as_string(F.col("x"))), "whole": whole_number(F.col("x")).isNotNull()})
    kind = F.col("kind")
    return typed.groupBy("collection", "field").agg(
        F.count("*").alias("rows"),
        row_checksum().alias("checksum"),
        F.count_if(kind != "null").alias("filled"),
        F.count_if(kind == "boolean").alias("booleans"),
        F.count_if("whole").alias("wholes"),
        F.count_if(kind == "number").alias("numbers"),
        F.count_if(kind.isin("boolean", "number") | (F.col("chars") <= MAX_CHARS)).alias("short"),
        F.max("chars").alias("max_chars"),
    )


def sql_type() -> Column:
    """The first type that fits all values counted by ``field_summary``."""
    filled = F.col("filled")
    return (
        F.when(filled == 0, TEXT_TYPES[0])
        .when(F.col("booleans") == filled, "boolean")
        .when(F.col("wholes") == filled, "bigint")
        .when(F.col("numbers") == filled, "double")
        .when(F.col("short") == filled, TEXT_TYPES[0])
        .otherwise(TEXT_TYPES[1])
    )


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field: its own, with a number added where a table, which ignores case in
    column names, would have it twice."""
    taken, names = {"_id", "_seq"}, {}
    for field in sorted(fields):
        name, number = field or "field", 2
        while name.lower() in taken:
            name, number = f"{field or 'field'}_{number}", number + 1
        taken.add(name.lower())
        names[field] = name
    return names


def to_table(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``_id, _seq`` and a column for each field of ``types``; a missing field and JSON null are null.

    Text columns hold strings as they are and all other values as JSON.
    """

    def value(x: Column, kind: str) -> Column:
        if kind == "bigint":
            return whole_number(x)
        if kind in TEXT_TYPES:
            return J.once(x, lambda v: J.once(J.json_type(v), lambda t: F.when(t == "string", F.try_variant_get(v, "$", "string")).when(t != "null", F.to_json(v))))
        return F.try_variant_get(x, "$", kind)

    names = column_names(list(types))
    fields = parsed_documents(df).select("_id", "_seq", F.explode(F.array(J.fields_map(F.col("v")))).alias("fields"))
    return fields.select("_id", "_seq", *(value(F.element_at("fields", F.lit(f)), kind).alias(names[f]) for f, kind in types.items()))
