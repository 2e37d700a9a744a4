"""Comparing the fields of a collection as shard keys.

A good key shares the documents evenly and has no single value that holds many of them, since
documents with equal keys can't be separated. All fields are ranked in one pass: the documents are
reduced to a count per field and value, and distributed running totals over these counts tell how
many documents lie below each value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.operators.documents import field_types
from shardwise.operators.ordered import running_totals

#: Classes of values, in the order of keys.
MISSING, NUMBER, STRING, OTHER = range(4)
KEY = ["kind", "number", "exact", "string"]


def value_counts(df: DataFrame) -> DataFrame:
    """``field, kind, number, exact, string, docs``: how many documents have each value of each field.

    Missing and null values are one key, and so are all values that are no numbers or strings.
    Numbers are ordered as doubles; whole ones beyond 2^53 also by their exact digits.
    """
    kind = F.when(F.col("json_type") == "number", NUMBER).when(F.col("json_type") == "string", STRING).when(F.col("json_type") != "null", OTHER)
    number = F.when(F.col("kind") == NUMBER, F.try_variant_get("value", "$", "double") + F.lit(0.0))
    exact = F.when(F.abs("number") >= 2**53, F.try_variant_get("value", "$", "decimal(38,0)"))
    string = F.when(F.col("kind") == STRING, F.try_variant_get("value", "$", "string"))
    keyed = field_types(df).withColumn("kind", kind).filter("kind is not null").withColumn("number", number)
    return keyed.select("field", "kind", "number", exact.alias("exact"), string.alias("string")).groupBy("field", *KEY).agg(F.count("*").alias("docs"))


def null_fields(df: DataFrame) -> DataFrame:
    """Fields that some document has, though perhaps never with a value."""
    return field_types(df).select("field").distinct()


def compare(df: DataFrame, shards: int, staged: str) -> DataFrame:
    """Per field ``distinct_keys, largest_key_docs`` and ``docs``, an array with each shard's documents.

    A document with b documents of strictly lower keys goes to the first shard s (from 1) for which
    ``shards * b < s * N``. Rows whose text is no JSON object count as documents without fields.
    ``staged`` is a new folder for the counts per value, from which everything else follows.
    """
    spark = df.sparkSession
    value_counts(df).write.parquet(f"{staged}/values")
    null_fields(df).write.parquet(f"{staged}/fields")
    values, fields = spark.read.parquet(f"{staged}/values"), spark.read.parquet(f"{staged}/fields")
    total = df.count()
    present = values.groupBy("field").agg(F.sum("docs").alias("present"))
    absent = fields.join(present, "field", "left").select(
        "field", F.lit(MISSING).alias("kind"), F.lit(None).cast("double").alias("number"), F.lit(None).cast("decimal(38,0)").alias("exact"), F.lit(None).cast("string").alias("string"),
        (F.lit(total) - F.coalesce("present", F.lit(0))).alias("docs"),
    ).filter("docs > 0")
    counts = values.unionByName(absent)
    ranked = running_totals(counts, [F.col("field"), *(F.col(k).asc_nulls_first() for k in KEY)], {"upto": F.col("docs")})
    # Every field counts each document once, so the totals before it are a multiple of their number.
    shard = F.expr(f"cast((upto - docs) % {max(total, 1)} * {shards} div {max(total, 1)} as int)")
    placed = ranked.select("field", "docs", shard.alias("shard"))
    per_shard = [F.sum(F.when(F.col("shard") == s, F.col("docs")).otherwise(0)).cast("bigint") for s in range(shards)]
    return placed.groupBy("field").agg(F.count("*").alias("distinct_keys"), F.max("docs").alias("largest_key_docs"), F.array(*per_shard).alias("docs"))
