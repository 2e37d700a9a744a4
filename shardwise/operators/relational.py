"""Operations on the relational projects table: filters under the source's collation,
updates, profiles, rule checks, batch inserts with explicit and DEFAULT ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.functions.collation import equals_as_source, like_as_source

PAYLOAD = ("name", "website", "manager")
MAX_CHARS = 255


def project(df: DataFrame, cols=PAYLOAD) -> DataFrame:
    return df.select(*cols)


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose column matches a LIKE pattern, letters compared without regard to case."""
    return df.filter(like_as_source(F.col(column), pattern))


def filter_eq_as_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` ignoring case and trailing spaces."""
    return df.filter(equals_as_source(F.col(column), value))


def update_where(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """``UPDATE t SET column = new WHERE column = old`` on every matching row."""
    hit = F.coalesce(equals_as_source(F.col(column), old), F.lit(False))
    return df.withColumn(column, F.when(hit, F.lit(new)).otherwise(F.col(column)))


def describe(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, type, null count and longest string value
    in characters; one aggregate pass over the table."""
    fields = df.schema.fields
    aggs = []
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.max(F.char_length(f.name)).alias(f"m_{f.name}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n_{f.name}").cast("long").alias("null_count"),
            (F.col(f"m_{f.name}") if f.dataType.simpleString() == "string" else F.lit(None)).cast("int").alias("max_chars"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.inline(F.array(*structs)))


def rule_flags(df: DataFrame, key: str = "id", strings=PAYLOAD) -> tuple[DataFrame, list[str]]:
    """Add one boolean column per rule of the table definition (key present, unsigned,
    unique; strings at most 255 characters) and return it with the rule names. Uniqueness needs
    the count per key, taken with a partial aggregate before the shuffle, then joined back."""
    dup_keys = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    flagged = df.join(dup_keys, key, "left")
    cols = {
        "null_id": F.col(key).isNull(),
        "negative_id": F.coalesce(F.col(key) < 0, F.lit(False)),
        "duplicate_id": F.col("__n").isNotNull(),
    }
    for s in strings:
        cols[f"{s}_too_long"] = F.coalesce(F.char_length(s) > MAX_CHARS, F.lit(False))
    return flagged.select(*df.columns, *[c.alias(name) for name, c in cols.items()]), list(cols)


def rule_counts(flagged: DataFrame, rules: list[str]) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when none)."""
    row = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    structs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules]
    return row.select(F.inline(F.array(*structs)))


def rule_offenders(flagged: DataFrame, rules: list[str], keep: list[str]) -> DataFrame:
    """Offending rows with the rule they break, one row per (row, rule)."""
    rule_arr = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull()
    )
    return flagged.select(*keep, F.explode(rule_arr).alias("rule"))


def plan_batch_insert(existing_ids: DataFrame, batch: DataFrame, base_id: int) -> DataFrame:
    """Decide every batch row of an INSERT in ``ins_seq`` order.

    A row with an explicit id inserts unless the id already exists or an earlier batch row
    took it (then 'duplicate_key'). A DEFAULT row (null id) gets ``base_id + rank``, where
    ``rank`` is its position among the batch's rows (``ins_seq`` relative to the smallest),
    so assigned ids are unique, above ``base_id`` and increase with ``ins_seq``.
    """
    first_seq = batch.agg(F.min("ins_seq")).first()[0] or 0
    explicit = batch.filter(F.col("id").isNotNull())
    first_claim = explicit.groupBy("id").agg(F.min("ins_seq").alias("__first"))
    taken = existing_ids.select("id").distinct().withColumn("__exists", F.lit(True))
    decided_explicit = (
        explicit.join(first_claim, "id", "left")
        .join(taken, "id", "left")
        .select(
            "ins_seq",
            "id",
            F.when(F.col("__exists").isNotNull() | (F.col("ins_seq") != F.col("__first")), F.lit("duplicate_key"))
            .otherwise(F.lit("inserted"))
            .alias("status"),
            *PAYLOAD,
        )
    )
    # DEFAULT rows never join: their null keys would all hash to one shuffle partition.
    decided_default = batch.filter(F.col("id").isNull()).select(
        "ins_seq",
        (F.lit(base_id) + F.col("ins_seq") - F.lit(first_seq) + F.lit(1)).alias("id"),
        F.lit("inserted").alias("status"),
        *PAYLOAD,
    )
    return decided_explicit.unionByName(decided_default)
