"""JDBC reads and appends.

Thin wrappers over Spark's JDBC data source, for tables that live in a relational database.
The same jobs run on Parquet tables through :mod:`shardwise.operators.transfer`; the range rule
below is shared so a Parquet read can reproduce a JDBC read's partitions exactly.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shardwise import fs


def read_whole(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> DataFrame:
    """One query, one task: ``SELECT * FROM table``."""
    return spark.read.jdbc(url, table, properties=dict(props))


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    props: Mapping[str, str],
) -> DataFrame:
    """``partitions`` range queries on a numeric column. The bounds only set the stride; the
    first and last ranges are open, so no row is dropped."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(props),
    )


def append(df: DataFrame, url: str, table: str, props: Mapping[str, str]) -> None:
    """Insert the rows of ``df``, one writer per partition of ``df``.

    Each task commits its own transaction, so an append over JDBC is not atomic across
    tasks; callers stage their input (see ``transfer.self_append``) and check counts after.
    """
    df.write.jdbc(url, table, mode="append", properties=dict(props))


def range_cuts(lower: int, upper: int, partitions: int) -> list[int]:
    """Cut points of a range read, computed as Spark's JDBC source computes them.

    With 5 partitions and bounds 10 and 80 the stride is 14 and the cuts are 24, 38, 52, 66.
    When the range does not divide evenly Spark shifts the first cut by half the lost strides.
    """
    if lower > upper:
        raise ValueError("lower bound must not exceed upper bound")
    n = partitions if (upper - lower >= partitions) else max(1, upper - lower)
    if n <= 1:
        return []
    precise = Fraction(upper, n) - Fraction(lower, n)
    stride = int(precise)
    lost = (precise - stride) * n / stride
    start = lower + int(_round_half_up(lost / 2 * stride))
    return [start + stride * i for i in range(1, n)]


def _round_half_up(x: Fraction) -> int:
    return int(Decimal(x.numerator) / Decimal(x.denominator) + Decimal("0.5")) if x >= 0 else -_round_half_up(-x)



def count_min_max_query(spark: SparkSession, url: str, table: str, key: str, props: Mapping[str, str]):
    """``count(*), min(key), max(key)`` computed by the database itself (one query)."""
    q = f"(SELECT COUNT(*) AS row_count, MIN({key}) AS min_id, MAX({key}) AS max_id FROM {table}) stats"
    return spark.read.jdbc(url, q, properties=dict(props)).first()


def count_above_query(spark: SparkSession, url: str, table: str, key: str, bound: int, props: Mapping[str, str]) -> int:
    q = f"(SELECT COUNT(*) AS n FROM {table} WHERE {key} > {int(bound)}) above"
    return int(spark.read.jdbc(url, q, properties=dict(props)).first()[0])


def self_append(
    spark: SparkSession,
    url: str,
    table: str,
    props: Mapping[str, str],
    work_dir: str,
    payload: tuple[str, ...] = ("name", "website", "manager"),
    key: str = "id",
    ranges: tuple[int, int, int] | None = None,
    writers: int | None = None,
):
    """Append one copy of every row of a JDBC table to itself, with the database assigning ids.

    The rows present at the start (``key <= max``) are read -- in ``ranges`` partitions or in
    one query -- and staged as Parquet in ``work_dir`` before any write, so no writer can read
    rows another has just inserted. The append then reads only the staged copy, omitting the
    key so the table's auto-increment fills it. A JDBC append commits per task: counts are
    checked afterwards, and a rerun that finds ``count(key > max)`` already equal to the
    staged rows does not append again.
    """
    plan_path, snapshot = f"{work_dir}/append-plan.json", f"{work_dir}/snapshot"
    saved = fs.read_text(spark, plan_path)
    if saved is None:
        before = count_min_max_query(spark, url, table, key, props)
        n, hi = int(before["row_count"]), before["max_id"]
        if ranges is not None:
            lower, upper, parts = ranges
            source = read_ranges(spark, url, table, key, lower, upper, parts, props)
        else:
            source = read_whole(spark, url, table, props)
        frozen = source.filter(f"{key} <= {int(hi)}") if hi is not None else source
        frozen.write.mode("overwrite").parquet(snapshot)
        plan = {"rows": n, "max": None if hi is None else int(hi)}
        fs.write_text(spark, plan_path, json.dumps(plan))
    else:
        plan = json.loads(saved)
    n, hi = plan["rows"], plan["max"]
    if n and count_above_query(spark, url, table, key, hi, props) == 0:
        copies = spark.read.parquet(snapshot).select(*payload)
        if writers is not None:
            copies = copies.repartition(writers)
        append(copies, url, table, props)
    after = count_min_max_query(spark, url, table, key, props)
    if int(after["row_count"]) != 2 * n:
        raise RuntimeError(f"self-append left {after['row_count']} rows, expected {2 * n}")
    return after
