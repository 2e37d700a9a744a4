"""Parallel table transfer: range reads, writer layouts and self-appends that double exactly.

A table here is a Parquet folder (the same steps apply to a JDBC table through
:mod:`shardwise.sources.jdbc`). The central job, :func:`self_append`, copies every row of a
table into the same table with fresh ids. Read directly while writing, a parallel copy can
pick up rows another task has just written and copy them again; so the job first freezes a
snapshot of the rows present at the start, then appends only from the snapshot, and records
its plan so that a restart neither skips nor repeats the append.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.sources.jdbc import range_cuts


def count_min_max(df: DataFrame, key: str = "id") -> DataFrame:
    """Row count with the smallest and largest key, in one pass (partial then final aggregate)."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
    )


def range_conditions(col: Column, lower: int, upper: int, partitions: int) -> list[Column]:
    """One predicate per range of a JDBC-style range read; NULL keys fall in the first range."""
    cuts = range_cuts(lower, upper, partitions)
    bounds = [None, *cuts, None]
    conds = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        if hi is not None:
            cond = cond & (col < F.lit(hi))
        if lo is None:
            cond = cond | col.isNull()
        conds.append(cond)
    return conds


def range_partition_index(col: Column, lower: int, upper: int, partitions: int) -> Column:
    """Index of the range (0-based) that holds each key, NULL keys in range 0."""
    cuts = range_cuts(lower, upper, partitions)
    expr = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        expr = F.when(col < F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return F.when(col.isNull(), F.lit(0)).otherwise(expr).cast("int")


def read_ranges(
    df: DataFrame, column: str, lower: int, upper: int, partitions: int, exact: bool = True
) -> DataFrame:
    """Read a Parquet table as a JDBC range read would: one range per partition.

    With ``exact`` (the JDBC layout) the table is scanned once and every row is sent to the
    partition of its range, so partition ``i`` holds exactly range ``i``; the bounds shape the
    ranges and never filter. Without ``exact`` each range is its own scan with the range
    pushed into the Parquet reader (row groups outside it are skipped by their statistics) and
    the scans are concatenated: no shuffle, and a large range is read by several tasks.
    """
    conds = range_conditions(F.col(column), lower, upper, partitions)
    if exact:
        index = range_partition_index(F.col(column), lower, upper, partitions)
        return df.repartitionById(len(conds), index)
    return reduce(DataFrame.union, [df.filter(cond) for cond in conds])


def with_writers(df: DataFrame, writers: int | None, layout: str = "repartition") -> DataFrame:
    """Shape ``df`` for ``writers`` parallel writers.

    ``repartition`` redistributes all rows in a shuffle, so every read task finishes before
    any writer starts; ``coalesce`` lets a single writer read and write without a shuffle.
    """
    if writers is None:
        return df
    if layout == "repartition":
        return df.repartition(writers)
    if layout == "coalesce":
        # Merging can't raise the number of partitions, so only a single writer is made that way.
        return df.coalesce(1) if writers == 1 else df.repartition(writers)
    raise ValueError(f"unknown writer layout {layout!r}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def stage_copy(df: DataFrame, path: str, sort_key: str | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``path`` (clustered by ``sort_key`` when given,
    so range scans skip row groups)."""
    out = df.sortWithinPartitions(sort_key) if sort_key else df
    out.write.mode("errorifexists").parquet(path)
    return path


def self_append(
    spark: SparkSession,
    table_path: str,
    work_dir: str,
    payload: tuple[str, ...] = ("name", "website", "manager"),
    key: str = "id",
    read_ranges_spec: tuple[int, int, int] | None = None,
    writers: int | None = None,
    layout: str = "repartition",
    one_reader: bool = False,
) -> DataFrame:
    """Append one copy of every row present at the start, with fresh ids above the old maximum.

    ``read_ranges_spec`` = (lower, upper, partitions) reads the table as range partitions;
    ``one_reader`` reads it whole in one task; otherwise its own partitions are read. ``writers``/``layout`` shape the append. New ids
    are ``max + 1 + (id - min)``: unique, above every old id, computed row by row without a
    shuffle (gaps allowed, as with an auto-increment key).

    Returns one row: rows_before, rows_after, min_id_after, max_id_after, distinct_ids_after.
    The plan is recorded in ``work_dir``; calling again with the same ``work_dir`` after a stop
    finishes the append or finds it done, never appending twice.
    """
    plan_path = f"{work_dir}/append-plan.json"
    snapshot_path = f"{work_dir}/snapshot"
    saved = fs.read_text(spark, plan_path)
    if saved is None:
        table = spark.read.parquet(table_path)
        before = count_min_max(table, key).collect()[0]
        n, lo, hi = int(before["row_count"]), before["min_id"], before["max_id"]
        if read_ranges_spec is not None:
            lower, upper, parts = read_ranges_spec
            source = read_ranges(table, key, lower, upper, parts)
        else:
            source = table.coalesce(1) if one_reader else table
        frozen = source.filter(F.col(key) <= F.lit(hi)) if hi is not None else source
        frozen.write.mode("overwrite").parquet(snapshot_path)
        plan = {"rows": n, "min": lo, "max": hi}
        fs.write_text(spark, plan_path, json.dumps(plan))
    else:
        plan = json.loads(saved)
    n, lo, hi = plan["rows"], plan["min"], plan["max"]

    if n > 0:
        table = spark.read.parquet(table_path)
        done = table.filter(F.col(key) > F.lit(hi)).count()
        if done > n:
            raise RuntimeError(f"table holds {done} rows above id {hi}, expected {n} at most: another writer touched it")
        if done < n:
            snap = spark.read.parquet(snapshot_path)
            copies = snap.select(
                (F.lit(hi) + F.lit(1) + F.col(key) - F.lit(lo)).alias(key), *payload
            )
            if done:  # a stop left part of the append
                copies = copies.join(table.filter(F.col(key) > F.lit(hi)).select(key), key, "left_anti")
            with_writers(copies, writers, layout).write.mode("append").parquet(table_path)

    after = spark.read.parquet(table_path).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.min(key).alias("min_id_after"),
        F.max(key).alias("max_id_after"),
        F.count_distinct(key).alias("distinct_ids_after"),
    ).collect()[0]
    if after["rows_after"] != 2 * n:
        raise RuntimeError(f"self-append left {after['rows_after']} rows, expected {2 * n}")
    return spark.createDataFrame(
        [(n, after["rows_after"], after["min_id_after"], after["max_id_after"], after["distinct_ids_after"])],
        "rows_before BIGINT, rows_after BIGINT, min_id_after BIGINT, max_id_after BIGINT, distinct_ids_after BIGINT",
    )
