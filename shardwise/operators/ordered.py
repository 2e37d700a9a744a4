"""Ordered work without a single-partition window.

Running totals in a global order (retention caps, rank-based split points) would need a
window with no PARTITION BY, which Spark runs in one task. Instead the rows are range
partitioned on the order key, each partition's total is computed (one small row per
partition), the partition offsets are summed on the driver, and every partition adds its
offset to a local running sum. The range-partitioned rows are checkpointed to the shared
folder first, so both passes see the same partitions even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.workspace import ensure_importable, freeze


def running_totals(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each ``name -> value`` in ``values``, a LONG column ``name`` holding the
    inclusive running sum of ``value`` over rows in ``order``.

    ``order`` must be a total order (ties broken by a unique column). Pass a narrow
    DataFrame: every column travels through Arrow to the per-partition summing step.
    """
    spark = df.sparkSession
    ensure_importable(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    staged = df.select("*", *[v.cast("long").alias(f"__v_{k}") for k, v in values.items()])
    ranged = (
        staged.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
    )
    ranged = freeze(ranged)
    totals = ranged.groupBy("__part").agg(
        *[F.coalesce(F.sum(f"__v_{k}"), F.lit(0)).alias(k) for k in names]
    ).collect()
    offsets: dict[int, list[int]] = {}
    acc = [0] * len(names)
    for row in sorted(totals, key=lambda r: r["__part"]):
        offsets[int(row["__part"])] = list(acc)
        acc = [a + int(row[k]) for a, k in zip(acc, names)]

    out_fields = [f for f in df.schema.fields] + [T.StructField(k, T.LongType(), True) for k in names]
    out_schema = T.StructType(out_fields)
    value_cols = [f"__v_{k}" for k in names]
    keep = [f.name for f in df.schema.fields]

    def add_running(batches):
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is None:
                carry = list(offsets.get(int(pdf["__part"].iloc[0]), [0] * len(names)))
            out = pdf[keep].copy()
            for i, k in enumerate(names):
                cs = pdf[value_cols[i]].fillna(0).astype("int64").cumsum() + carry[i]
                out[k] = cs
                carry[i] = int(cs.iloc[-1])
            yield out

    return ranged.mapInPandas(add_running, out_schema)

