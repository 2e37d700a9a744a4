"""Key-range sharding of a collection on a top-level field (``empno``).

Shard-key order: a missing or JSON-null key sorts below every number, JSON numbers compare
numerically (5000017.0 equals 5000017), any other value sorts above every number. A chunk map
lists contiguous ranges ``[min, max)`` (a null bound is open) and the shard holding each.
Routing a document is a binary search of its key in the chunk boundaries (Spark ML's
Bucketizer, JVM side), so its cost is logarithmic in the number of chunks and needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions import json_doc as J


def key_of(doc: Column, field: str = "empno") -> Column:
    """Numeric routing key: -inf for missing/null, the number, +inf for any other value."""

    def key(x: Column) -> Column:
        t = F.coalesce(J.json_type(x), F.lit("null"))
        number = F.when(t == "number", F.try_variant_get(x, "$", "double"))
        return F.coalesce(number, F.when(t == "null", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))

    return J.once(J.field(J.parse_object(doc), field), key)


def key_parts(doc: Column, field: str = "empno") -> Column:
    """Full shard-key order as a struct (class, number, text) without nulls: class 0 missing
    or null, 1 number, 2 string (by code point), 3 anything else (by its JSON text)."""

    def parts(x: Column, t: Column) -> Column:
        cls = F.when(t == "null", 0).when(t == "number", 1).when(t == "string", 2).otherwise(3)
        num = F.when(t == "number", F.try_variant_get(x, "$", "double") + F.lit(0.0)).otherwise(F.lit(0.0))
        txt = F.when(t == "string", F.try_variant_get(x, "$", "string")).when(~t.isin("null", "number"), F.to_json(x)).otherwise(F.lit(""))
        return F.struct(cls.alias("cls"), num.alias("num"), txt.alias("txt"))

    return J.once(J.field(J.parse_object(doc), field), lambda x: J.once(F.coalesce(J.json_type(x), F.lit("null")), lambda t: parts(x, t)))


@dataclass(frozen=True)
class Chunk:
    chunk_id: int | None
    min_key: float | None
    max_key: float | None
    shard: str


def load_chunks(chunks: DataFrame, ns: str | None = None) -> list[Chunk]:
    """The chunk map, sorted by range, checked to be contiguous and to cover all keys."""
    if ns is not None:
        chunks = chunks.filter(F.col("ns") == ns)
    rows = chunks.select("chunk_id", "min_empno", "max_empno", "shard").collect()
    out = [
        Chunk(r.chunk_id, None if r.min_empno is None else float(r.min_empno),
              None if r.max_empno is None else float(r.max_empno), r.shard)
        for r in rows
    ]
    out.sort(key=lambda c: -math.inf if c.min_key is None else c.min_key)
    check_contiguous(out)
    return out


def check_contiguous(chunks: list[Chunk]) -> None:
    if not chunks:
        raise ValueError("empty chunk map")
    if chunks[0].min_key is not None or chunks[-1].max_key is not None:
        raise ValueError("chunk map does not cover all keys")
    for a, b in zip(chunks, chunks[1:]):
        if a.max_key is None or a.max_key != b.min_key:
            raise ValueError(f"chunks {a.chunk_id} and {b.chunk_id} are not contiguous")


def splits(chunks: list[Chunk]) -> list[float]:
    return [-math.inf] + [c.min_key for c in chunks[1:]] + [math.inf]


def chunk_index(df: DataFrame, key_col: str, chunks: list[Chunk], out: str = "__chunk_idx") -> DataFrame:
    """Add the 0-based position in ``chunks`` of the chunk holding ``key_col``."""
    if len(chunks) == 1:
        return df.withColumn(out, F.lit(0))
    b = Bucketizer(splits=splits(chunks), inputCol=key_col, outputCol=out, handleInvalid="error")
    return b.transform(df).withColumn(out, F.col(out).cast("int"))


def route(df: DataFrame, chunks: list[Chunk], key_col: str = "key") -> DataFrame:
    """Add ``chunk_id`` and ``shard`` for each row's routing key."""
    rows = [(i, c.chunk_id, c.shard) for i, c in enumerate(chunks)]
    table = df.sparkSession.createDataFrame(rows, "__chunk_idx INT, chunk_id INT, shard STRING")
    # A left join: an inner one would filter on the index first and so compute every key twice.
    return chunk_index(df, key_col, chunks).join(table, "__chunk_idx", "left").drop("__chunk_idx")


def overlapping(chunks: list[Chunk], lo: float, hi: float) -> list[Chunk]:
    """Chunks whose range meets ``[lo, hi)``."""
    return [
        c for c in chunks
        if (c.max_key is None or c.max_key > lo) and (c.min_key is None or c.min_key < hi)
    ]


def holding(chunks: list[Chunk], key: float) -> list[Chunk]:
    return [
        c for c in chunks
        if (c.min_key is None or c.min_key <= key) and (c.max_key is None or key < c.max_key)
    ]


def shard_names(chunks: list[Chunk]) -> list[str]:
    return sorted({c.shard for c in chunks})
