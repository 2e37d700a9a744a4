"""Capped-collection retention: keep the newest documents within a count and a byte cap.

Documents are ranked newest first by ``_seq``. A document of rank ``r`` stays when
``r <= max_docs`` and the UTF-8 bytes of ranks 1..r total at most ``max_bytes``; the tighter
cap wins, and the kept set is always an unbroken run of the newest documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.functions.json_doc import utf8_bytes
from shardwise.operators.ordered import running_totals

#: Ranges of ``_seq`` that are counted to find where a cap falls.
BUCKETS = 10_000


def sized(collection: DataFrame) -> DataFrame:
    return collection.select("_id", "_seq", utf8_bytes(F.col("doc")).alias("bytes"))


def keep_newest(collection: DataFrame, max_docs: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``(_id, _seq, bytes)`` of the documents a capped collection keeps."""
    docs = sized(collection)
    if max_bytes is None and max_docs is None:
        return docs
    docs = docs.filter(F.col("_seq") >= _oldest(docs, max_docs, max_bytes))
    ranked = running_totals(
        docs, [F.col("_seq").desc()], {"__rank": F.lit(1), "__total": F.col("bytes")}
    )
    keep = F.lit(True)
    if max_docs is not None:
        keep = keep & (F.col("__rank") <= F.lit(max_docs))
    if max_bytes is not None:
        keep = keep & (F.col("__total") <= F.lit(max_bytes))
    return ranked.filter(keep).select("_id", "_seq", "bytes")


def _oldest(docs: DataFrame, max_docs: int | None, max_bytes: int | None) -> int:
    """A ``_seq`` at or below that of every document the caps keep, from totals per range."""
    low, high = docs.agg(F.min("_seq"), F.max("_seq")).first()
    if low is None:
        return 0
    width = (high - low) // BUCKETS + 1
    totals = docs.groupBy(F.floor((F.col("_seq") - low) / width).alias("bucket")).agg(F.count("*").alias("docs"), F.sum("bytes").alias("bytes"))
    count = size = 0
    for r in sorted(totals.collect(), key=lambda r: -r["bucket"]):
        count, size = count + r["docs"], size + (r["bytes"] or 0)
        if (max_docs is not None and count >= max_docs) or (max_bytes is not None and size > max_bytes):
            return low + (r["bucket"] - 1) * width  # one more range, as the division isn't exact for large numbers
    return low
