"""Finding benchmark items inside documents.

A document is contaminated by an item when it holds at least 80 % of the item's word 5-grams.
The share of a *document* that an item makes up may be tiny, so the two can't be compared as
sets of like size. Instead each item is looked up by some of its own n-grams, those with the
smallest hashes (its MinHash sketch): of n n-grams at least 80 % lie in a contaminated document,
so any ``n - ceil(0.8 n) + 1`` of them include one that does. Items are partitioned by size, and
each partition's sketches are as long as its largest item needs, so no such pair is missed.
Candidates are then verified on all n-grams of the item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import map_slices, rows_of
from shardwise.llm.grams import PUNCTUATION, grams, words
from shardwise.workspace import ensure_importable

WIDTH = 5
#: Items are matched in blocks of about so many n-grams (8 bytes each), whatever their number.
BLOCK_GRAMS = 4_000_000
_TABLE_BITS = 22


def _item_grams(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """One row per item with its n-grams; an item of fewer than five words is one shorter n-gram."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = words(batch.column(text), PUNCTUATION)
        found, sizes = grams(hashes, counts, WIDTH)
        offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(item_id), pa.array(np.minimum(counts, WIDTH), pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(found.view(np.int64)))],
            ["item_id", "width", "grams"],
        )

    kind = items.schema[item_id].dataType.simpleString()
    found = map_slices(items.select(item_id, text), work, f"item_id {kind}, width int, grams array<bigint>", text)
    return found.filter("item_id is not null and width > 0").distinct()


class Sketches:
    """The sketches of one block of items, to be looked up in documents."""

    def __init__(self, ids: list, widths: list[int], sets: list[np.ndarray], share: int):
        self.ids, self.widths, self.sets, self.share = ids, sorted(set(widths)), sets, share
        probes, owners = [], []
        sizes = np.array([len(s) for s in sets])
        partition = np.ceil(np.log2(sizes)).astype(int)
        for p in np.unique(partition):
            members = np.flatnonzero(partition == p)
            largest = int(sizes[members].max())
            length = largest - -(-share * largest // 100) + 1
            for i in members.tolist():
                probes.append(np.sort(sets[i])[:length])  # hashes are uniform: the smallest are a MinHash sketch
                owners.append(np.full(len(probes[-1]), i))
        probe, owner = np.concatenate(probes), np.concatenate(owners)
        order = np.argsort(probe, kind="stable")
        self.probe, self.owner = probe[order], owner[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[probe >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list, list[int], list[int]]:
        """Contaminated rows, the item each one holds, its n-grams found there and in all."""
        hashes, counts = words(texts, PUNCTUATION)
        rows, items, shared = [], [], []
        for width in self.widths:
            found, sizes = grams(hashes, counts, width, whole=False)
            ends, texts_of = np.cumsum(sizes), rows_of(sizes)
            hit = np.flatnonzero(self.table[found >> np.uint64(64 - _TABLE_BITS)])
            low, high = np.searchsorted(self.probe, found[hit]), np.searchsorted(self.probe, found[hit], "right")
            pairs = {(int(texts_of[h]), int(o)) for h, a, b in zip(hit[high > low], low[high > low], high[high > low]) for o in self.owner[a:b]}
            for row, item in sorted(pairs):
                own, wanted = found[ends[row] - sizes[row] : ends[row]], self.sets[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                both = int((own[at] == wanted).sum())
                if 100 * both >= self.share * len(wanted):
                    rows.append(row), items.append(item), shared.append(both)
        return np.array(rows, np.int64), [self.ids[i] for i in items], shared, [len(self.sets[i]) for i in items]


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Every document and benchmark item of which it holds at least ``percent`` % of the n-grams.

    Returns ``doc_id, item_id, shared, item_grams``. Case and ASCII punctuation don't count.
    Null or wordless texts hold nothing and are held by nothing, nor are items without an id
    matched. Repeated documents are each reported; repeated items once.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    items = _item_grams(items, item_id, text).withColumn("block_of", F.size("grams")).persist()
    blocks = 1 + (items.agg(F.coalesce(F.sum("block_of"), F.lit(0))).first()[0]) // BLOCK_GRAMS
    id_type = docs.schema[doc_id].dataType.simpleString()
    item_type = items.schema["item_id"].dataType
    schema = f"doc_id {id_type}, item_id {item_type.simpleString()}, shared int, item_grams int"
    results = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "grams"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if not rows:
            continue
        sets = [np.array(r["grams"], np.int64).view(np.uint64) for r in rows]
        sketches = spark.sparkContext.broadcast(Sketches([r["item_id"] for r in rows], [r["width"] for r in rows], sets, percent))

        def work(batch: pa.RecordBatch, sketches=sketches) -> pa.RecordBatch:
            at, found, shared, sizes = sketches.value.search(batch.column("text"))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(found, _arrow(item_type)), pa.array(shared, pa.int32()), pa.array(sizes, pa.int32())],
                ["doc_id", "item_id", "shared", "item_grams"],
            )

        results.append(map_slices(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), work, schema))
    items.unpersist()
    if not results:
        return spark.createDataFrame([], schema)
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def _arrow(kind):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def without_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a doc_id always stay."""
    found = contained_items(docs, items, percent=percent).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
