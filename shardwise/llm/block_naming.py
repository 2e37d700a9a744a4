"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Equal blocks get the same integer name, different
blocks different ones: the distinct blocks of a partition are sorted, and a block's place is its
name. Then adjacent names are paired, and the pairs named in the same way, until one name is left
for each text. Two texts have the same name exactly when they are equal.

Whole blocks are shuffled once, equal ones of a task as one. Names find their way back by a
128-bit fingerprint that is checked to tell the blocks at hand apart; if it doesn't, another seed
is taken. So no result depends on hashes being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.workspace import freeze

#: Characters in a block. Most texts are one block.
BLOCK = 8192


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("high"), F.xxhash64(F.lit(2 * seed + 1), block).alias("low"))


def _named(distinct: DataFrame, *key: str) -> DataFrame:
    """``distinct`` with integer names: the partition of a key and its place there in sort order."""
    return distinct.sortWithinPartitions(*key).withColumn("name", F.monotonically_increasing_id())


def text_names(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK, fingerprint=fingerprint) -> DataFrame:
    """``doc_id, text_sha256, times, levels, name`` for each distinct pair of doc_id and text.

    ``(levels, name)`` identifies the normalised text; ``times`` counts the pair's rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text"))
    blocks = F.when(F.char_length("text") <= block, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    seed = 0
    while True:
        found = rows.select(F.explode(blocks).alias("block")).groupBy("block").agg(F.lit(1).alias("one"))
        names = freeze(_named(found, "block").select(fingerprint(F.col("block"), seed).alias("print"), "name"))
        if names.groupBy("print").count().filter("count > 1").isEmpty():
            break
        seed += 1
    prints = F.transform(blocks, lambda b: fingerprint(b, seed))
    own = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.posexplode(prints).alias("place", "print"))
    level = freeze(own.join(names, "print").groupBy("doc_id", "text_sha256", "place", "name").agg(F.count("*").alias("times"), F.lit(0).alias("levels")))
    done = None
    while True:
        last = level.groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha")).agg(F.max("place").alias("last"))
        level = level.join(last, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha"))).drop("id", "sha")
        ready = level.filter("last = 0").drop("place", "last")
        done = ready if done is None else done.unionAll(ready)
        left = level.filter("last > 0")
        if left.isEmpty():
            return done
        sides = [F.max(F.when(F.col("place") % 2 == side, F.col("name"))).alias(f"name_{side}") for side in (0, 1)]
        pairs = freeze(left.groupBy("doc_id", "text_sha256", "times", "levels", F.floor(F.col("place") / 2).alias("place")).agg(*sides))
        distinct = pairs.groupBy("name_0", "name_1").agg(F.lit(1).alias("one"))
        names = freeze(_named(distinct, "name_0", "name_1").select(F.col("name_0").alias("first"), F.col("name_1").alias("second"), "name"))
        same = (F.col("name_0") == F.col("first")) & F.col("name_1").eqNullSafe(F.col("second"))
        level = freeze(pairs.join(names, same).select("doc_id", "text_sha256", "place", "name", "times", (F.col("levels") + 1).alias("levels")))


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``keep_id`` is the smallest doc_id among equal texts and ``kept`` marks its row. Null texts
    equal empty ones. Rows without a doc_id are kept only where no equal text has one. Rows that
    repeat both doc_id and text count in ``group_size`` and share one result.
    """
    named = text_names(docs, doc_id, text, **options)
    groups = named.groupBy("levels", "name").agg(F.min("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    return named.join(groups, ["levels", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", F.explode(F.sequence(F.lit(1).cast("bigint"), "times")).alias("copy")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest doc_id."""
    found = copies(docs)
    dropped = found.filter("not kept").select(F.col("doc_id").alias("__dropped_id"), F.col("text_sha256").alias("__dropped_sha")).distinct()
    sha = F.sha2(normalised("text"), 256)
    left = docs.join(dropped, [F.col("doc_id").eqNullSafe(F.col("__dropped_id")), sha == F.col("__dropped_sha")], "left_anti")
    if found.filter("kept and copy > 1").isEmpty():
        return left.select(docs.columns)
    return left.withColumn("__sha", sha).dropDuplicates(["doc_id", "__sha"]).select(docs.columns)
