"""Joining documents whose sets of word 5-grams have a Jaccard similarity of at least 80 %.

The similarity of all pairs is a product of the sparse matrix *documents by n-grams* with its
transpose. Nearly all of it is zero or too small, so the product is taken in blocks of columns,
and bounds that follow from the sizes of the sets discard the rest early:

1. Documents with equal sets are one row of the matrix.
2. Two similar sets share many of their n-grams with the smallest hashes. Blocks of these columns
   are scanned for n-grams that occur in several rows; rows with too few of them are dropped.
3. For the rows that remain, columns are ordered from rare to frequent. Similar sets share one of
   their rarest columns, more than 20 % of the set. Only these columns are multiplied.
4. Overlaps of the candidates are counted over all their n-grams.

All rows of a column are first compared with one of them (another one in each column), which ties
most copies of a text together. Only rows that aren't connected yet are then multiplied, block by
block, and each block returns links, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import gather, map_slices, rows_of
from shardwise.llm.components import connected_components
from shardwise.llm.grams import BLANKS, grams, mix, words
from shardwise.workspace import ensure_importable, freeze, run_dir

WIDTH = 5
PERCENT = 80
#: Entries of the matrix in a block of columns (16 bytes each).
BLOCK_ENTRIES = 500_000
#: Up to so many document ids are broadcast (some 20 bytes each).
BROADCAST_IDS = 1_000_000
#: N-grams of the sets that one task multiplies with a block of others, and cells of its dense result.
PRODUCT_ENTRIES = 2_000_000
DENSE_CELLS = 1_000_000
_SLICE = 2 << 20


def _least(n):
    """The smallest overlap with which a set of n can reach the similarity."""
    return -(-PERCENT * n // 100)


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(flat.view(np.int64)))


def _set_ids(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(found + np.uint64(1)), dtype=np.uint64)]
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per document the name and size of its set, and its n-grams with the smallest hashes."""
    found, counts = grams(*words(batch.column("text"), BLANKS), WIDTH)
    keep = np.where(counts > 0, counts - _least(counts) + 1 + counts // 10, 0)
    rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(_set_ids(found, counts)), pa.array(counts.astype(np.int32)), _lists(found[rank < np.repeat(keep, counts)], keep)],
        ["doc_id", "set_id", "n", "sketch"],
    )


def _whole_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    found, counts = grams(*words(batch.column("text"), BLANKS), WIDTH)
    return pa.RecordBatch.from_arrays([pa.array(_set_ids(found, counts)), pa.array(counts.astype(np.int32)), _lists(found, counts)], ["set_id", "n", "grams"])


def _entries(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    counts = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), counts


#: What an entry sent to a block of columns says: that ``row`` has this n-gram; that several rows of
#: the sending task have it; that ``row`` has so many n-grams which other rows of its task have, too.
ENTRY, SEVERAL, COUNTED = 0, 1, 2


def _columns(gram: np.ndarray, row: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct entries by column, whether each is its column's first, and whether the column
    has several rows or an entry that is ``known`` to stand for several."""
    order = np.lexsort((row, gram))
    gram, row, known = gram[order], row[order], known[order]
    new, first = np.ones(len(gram), bool), np.ones(len(gram), bool)
    first[1:] = gram[1:] != gram[:-1]
    new[1:] = first[1:] | (row[1:] != row[:-1])
    column = np.cumsum(first) - 1
    several = (np.bincount(column, new) > 1) | (np.bincount(column, known) > 0)
    return gram[new], row[new], first[new], several[column][new]


def _count_shared(sketches: DataFrame) -> DataFrame:
    """``set_id, shared``: in how many columns of its sketch each set meets another set, at least.

    Every task settles the columns it can by itself and passes on one entry for each, so a column
    that a third of all rows share costs its block no more than one entry per batch. Copies of a
    set in several batches may be counted several times, which only keeps more rows.
    """
    total = sketches.agg(F.coalesce(F.sum(F.size("sketch")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_ENTRIES

    def split(batches):
        for batch in batches:
            gram, counts = _entries(batch.column("sketch"))
            row = np.repeat(batch.column("set_id").to_numpy(), counts)
            gram, row, first, several = _columns(gram, row, np.zeros(len(gram), bool))
            block = (gram.view(np.uint64) % np.uint64(blocks)).astype(np.int64)
            order = np.lexsort((row[several], block[several]))
            at, own = block[several][order], row[several][order]
            starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (own[1:] != own[:-1])][: len(at)])
            counted = np.diff(np.r_[starts, len(at)])
            send = ~several | first
            block = np.r_[block[send], at[starts]]
            kind = np.r_[np.where(several[send], SEVERAL, ENTRY), np.full(len(starts), COUNTED)].astype(np.int8)
            gram, row = np.r_[gram[send], counted], np.r_[row[send], own[starts]]
            order = np.argsort(block, kind="stable")
            numbers, sizes = np.unique(block, return_counts=True)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (gram, row, kind)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *lists], ["block", "gram", "row", "kind"])

    def join(table: pa.Table) -> pa.Table:
        gram, row, kind = (_entries(table.column(c))[0] for c in ("gram", "row", "kind"))
        counted = kind == COUNTED
        own, credit = row[counted], gram[counted]
        known = kind[~counted] == SEVERAL
        _, row, _, several = _columns(gram[~counted], np.where(known, 0, row[~counted]), known)
        met = row[several & (row != 0)]
        return pa.table({"set_id": np.r_[own, met], "shared": np.r_[credit, np.ones(len(met), np.int64)]}).group_by("set_id").aggregate([("shared", "sum")]).rename_columns(["set_id", "shared"])

    parts = sketches.select("set_id", "sketch").mapInArrow(split, "block bigint, gram array<bigint>, row array<bigint>, kind array<tinyint>")
    return parts.groupBy("block").applyInArrow(join, "set_id bigint, shared bigint").groupBy("set_id").agg(F.sum("shared").alias("shared"))


def _rare_entries(sets: DataFrame) -> DataFrame:
    """``gram, set_id, n``: the columns of each set that have to be multiplied.

    With its n-grams ordered from rare to frequent, a set shares one of its first
    ``n - least overlap + 1`` with every similar set. Those that no other set has come first.
    """
    entries = sets.select("set_id", "n", F.explode("grams").alias("gram"))
    frequent = entries.groupBy("gram").agg(F.count("*").alias("rows")).filter("rows > 1")
    ordered = entries.join(frequent, "gram").groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("rows", "gram"))).alias("shared"))
    take = F.size("shared") - F.ceil(F.col("n") * PERCENT / 100) + 1
    return ordered.filter(take > 0).select("set_id", "n", F.explode(F.slice("shared", 1, take.cast("int"))).alias("x")).select("x.gram", "set_id", "n")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose overlap, counted over all n-grams, suffices."""
    one = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("a_grams"))
    other = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("b_grams"))
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - overlap
    return pairs.join(one, "a").join(other, "b").filter(overlap * 100 >= union * PERCENT).select("a", "b")


def _groups(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of all linked sets."""
    hubs = entries.groupBy("gram").agg(F.min_by(F.struct("set_id", "n"), F.xxhash64("gram", "set_id")).alias("hub"))
    links = freeze(_links(_pairs(entries.join(hubs, "gram").filter("set_id != hub.set_id"), "hub"), sets))
    placed = _placed(entries, connected_components(links))

    sizes = placed.groupBy("gram", "component").agg(F.count("*").alias("rows"))
    usual = sizes.groupBy("gram").agg(F.count("*").alias("components"), F.max_by("component", F.struct("rows", "component")).alias("usual"), F.sum("rows").alias("rows")).filter("components > 1")
    return connected_components(links.unionAll(_multiply(freeze(placed.join(usual.select("gram", "usual", "rows"), "gram")), sets)))


def _multiply(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between sets that share a column but no component yet.

    In each column, the rows outside its usual component are multiplied with all rows. The former
    are put in blocks with those from like columns, so a block meets each other row once,
    however many columns they share; the latter are dealt over several tasks if they are many.
    """
    apart = mixed.filter("component != usual")
    home = apart.groupBy("set_id", "n").agg(F.max_by("usual", "rows").alias("home"))
    many = home.groupBy("home").agg(F.ceil(F.sum("n") / PRODUCT_ENTRIES * 4).alias("slots"))
    total = home.agg(F.coalesce(F.ceil(F.sum("n") / PRODUCT_ENTRIES * 4), F.lit(1))).first()[0]
    slot = F.pmod(F.xxhash64("set_id"), F.col("slots"))
    left = freeze(home.join(many, "home").select("set_id", F.pmod(F.xxhash64("home", slot), F.lit(total)).alias("block")))
    columns = apart.join(left, "set_id").select("gram", "block").distinct()
    right = freeze(mixed.join(columns, "gram").select("block", "set_id", "n", "component").distinct())
    parts = right.groupBy("block").agg(F.ceil(F.sum("n") / PRODUCT_ENTRIES).cast("bigint").alias("parts"))
    right = right.join(parts, "block").select("set_id", "component", "block", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"), F.lit(False).alias("is_left"))
    left = left.join(mixed.select("set_id", "component").distinct(), "set_id").join(parts, "block")
    left = left.select("set_id", "component", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_left"))
    return left.unionAll(right).join(sets.select("set_id", "grams"), "set_id").groupBy("block", "part").applyInArrow(_product, "a bigint, b bigint")


def _product(table: pa.Table) -> pa.Table:
    """The rows marked ``is_left`` times the others: one link for each left row and component."""
    is_left = table.column("is_left").to_numpy()
    (x_id, x_component), (y_id, y_component) = ([table.column(c).to_numpy()[rows] for c in ("set_id", "component")] for rows in (is_left, ~is_left))
    x_grams, x_sizes = _entries(table.column("grams").filter(pa.array(is_left)))
    y_grams, y_sizes = _entries(table.column("grams").filter(pa.array(~is_left)))
    order = np.argsort(x_grams, kind="stable")
    x_grams, x_row = x_grams[order], rows_of(x_sizes)[order]
    low = np.searchsorted(x_grams, y_grams)
    hits = np.searchsorted(x_grams, y_grams, "right") - low
    y_row = rows_of(y_sizes)
    a, b = [], []
    step = max(1, DENSE_CELLS // max(1, len(x_id)))
    for at in range(0, len(y_id), step):
        inside = slice(*np.searchsorted(y_row, [at, at + step]))
        overlap = np.zeros(len(x_id) * step, np.int64)
        matches = np.cumsum(hits[inside])
        cuts = inside.start + np.searchsorted(matches, np.arange(0, matches[-1] if len(matches) else 0, DENSE_CELLS), "right")
        for some in map(slice, cuts, np.r_[cuts[1:], inside.stop]):
            cells = np.repeat((y_row[some] - at) * len(x_id), hits[some]) + x_row[gather(low[some], hits[some])]
            overlap += np.bincount(cells, minlength=len(overlap))
        y, x = np.nonzero(overlap.reshape(step, len(x_id)))
        both = overlap[y * len(x_id) + x]
        y += at
        good = (both * 100 >= (x_sizes[x] + y_sizes[y] - both) * PERCENT) & (x_component[x] != y_component[y])
        _, first = np.unique(np.stack([x_id[x[good]], y_component[y[good]]]), axis=1, return_index=True)
        a.append(x_id[x[good][first]]), b.append(y_id[y[good][first]])
    return pa.table({"a": np.concatenate(a or [x_id[:0]]), "b": np.concatenate(b or [x_id[:0]])})


def _placed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` with the component each set belongs to so far."""
    return freeze(entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))


def _pairs(rows: DataFrame, other: str) -> DataFrame:
    """The distinct pairs of ``set_id`` and the set in column ``other`` whose sizes allow a link."""
    n, m = F.col("n"), F.col(f"{other}.n")
    fit = F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT
    return rows.filter(fit).select(F.least("set_id", f"{other}.set_id").alias("a"), F.greatest("set_id", f"{other}.set_id").alias("b")).distinct()


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between documents whose n-gram
    sets have a Jaccard similarity of at least 80 %; texts without words have no n-grams and
    belong to themselves only. A text of fewer than five words is one n-gram. Repeated rows are
    repeated in the result; a row without a doc_id links nothing and has no component.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    folder = run_dir(spark, "ngram-join")
    map_slices(docs, _sketches, f"doc_id {id_type}, set_id bigint, n int, sketch array<bigint>", slice_bytes=_SLICE).write.parquet(f"{folder}/sketches")
    rows = spark.read.parquet(f"{folder}/sketches")
    real = rows.filter("n > 0 and doc_id is not null")

    classes = freeze(real.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n")))
    # Of a similar pair, the smaller set's sketch reaches far enough for 1 + its size / 20 common columns or more.
    kept = freeze(_count_shared(real).join(classes, "set_id").filter(F.col("shared") >= 1 + F.floor(F.col("n") / 25 * 2)).select("set_id", "first_id"))
    wanted = kept.select(F.col("first_id").alias("doc_id"))
    # Few ids are sent to the texts; otherwise the texts have to be shuffled.
    texts = docs.join(F.broadcast(wanted) if kept.count() <= BROADCAST_IDS else wanted, "doc_id", "left_semi")
    sets = map_slices(texts, _whole_sets, "set_id bigint, n int, grams array<bigint>", slice_bytes=_SLICE)
    sets.join(kept, "set_id", "left_semi").dropDuplicates(["set_id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    groups = _groups(freeze(_rare_entries(sets)), sets)

    named = groups.join(classes.withColumnRenamed("set_id", "node"), "node")
    named = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select(F.col("node").alias("set_id"), "component_id")
    named = classes.join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(named, "set_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest doc_id) of each group of similar ones.

    Documents without words or without a doc_id stay.
    """
    others = similar_groups(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
