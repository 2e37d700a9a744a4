"""Jobs that load, repair and hand over the relational ``projects`` table.

They enforce the table's rules while loading, remove what faulty self-appends left behind, export the
table in ranges that fit its own ids, and turn it into a document collection. The source tables are
never changed: everything is written below the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.collation import comparable
from shardwise.operators import components, loading
from shardwise.operators.relational import MAX_CHARS, PAYLOAD
from shardwise.plans._common import replace_table
from shardwise.sources.tables import read_projects, read_table, table_path
from shardwise.workspace import run_dir

EXPORT_RANGES = 5
KEY_PROPERTY = "primary_key"


@contextmanager
def projects_table(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new, empty table ``projects`` with its definition, whose files lie in ``folder``.

    The catalog knows it while the block runs; the files stay. Parquet tables enforce no keys, so
    the key is a property of the table, which the load has to keep to.
    """
    database = f"load_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database}")
    try:
        strings = ", ".join(f"{c} VARCHAR({MAX_CHARS})" for c in PAYLOAD)
        spark.sql(f"CREATE TABLE {database}.projects (id BIGINT NOT NULL, {strings}) USING parquet LOCATION '{folder}' TBLPROPERTIES ('{KEY_PROPERTY}' = 'id')")
        yield f"{database}.projects"
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def load_rows(spark: SparkSession, rows: DataFrame, work: str, table: str) -> DataFrame:
    """Load ``rows`` into the empty ``table`` under its rules; a status and an id for each row.

    Rows have ``source_no, source, source_key``, whose order decides who gets a key, and the
    table's columns. Rejected ones are written with their values to ``rejected`` in ``work``.
    """
    largest = rows.agg(F.max("id")).first()[0] or 0
    judged = loading.admit(rows.withColumn("given", F.col("id")), "id", ["source_no", "source_key"], list(PAYLOAD), MAX_CHARS)
    # Written once: what is loaded, rejected and reported has to be the same decision.
    loading.fill_keys(judged, "id", "source_key", max(largest, 0)).write.parquet(f"{work}/decisions")
    decided = spark.read.parquet(f"{work}/decisions")
    loaded = F.col("status") == loading.LOADED
    decided.filter(loaded).select("id", *PAYLOAD).write.insertInto(table)
    decided.filter(~loaded).select("source", "source_key", "status", F.col("given").alias("id"), *PAYLOAD).write.parquet(f"{work}/rejected")
    check = spark.table(table).agg(F.count("*").alias("n"), F.count("id").alias("keys"), F.count_distinct("id").alias("distinct_keys")).first()
    if not check.n == check.keys == check.distinct_keys:
        raise RuntimeError(f"the loaded table breaks its key: {check}")
    return decided.select("source", "source_key", "status", "id")


def _source(rows: DataFrame, number: int, name: str, key: str) -> DataFrame:
    return rows.select(F.lit(number).alias("source_no"), F.lit(name).alias("source"), F.col(key).alias("source_key"), "id", *PAYLOAD)


def enforced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load projects, then its insert batch, into a new table under the key and length rules.

    One row per input row: its status and, if it was loaded, the id it has now. The first row with
    an id keeps it; rows without one get ids above all that were given. A negative id or a value of
    more than 255 characters is rejected and takes no id.
    """
    work = run_dir(spark, "projects_enforced_load")
    existing = _source(read_projects(spark, table_path(data_dir, "projects")), 0, "projects", "id")
    batch = _source(read_table(spark, data_dir, "project_inserts"), 1, "project_inserts", "ins_seq")
    with projects_table(spark, f"{work}/projects") as table:
        return load_rows(spark, existing.unionByName(batch), work, table)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table with its definition, load projects into it under its rules and report its
    columns as the catalog has them; the key is never null because the load lets no null in."""
    work = run_dir(spark, "projects_create_table")
    with projects_table(spark, f"{work}/projects") as table:
        load_rows(spark, _source(read_projects(spark, table_path(data_dir, "projects")), 0, "projects", "id"), work, table)
        keys = {r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == KEY_PROPERTY}
        described = spark.sql(f"DESCRIBE TABLE {table}").collect()
    columns = [(i + 1, c.col_name, c.data_type, c.col_name not in keys) for i, c in enumerate(described)]
    return spark.createDataFrame(columns, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN")


def remove_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair projects after faulty self-appends: of rows with equal content the smallest id stays.

    The repaired table replaces a working copy of projects; ``removed`` beside it maps each removed
    id to the one that stays. Returns the remaining rows with the number of rows each stands for.
    """
    work = run_dir(spark, "projects_remove_copies")
    path = f"{work}/projects"
    read_projects(spark, table_path(data_dir, "projects")).write.parquet(path)
    rows = read_projects(spark, path)
    loading.copy_groups(rows, "id", list(PAYLOAD)).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    several = groups.filter("copies > 1")
    copies = rows.select("id", loading.same_content(list(PAYLOAD)).alias("content")).join(several, "content")
    copies.filter("id != keep").select("id", "keep").write.parquet(f"{work}/removed")
    # Joined by the id that stays, which is unique, and not by the content that many rows may share.
    rows.join(groups.select(F.col("keep").alias("id"), "copies"), "id").write.parquet(f"{work}/remaining")
    remaining = spark.read.parquet(f"{work}/remaining").select("id", *PAYLOAD, "copies")
    replace_table(spark, remaining.drop("copies"), path)
    return remaining


def same_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """A common key for the rows that mean the same project: ``project_id``, the smallest of their ids.

    Rows with equal names or equal websites belong together, and so do rows that a chain of such
    pairs connects. Case and trailing spaces don't count; null and blank values equal nothing.
    """
    rows = read_projects(spark, table_path(data_dir, "projects"))
    values = {c: comparable(F.col(c)) for c in ("name", "website")}
    return components.same_record(rows, "id", values, run_dir(spark, "projects_same_project")).withColumnRenamed("record", "project_id")


def range_cuts(low: int, high: int, parts: int) -> list[int]:
    """Where the second and every later of ``parts`` equally wide ranges of [low, high] starts."""
    width = high - low + 1
    return [low - (-k * width // parts) for k in range(1, parts)]


def _manifest(rows: DataFrame) -> dict[int, tuple]:
    """Per range its rows, smallest and largest id, and a checksum of all values."""
    content = F.bit_xor(F.xxhash64("id", *PAYLOAD))
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("part_index").agg(F.count("*"), F.min("id"), F.max("id"), content).collect()}


def range_export(spark: SparkSession, data_dir: str, parts: int = EXPORT_RANGES) -> DataFrame:
    """Export projects in equally wide id ranges between its own smallest and largest id.

    Each range has a folder of its own below ``export``. The manifest, which is written and
    returned, comes from the source; the written rows have to agree with it. An empty range has an
    empty folder, and an empty table has only those.
    """
    work = run_dir(spark, "projects_range_export")
    rows = read_projects(spark, table_path(data_dir, "projects"))
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    index: Column = F.lit(0)
    for cut in range_cuts(low, high, parts) if low is not None else []:
        index = index + (F.col("id") >= cut).cast("int")
    placed = rows.withColumn("part_index", index)
    placed.write.partitionBy("part_index").parquet(f"{work}/export")
    found = _manifest(placed)
    for part in set(range(parts)) - set(found):
        rows.limit(0).write.parquet(f"{work}/export/part_index={part}")
    written = spark.read.schema(placed.schema).parquet(f"{work}/export")
    if _manifest(written) != found:
        raise RuntimeError("the exported rows differ from the manifest")
    lines = [(part, *found.get(part, (0, None, None, None))) for part in range(parts)]
    manifest = spark.createDataFrame(lines, "part_index INT, row_count BIGINT, min_id BIGINT, max_id BIGINT, checksum BIGINT")
    manifest.coalesce(1).write.parquet(f"{work}/manifest")
    return manifest.drop("checksum")


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per distinct name and website, with the managers of all its rows as a list.

    The collection is written as ``(_id, _seq, doc)``; a null name or website is an absent field.
    """
    rows = read_projects(spark, table_path(data_dir, "projects"))
    found = rows.groupBy("name", "website").agg(F.min("id").alias("_id"), F.array_sort(F.collect_set("manager")).alias("managers"), F.count("*").alias("source_rows"))
    folder = f"{run_dir(spark, 'projects_to_documents')}/collection"
    document = F.to_json(F.struct("name", "website", "managers"), {"ignoreNullFields": "true"})
    found.select("_id", F.col("_id").alias("_seq"), document.alias("doc"), "source_rows").write.parquet(folder)
    fields = F.from_json("doc", "name STRING, website STRING, managers ARRAY<STRING>")
    written = spark.read.parquet(folder).withColumn("d", fields)
    return written.select("_id", "d.name", "d.website", "d.managers", "source_rows")


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
ENFORCED_LOAD_SQL = """
WITH input AS (
  SELECT 0 AS source_no, 'projects' AS source, id AS source_key, id, name, website, manager FROM projects
  UNION ALL
  SELECT 1, 'project_inserts', ins_seq, id, name, website, manager FROM project_inserts),
judged AS (
  SELECT *, CASE WHEN id < 0 THEN 'negative_id'
                 WHEN greatest(length(name), length(website), length(manager)) > 255 THEN 'too_long' END AS breach
  FROM input),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, breach IS NULL ORDER BY source_no, source_key) AS claim,
         row_number() OVER (ORDER BY source_no, source_key) AS place
  FROM judged)
SELECT source, source_key, status, CASE WHEN status = 'loaded' THEN id END AS given_id
FROM (SELECT *, coalesce(breach, CASE WHEN id IS NOT NULL AND claim > 1 THEN 'duplicate_key' END, 'loaded') AS status FROM ranked)
"""

REMOVE_COPIES_SQL = "SELECT min(id) AS id, name, website, manager, count(*)::BIGINT AS copies FROM projects GROUP BY name, website, manager"

RANGE_EXPORT_SQL = """
WITH b AS (SELECT min(id)::HUGEINT AS m, max(id)::HUGEINT - min(id) + 1 AS w FROM projects),
p AS (SELECT (5 * (id::HUGEINT - m)) // w AS part_index, id FROM projects, b)
SELECT r.part_index::INT AS part_index, count(p.id)::BIGINT AS row_count, min(p.id) AS min_id, max(p.id) AS max_id
FROM range(5) r(part_index) LEFT JOIN p ON p.part_index = r.part_index
GROUP BY r.part_index
"""

TO_DOCUMENTS_SQL = """
SELECT min(id) AS _id, name, website,
       list_sort(coalesce(list(DISTINCT manager) FILTER (WHERE manager IS NOT NULL), [])) AS managers,
       count(*)::BIGINT AS source_rows
FROM projects GROUP BY name, website
"""
