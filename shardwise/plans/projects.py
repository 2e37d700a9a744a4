"""Jobs on the relational ``projects`` table and its insert batch ``project_inserts``.

The table's definition is ``id BIGINT NOT NULL`` (auto-increment primary key) plus three
nullable ``varchar(255)`` strings, compared under a case-insensitive collation that ignores
trailing spaces. Jobs that change the table work on a copy written below the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise import fs
from shardwise.operators import relational as rel
from shardwise.operators import transfer
from shardwise.plans._common import replace_table
from shardwise.sources.tables import read_projects, read_table, require_key, table_path
from shardwise.workspace import run_dir

RANGE_READ = (10, 80, 5)  # lower bound, upper bound and partitions of the range read


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_projects(spark, table_path(data_dir, "projects"))


def _working_copy(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    work = run_dir(spark, job)
    path = transfer.stage_copy(_projects(spark, data_dir), f"{work}/projects", sort_key="id")
    return work, path


# --- scans and filters ---------------------------------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of projects."""
    return require_key(_projects(spark, data_dir))


def single_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table read in one partition, as a single JDBC query reads it."""
    return require_key(_projects(spark, data_dir)).coalesce(1)


def range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table read as five range partitions on id with bounds 10 and 80."""
    lower, upper, parts = RANGE_READ
    return require_key(transfer.read_ranges(_projects(spark, data_dir), "id", lower, upper, parts))


def read_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, smallest and largest id of each range of the five-partition read, empty ranges
    included."""
    lower, upper, parts = RANGE_READ
    per_part = (
        _projects(spark, data_dir)
        .select(transfer.range_partition_index(F.col("id"), lower, upper, parts).alias("part_index"), "id")
        .groupBy("part_index")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    )
    n = len(transfer.range_conditions(F.col("id"), lower, upper, parts))
    every = spark.range(n).select(F.col("id").cast("int").alias("part_index"))
    return every.join(F.broadcast(per_part), "part_index", "left").select(
        "part_index",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "min_id",
        "max_id",
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the name, website and manager columns; repeated combinations all kept."""
    return rel.project(_projects(spark, data_dir))


def count_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count with the smallest and largest id, in one pass; the check run around every write."""
    return transfer.count_min_max(_projects(spark, data_dir))


def filter_like(spark: SparkSession, data_dir: str, pattern: str = "ka%") -> DataFrame:
    """Projects whose name matches a LIKE pattern, letters compared without regard to case."""
    return rel.filter_like(_projects(spark, data_dir), "name", pattern).select("id", "name")


def find_manager(spark: SparkSession, data_dir: str, manager: str = "Tavrinel") -> DataFrame:
    """Projects led by a manager, compared ignoring case and trailing spaces."""
    return rel.filter_eq_as_source(_projects(spark, data_dir), "manager", manager).select("id", "manager")


# --- profiles and rules --------------------------------------------------------------------

def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, null count and longest value in characters."""
    return rel.describe(_projects(spark, data_dir))


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts; the offending rows go to a side output in the run folder."""
    work = run_dir(spark, "projects_validate")
    flagged, rules = rel.rule_flags(_projects(spark, data_dir))
    flagged = flagged.persist()
    rel.rule_offenders(flagged, rules, ["id", "name", "website", "manager"]).write.parquet(f"{work}/offenders")
    counts = rel.rule_counts(flagged, rules)
    result = spark.createDataFrame(counts.collect(), counts.schema)
    flagged.unpersist()
    return result


# --- updates and inserts -------------------------------------------------------------------

def update_where(spark: SparkSession, data_dir: str, old: str = "Tavrinel", new: str = "Orvane") -> DataFrame:
    """Reassign every project of one manager to another and write the table in its place."""
    _, path = _working_copy(spark, data_dir, "projects_update_where")
    replace_table(spark, rel.update_where(read_projects(spark, path), "manager", old, new), path)
    return read_projects(spark, path)


def _default_base(spark: SparkSession, existing: DataFrame | None, batch: DataFrame) -> int:
    parts = [batch.filter(F.col("id").isNotNull()).select("id")]
    if existing is not None:
        parts.append(existing.select("id"))
    stacked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return int(stacked.agg(F.max("id")).first()[0] or 0)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the DEFAULT rows of the batch: above every existing and explicit id, rising
    with ins_seq."""
    projects = _projects(spark, data_dir)
    batch = read_table(spark, data_dir, "project_inserts")
    base = _default_base(spark, projects, batch)
    decided = rel.plan_batch_insert(projects.select("id"), batch, base)
    defaults = batch.filter(F.col("id").isNull()).select("ins_seq")
    return decided.join(defaults, "ins_seq", "left_semi").select("ins_seq", "id")


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch in ins_seq order, honouring explicit ids, rejecting duplicate keys,
    and append the inserted rows to the table."""
    work, path = _working_copy(spark, data_dir, "projects_insert_rows")
    projects = read_projects(spark, path)
    batch = read_table(spark, data_dir, "project_inserts")
    base = _default_base(spark, projects, batch)
    # Decisions are written before the append: evaluated later they would see the new rows.
    rel.plan_batch_insert(projects.select("id"), batch, base).write.parquet(f"{work}/decisions")
    decided = spark.read.parquet(f"{work}/decisions")
    decided.filter(F.col("status") == "inserted").select("id", *rel.PAYLOAD).write.mode("append").parquet(path)
    return decided.select("ins_seq", "status", "id")


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into an emptied table of the same definition; old rows are never read."""
    work = run_dir(spark, "projects_truncate_reload")
    db = f"reload_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/{db}.db'")
    spark.createDataFrame([], _projects(spark, data_dir).schema).writeTo(f"{db}.projects").using("parquet").create()
    batch = read_table(spark, data_dir, "project_inserts")
    base = _default_base(spark, None, batch)
    decided = rel.plan_batch_insert(spark.table(f"{db}.projects").select("id"), batch, base)
    decided.filter(F.col("status") == "inserted").select("id", *rel.PAYLOAD).write.insertInto(f"{db}.projects")
    return spark.table(f"{db}.projects")


def drop_table_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a table twice and then its database, each tolerating absence."""
    work = run_dir(spark, "drop_table_if_exists")
    db = f"scratch_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/{db}.db'")
    _projects(spark, data_dir).writeTo(f"{db}.projects_copy").using("parquet").create()
    steps = []
    for step, target in ((1, "projects_copy"), (2, "projects_copy")):
        existed = spark.catalog.tableExists(f"{db}.{target}")
        spark.sql(f"DROP TABLE IF EXISTS {db}.{target}")
        steps.append((step, target, existed))
    existed = spark.catalog.databaseExists(db)
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    steps.append((3, db, existed))
    return spark.createDataFrame(steps, "step INT, target STRING, existed BOOLEAN")


# --- parallel transfer ---------------------------------------------------------------------

def repartition_write(spark: SparkSession, data_dir: str, writers: int = 3) -> DataFrame:
    """Write through ``writers`` writers after a full redistribution; read the folder back."""
    out = f"{run_dir(spark, 'projects_repartition_write')}/projects"
    transfer.with_writers(_projects(spark, data_dir), writers, "repartition").write.parquet(out)
    if len(fs.data_files(spark, out)) > writers:
        raise RuntimeError("more data files than writers")
    return read_projects(spark, out)


def coalesce_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write through one writer that merges the read partitions without a shuffle."""
    out = f"{run_dir(spark, 'projects_coalesce_write')}/projects"
    transfer.with_writers(_projects(spark, data_dir), 1, "coalesce").write.parquet(out)
    if len(fs.data_files(spark, out)) != 1:
        raise RuntimeError("expected exactly one data file")
    return read_projects(spark, out)


def self_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every row to the table itself once, from a frozen snapshot."""
    work, path = _working_copy(spark, data_dir, "projects_self_append")
    return transfer.self_append(spark, path, f"{work}/append")


def self_append_five_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five range partitions read and appended by five writers."""
    work, path = _working_copy(spark, data_dir, "self_append_five_writers")
    return transfer.self_append(spark, path, f"{work}/append", read_ranges_spec=RANGE_READ, writers=5)


def self_append_one_writer(spark: SparkSession, data_dir: str, read_partitions: int = 5) -> DataFrame:
    """Read in one or five partitions, append through a single writer."""
    work, path = _working_copy(spark, data_dir, "self_append_one_writer")
    spec = None if read_partitions == 1 else (RANGE_READ[0], RANGE_READ[1], read_partitions)
    return transfer.self_append(spark, path, f"{work}/append", read_ranges_spec=spec, writers=1, layout="coalesce", one_reader=read_partitions == 1)


def self_append_three_writers(spark: SparkSession, data_dir: str, read_partitions: int = 5) -> DataFrame:
    """Read in one or five partitions, append through three writers that merge read partitions."""
    work, path = _working_copy(spark, data_dir, "self_append_three_writers")
    spec = None if read_partitions == 1 else (RANGE_READ[0], RANGE_READ[1], read_partitions)
    return transfer.self_append(spark, path, f"{work}/append", read_ranges_spec=spec, writers=3, layout="coalesce")


def seed_doubling(spark: SparkSession, data_dir: str, rounds: int = 4) -> DataFrame:
    """Grow the table by self-appending it ``rounds`` times, checking counts after each."""
    work, path = _working_copy(spark, data_dir, "projects_seed_doubling")
    for r in range(rounds):
        transfer.self_append(spark, path, f"{work}/round-{r + 1}")
    return read_projects(spark, path).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-append, then compare per distinct (name, website, manager) the copies before and
    after; nulls count as equal."""
    work, path = _working_copy(spark, data_dir, "projects_append_audit")
    transfer.self_append(spark, path, f"{work}/append")
    before = spark.read.parquet(f"{work}/append/snapshot")
    after = read_projects(spark, path)
    return content_copies(before, after)


def content_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """copies_before / copies_after per distinct payload of ``before`` (null-safe)."""
    keys = list(rel.PAYLOAD)
    b = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies_before"))
    a = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies_after"))
    cond = [b[k].eqNullSafe(a[k]) for k in keys]
    return b.join(a, cond, "left").select(
        *[b[k] for k in keys], "copies_before", F.coalesce(a["copies_after"], F.lit(0)).alias("copies_after")
    )


def parallel_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's payloads with new ids, one writer per partition of the batch."""
    _, path = _working_copy(spark, data_dir, "projects_parallel_append")
    projects = read_projects(spark, path)
    before = transfer.count_min_max(projects).first()
    batch = read_table(spark, data_dir, "project_inserts")
    first_seq = batch.agg(F.min("ins_seq")).first()[0] or 0
    hi = before["max_id"] or 0
    appended = batch.select(
        (F.lit(hi) + F.col("ins_seq") - F.lit(first_seq) + F.lit(1)).alias("id"), *rel.PAYLOAD
    )
    n_appended = batch.count()
    appended.write.mode("append").parquet(path)
    after = read_projects(spark, path).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_distinct("id").alias("distinct_ids_after"),
        F.max("id").alias("max_id_after"),
    ).first()
    return spark.createDataFrame(
        [(before["row_count"], n_appended, after["rows_after"], after["distinct_ids_after"], after["max_id_after"])],
        "rows_before BIGINT, appended BIGINT, rows_after BIGINT, distinct_ids_after BIGINT, max_id_after BIGINT",
    )


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
COUNT_MIN_MAX_SQL = "SELECT count(*)::BIGINT AS row_count, min(id) AS min_id, max(id) AS max_id FROM projects"

FILTER_LIKE_SQL = "SELECT id, name FROM projects WHERE name ILIKE 'ka%'"

FIND_MANAGER_SQL = "SELECT id, manager FROM projects WHERE lower(rtrim(manager, ' ')) = 'tavrinel'"

UPDATE_WHERE_SQL = """
SELECT id, name, website,
       CASE WHEN lower(rtrim(manager, ' ')) = 'tavrinel' THEN 'Orvane' ELSE manager END AS manager
FROM projects
"""

READ_PARTITIONS_SQL = """
WITH p AS (
  SELECT CASE WHEN id < 24 THEN 0 WHEN id < 38 THEN 1 WHEN id < 52 THEN 2 WHEN id < 66 THEN 3 ELSE 4 END AS part_index, id
  FROM projects)
SELECT r.part_index::INT AS part_index, count(p.id)::BIGINT AS row_count, min(p.id) AS min_id, max(p.id) AS max_id
FROM range(5) r(part_index) LEFT JOIN p USING (part_index)
GROUP BY r.part_index
"""

TABLE_SCAN_SQL = "SELECT id, name, website, manager FROM projects"

PROJECT_SQL = "SELECT name, website, manager FROM projects"

DESCRIBE_SQL = """
SELECT * FROM (VALUES
  (1, 'id', 'bigint', (SELECT count(*) FILTER (WHERE id IS NULL) FROM projects)::BIGINT, NULL::INT),
  (2, 'name', 'string', (SELECT count(*) FILTER (WHERE name IS NULL) FROM projects)::BIGINT, (SELECT max(length(name)) FROM projects)::INT),
  (3, 'website', 'string', (SELECT count(*) FILTER (WHERE website IS NULL) FROM projects)::BIGINT, (SELECT max(length(website)) FROM projects)::INT),
  (4, 'manager', 'string', (SELECT count(*) FILTER (WHERE manager IS NULL) FROM projects)::BIGINT, (SELECT max(length(manager)) FROM projects)::INT)
) t(position, column_name, data_type, null_count, max_chars)
"""

VALIDATE_SQL = """
SELECT * FROM (VALUES
  ('null_id', (SELECT count(*) FROM projects WHERE id IS NULL)::BIGINT),
  ('negative_id', (SELECT count(*) FROM projects WHERE id < 0)::BIGINT),
  ('duplicate_id', (SELECT count(*) FROM projects WHERE id IN (SELECT id FROM projects WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT),
  ('name_too_long', (SELECT count(*) FROM projects WHERE length(name) > 255)::BIGINT),
  ('website_too_long', (SELECT count(*) FROM projects WHERE length(website) > 255)::BIGINT),
  ('manager_too_long', (SELECT count(*) FROM projects WHERE length(manager) > 255)::BIGINT)
) v(rule, violations)
"""
