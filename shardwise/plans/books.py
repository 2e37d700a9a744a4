"""Jobs on the ``books`` collection: loading, finds, exports, schema profiles and checks.

Documents in ``books`` do not share a schema: fields appear in differing subsets, ``price``
may be a number, a numeric-looking string, a boolean or JSON null, and some texts are not
JSON objects at all. Strings compare exactly and numbers only as JSON numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions import json_doc as J
from shardwise.operators import documents as D
from shardwise.sources.tables import read_collection
from shardwise.workspace import run_dir

STRING_FIELDS = ["title", "name", "author", "writer", "publisher", "desc"]

# The standard finds: writer equality, an exclusive price range, a title list, and an
# either-or on title and writer.
WRITER = "Velmora"
PRICE_RANGE = (10000.0, 20000.0)
TITLES = ["Query Planning", "Log Shipping"]
OR_BRANCHES = [("title", "Stream Joins"), ("writer", "Velmora")]


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "books")


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, whatever its shape, text unchanged."""
    return _books(spark, data_dir)


def filter_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose writer is exactly the JSON string 'Velmora'."""
    return D.find_eq(_books(spark, data_dir), "writer", WRITER).select("_id", "_seq")


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose price is a JSON number strictly between 10000 and 20000."""
    lo, hi = PRICE_RANGE
    found = D.find_range(_books(spark, data_dir), "price", lo, hi)
    return found.select("_id", J.number_field(F.col("v"), "price").alias("price"))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose title is exactly one of the listed strings."""
    found = D.find_in(_books(spark, data_dir), "title", TITLES)
    return found.select("_id", J.string_field(F.col("v"), "title").alias("title"))


def filter_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose title is 'Stream Joins' or whose writer is 'Velmora'; each once."""
    found = D.find_or(_books(spark, data_dir), OR_BRANCHES)
    v = F.col("v")
    return found.select("_id", J.string_field(v, "title").alias("title"), J.string_field(v, "writer").alias("writer"))


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed collection of the valid documents; other rows are quarantined with their _id."""
    work = run_dir(spark, "books_bulk_load")
    books = _books(spark, data_dir)
    D.invalid_rows(books).write.parquet(f"{work}/quarantine")
    loaded = D.typed_load(books, STRING_FIELDS, ["price"], renames={"desc": "desc_text"})
    loaded.write.parquet(f"{work}/books")
    return spark.read.parquet(f"{work}/books").select(
        "_id", "_seq", "title", "name", "author", "writer", "publisher", "desc_text", "price", "price_type", "n_fields"
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents written as JSON lines, each carrying its _id; returns the folder read back."""
    out = f"{run_dir(spark, 'books_json_export')}/books"
    D.export_lines(_books(spark, data_dir)).select("line").write.text(out)
    back = spark.read.text(out).withColumnRenamed("value", "line")
    return back.select(F.get_json_object("line", "$._id").cast("long").alias("_id"), "line")


def find_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five finds of the session in one scan, each written as JSON lines to its own folder."""
    out = f"{run_dir(spark, 'books_find_export')}/finds"
    lo, hi = PRICE_RANGE
    parsed = D.with_parsed(_books(spark, data_dir)).filter(F.col("v").isNotNull())
    finds = F.array(
        F.lit("all"),
        F.when(D.string_equals("writer", WRITER), F.lit("writer_eq")),
        F.when(D.number_between_exclusive("price", lo, hi), F.lit("price_range")),
        F.when(D.string_in("title", TITLES), F.lit("title_in")),
        F.when(D.string_equals(*OR_BRANCHES[0]) | D.string_equals(*OR_BRANCHES[1]), F.lit("title_or_writer")),
    )
    hits = parsed.select("_id", "v", F.explode(F.filter(finds, lambda x: x.isNotNull())).alias("find"))
    hits.select("find", D.export_line(F.col("_id"), F.col("v")).alias("line")).write.partitionBy("find").text(out)
    back = spark.read.text(out)
    return back.select("find", F.get_json_object("value", "$._id").cast("long").alias("_id"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per (top-level field, JSON type) over the valid documents."""
    return D.field_profile(_books(spark, data_dir))


def field_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct string values per field (HyperLogLog++, within a few percent)."""
    return D.distinct_strings_approx(_books(spark, data_dir))


VALIDATION_RULES = ["empty", "unparseable", "not_object", "duplicate_id", "duplicate_doc", "price_not_number"]


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts over books; offending rows with their rule go to a side output."""
    work = run_dir(spark, "books_validate")
    books = _books(spark, data_dir)
    parsed_any = J.parse_value(F.col("doc"))
    obj = J.parse_object(F.col("doc"))
    price_t = J.json_type(J.field(obj, "price"))
    dup_ids = D.shared_ids(books).withColumn("__dup_id", F.lit(True))
    flagged = (
        D.with_first_seq(books)
        .join(dup_ids, "_id", "left")
        .select(
            "_id",
            "_seq",
            F.col("doc").rlike(r"^\s*$").alias("empty"),
            (~F.col("doc").rlike(r"^\s*$") & parsed_any.isNull()).alias("unparseable"),
            (parsed_any.isNotNull() & obj.isNull()).alias("not_object"),
            F.coalesce(F.col("__dup_id"), F.lit(False)).alias("duplicate_id"),
            (F.col("_seq") > F.col("first_seq")).alias("duplicate_doc"),
            F.coalesce(obj.isNotNull() & price_t.isNotNull() & (price_t != "number"), F.lit(False)).alias(
                "price_not_number"
            ),
        )
    )
    # Only the narrow flags are written; the side output names offending rows by _id and _seq.
    flagged.write.parquet(f"{work}/flagged")
    flagged = spark.read.parquet(f"{work}/flagged")
    rules = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull())
    flagged.select("_id", "_seq", F.explode(rules).alias("rule")).write.parquet(f"{work}/offenders")
    row = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in VALIDATION_RULES])
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in VALIDATION_RULES]))
    )


def title_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per title: its documents, writers, publishers and range of prices.

    Documents call the same thing title or name, and writer or author. Titles are equal but for case
    and surrounding spaces. Documents without one are written to ``set_aside``.
    """
    work = run_dir(spark, "books_title_catalogue")
    parsed = D.with_parsed(read_collection(spark, data_dir, "books")).filter("v is not null")
    text = {f: J.string_field(F.col("v"), f) for f in ("title", "name", "writer", "author", "publisher")}
    key = F.lower(F.trim(F.coalesce(text["title"], text["name"])))
    fields = [text[f].alias(f) for f in ("writer", "author", "publisher")]
    parsed.select("_id", "doc", key.alias("title_key"), *fields, J.number_field(F.col("v"), "price").alias("price")).write.parquet(f"{work}/fields")
    docs = spark.read.parquet(f"{work}/fields")
    titled = F.coalesce(F.col("title_key") != "", F.lit(False))
    docs.filter(~titled).select("_id", "doc").write.parquet(f"{work}/set_aside")
    entries = docs.filter(titled).groupBy("title_key").agg(
        F.count("*").alias("documents"),
        F.array_sort(F.array_union(F.collect_set("writer"), F.collect_set("author"))).alias("writers"),
        F.array_sort(F.collect_set("publisher")).alias("publishers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    entries.write.parquet(f"{work}/catalogue")
    return spark.read.parquet(f"{work}/catalogue")


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
_VALID = "json_valid(doc) AND json_type(doc) = 'OBJECT'"
_STR = "(json_type(doc, '$.{f}') = 'VARCHAR' AND json_extract_string(doc, '$.{f}') {op})"
_NUM = "json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

WRITER_EQ_SQL = f"""
SELECT _id, _seq FROM books
WHERE {_VALID} AND {_STR.format(f='writer', op="= 'Velmora'")}
"""

PRICE_RANGE_SQL = f"""
SELECT _id, CAST(json_extract(doc, '$.price') AS DOUBLE) AS price FROM books
WHERE {_VALID} AND {_NUM}
  AND CAST(json_extract(doc, '$.price') AS DOUBLE) > 10000
  AND CAST(json_extract(doc, '$.price') AS DOUBLE) < 20000
"""

TITLE_IN_SQL = f"""
SELECT _id, json_extract_string(doc, '$.title') AS title FROM books
WHERE {_VALID} AND {_STR.format(f='title', op="IN ('Query Planning', 'Log Shipping')")}
"""

TITLE_OR_WRITER_SQL = f"""
SELECT _id,
       CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
       CASE WHEN json_type(doc, '$.writer') = 'VARCHAR' THEN json_extract_string(doc, '$.writer') END AS writer
FROM books
WHERE {_VALID} AND ({_STR.format(f='title', op="= 'Stream Joins'")} OR {_STR.format(f='writer', op="= 'Velmora'")})
"""

FIELD_PROFILE_SQL = f"""
SELECT k AS field,
       CASE json_type(doc, '$."' || k || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*)::BIGINT AS docs
FROM (SELECT doc, unnest(json_keys(doc)) AS k FROM books WHERE {_VALID})
GROUP BY ALL
"""

SCAN_SQL = "SELECT _id, _seq, doc FROM books"

VALIDATE_SQL = """
WITH f AS (
  SELECT _id, _seq, doc,
         regexp_full_match(doc, '\\s*') AS empty,
         json_valid(doc) AS ok,
         CASE WHEN json_valid(doc) THEN json_type(doc) END AS t,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_type(doc, '$.price') END AS pt
  FROM books),
d AS (SELECT _id FROM books GROUP BY _id HAVING count(*) > 1),
r AS (SELECT doc, min(_seq) AS first_seq FROM books GROUP BY doc)
SELECT * FROM (VALUES
  ('empty', (SELECT count(*) FROM f WHERE empty)::BIGINT),
  ('unparseable', (SELECT count(*) FROM f WHERE NOT empty AND NOT ok)::BIGINT),
  ('not_object', (SELECT count(*) FROM f WHERE ok AND t <> 'OBJECT')::BIGINT),
  ('duplicate_id', (SELECT count(*) FROM books WHERE _id IN (SELECT _id FROM d))::BIGINT),
  ('duplicate_doc', (SELECT count(*) FROM books b JOIN r USING (doc) WHERE b._seq > r.first_seq)::BIGINT),
  ('price_not_number', (SELECT count(*) FROM f WHERE pt IS NOT NULL AND pt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))::BIGINT)
) v(rule, violations)
"""
