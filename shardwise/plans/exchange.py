"""Jobs that move data between relational tables and document collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import tabulate
from shardwise.operators.documents import invalid_rows
from shardwise.sources.tables import read_collection, read_table
from shardwise.workspace import run_dir

MOVED_COLLECTIONS = ("books", "emp", "things", "articles")


def collections_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the collections into relational tables whose column types fit every value.

    Writes a table for each collection below ``tables``, the rows that are no JSON object to
    ``rejected`` and the definitions to ``columns``. Returns the definitions, with the number of rows
    that have a value and the longest string. Fails if a table doesn't hold each document once.
    """
    work = run_dir(spark, "collections_to_tables")
    sources = {name: read_collection(spark, data_dir, name) for name in MOVED_COLLECTIONS}
    every = reduce(DataFrame.unionByName, (df.withColumn("collection", F.lit(name)) for name, df in sources.items()))
    tabulate.field_summary(every).withColumn("sql_type", tabulate.sql_type()).write.parquet(f"{work}/summary")
    summary = spark.read.parquet(f"{work}/summary")
    invalid_rows(every).write.partitionBy("collection").parquet(f"{work}/rejected")
    documents = {r.collection: (r.rows, r.checksum) for r in summary.filter("field is null").collect()}
    columns = summary.filter("field is not null").select("collection", "field", "sql_type").collect()
    for name, df in sources.items():
        table = tabulate.to_table(df, {c.field: c.sql_type for c in columns if c.collection == name})
        table.write.parquet(f"{work}/tables/{name}")
        written = spark.read.parquet(f"{work}/tables/{name}").agg(F.count("*"), tabulate.row_checksum()).first()
        if tuple(written) != documents.get(name, (0, None)):
            raise RuntimeError(f"table {name} doesn't hold each document once: {written}")
    totals = summary.filter("field is null").select("collection", F.col("rows").alias("documents"))
    definitions = summary.filter("field is not null").join(totals, "collection")
    definitions.select("collection", "field", "sql_type", (F.col("filled") < F.col("documents")).alias("nullable"), "filled", "max_chars").write.parquet(f"{work}/columns")
    return spark.read.parquet(f"{work}/columns")


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move orders, their customers and their lines into one collection, a document for each order.

    A document has the order's columns, its customer as the object ``customer`` and its lines as the
    list ``lines``; null columns are absent. Lines without an order go to ``unmatched_lines``. Returns
    customer name, number of lines and part keys as read back from the written documents.
    """
    work = run_dir(spark, "customer_orders")
    orders, customers, lines = (read_table(spark, data_dir, t) for t in ("orders", "customer", "lineitem"))
    # Lines come in the order of their numbers, and equal lines stay apart.
    columns = ["l_linenumber", *(c for c in lines.columns if c != "l_linenumber")]
    per_order = lines.groupBy("l_orderkey").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("lines"))
    with_customer = orders.join(customers.select("c_custkey", F.struct("*").alias("customer")), F.col("o_custkey") == F.col("c_custkey"), "left")
    joined = with_customer.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    no_lines = F.array().cast(per_order.schema["lines"].dataType)
    document = F.to_json(F.struct(*orders.columns, "customer", F.coalesce("lines", no_lines).alias("lines")), {"ignoreNullFields": "true"})
    joined.select(F.col("o_orderkey").alias("_id"), F.col("o_orderkey").alias("_seq"), document.alias("doc")).write.parquet(f"{work}/collection")
    lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_anti").write.parquet(f"{work}/unmatched_lines")

    read = F.from_json("doc", "customer STRUCT<c_name: STRING>, lines ARRAY<STRUCT<l_partkey: BIGINT>>")
    found = spark.read.parquet(f"{work}/collection").withColumn("d", read)
    part_keys = F.array_sort(F.filter("d.lines.l_partkey", lambda k: k.isNotNull()))
    result = found.select("_id", F.col("d.customer.c_name").alias("customer_name"), F.size("d.lines").cast("bigint").alias("line_count"), part_keys.alias("part_keys"))
    embedded = result.agg(F.sum("line_count")).first()[0] or 0
    if embedded + spark.read.parquet(f"{work}/unmatched_lines").count() != lines.count():
        raise RuntimeError("lines were lost or repeated between the table and the documents")
    return result


# Reference SQL (DuckDB) over the same tables, registered as views under their names.
CUSTOMER_ORDERS_SQL = """
SELECT o_orderkey AS _id, any_value(c_name) AS customer_name, count(l_orderkey)::BIGINT AS line_count,
       list_sort(coalesce(list(l_partkey) FILTER (WHERE l_partkey IS NOT NULL), [])) AS part_keys
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey
"""
