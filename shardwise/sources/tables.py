"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Collections
are tables with the columns ``_id BIGINT, _seq BIGINT, doc STRING``: ``_id`` is the
document's identity, ``_seq`` its insertion order and ``doc`` the document as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.LongType(), False),
        T.StructField("_seq", T.LongType(), False),
        T.StructField("doc", T.StringType(), False),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("website", T.StringType(), True),
        T.StructField("manager", T.StringType(), True),
    ]
)

COLLECTIONS = ("books", "emp", "things", "things_replica", "articles")
TABLES = ("projects", "project_inserts", "emp_writes", "chunks")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A collection as ``(_id, _seq, doc)``, read with its declared schema."""
    return spark.read.schema(COLLECTION_SCHEMA).parquet(table_path(data_dir, name))


def read_projects(spark: SparkSession, path: str) -> DataFrame:
    """The relational projects table stored as Parquet at ``path``."""
    return spark.read.schema(PROJECTS_SCHEMA).parquet(path)


def require_key(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` with ``key`` declared NOT NULL, failing the job if a null key is ever read.

    Parquet reads mark every column nullable; a key the table defines as NOT NULL is restored
    to that by a coalesce that raises on NULL before its never-reached non-null default.
    """
    checked = F.coalesce(F.col(key), F.raise_error(F.lit(f"NULL in NOT NULL column {key}")).cast("long"), F.lit(0).cast("long"))
    return df.withColumn(key, checked)
