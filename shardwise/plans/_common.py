"""Helpers shared by the jobs: working copies and table replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shardwise import fs


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` in place of the Parquet table at ``path``.

    A table cannot be overwritten while it is being read, so the new rows are written next to
    it first; then the old folder is moved aside and the new one takes its name. The old
    version stays at the returned path.
    """
    tag = uuid.uuid4().hex[:8]
    fresh, previous = f"{path}.next-{tag}", f"{path}.previous-{tag}"
    df.write.mode("errorifexists").parquet(fresh)
    fs.rename(spark, path, previous)
    fs.rename(spark, fresh, path)
    return previous
