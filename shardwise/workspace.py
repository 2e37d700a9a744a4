"""Where jobs put the tables, snapshots and markers they write.

Every job writes below the folder named by ``spark.checkpoint.dir``: on a cluster that is
shared storage every executor can reach, so checkpoints, staged snapshots and rewritten
tables survive the loss of an executor. The folder is read from the session; nothing here
ever falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, or else the SparkContext's checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    ensure_importable(spark)
    _ensure_checkpoint_dir(spark)
    return f"{shared_dir(spark)}/shardwise/{job}-{uuid.uuid4().hex[:12]}"


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    # DataFrame.checkpoint() uses the SparkContext setting; keep it in line with the session's.
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def freeze(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the rows and partitions an earlier step saw,
    even if executors are lost and tasks rerun.
    """
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext (as ``--py-files`` would),
    for the steps that run Python on executors. Harmless where it is already installed."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_shardwise_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shardwise-py-"), "shardwise.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    sc._shardwise_shipped = True
