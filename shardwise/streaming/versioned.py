"""A result table rewritten by micro-batches: one folder per committed batch plus a pointer.

``commit(batch_id, df)`` writes ``df`` to ``v-<batch_id>`` and then moves the pointer. A batch
replayed after a restart finds its id already committed and is skipped, which makes a
``foreachBatch`` sink exactly-once on top of the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwise import fs


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def _pointer(self) -> str:
        return f"{self.root}/_current"

    def current_batch(self) -> int | None:
        text = fs.read_text(self.spark, self._pointer)
        return None if text is None else int(text.strip())

    def current_path(self) -> str | None:
        b = self.current_batch()
        return None if b is None else f"{self.root}/v-{b}"

    def read(self) -> DataFrame | None:
        p = self.current_path()
        return None if p is None else self.spark.read.parquet(p)

    def read_version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v-{batch_id}")

    def committed_batches(self) -> list[int]:
        """Batch ids of the committed versions still stored, oldest first."""
        current = self.current_batch()
        if current is None:
            return []
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("v-") and name[2:].isdigit():
                b = int(name[2:])
                if b <= current and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(b)
        return sorted(out)

    def committed(self, batch_id: int) -> bool:
        b = self.current_batch()
        return b is not None and b >= batch_id

    def commit(self, batch_id: int, df: DataFrame) -> None:
        if self.committed(batch_id):
            return
        df.write.mode("overwrite").parquet(f"{self.root}/v-{batch_id}")
        fs.write_text(self.spark, self._pointer, str(batch_id))


def stream_collection(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files; the table may be a folder of files or a
    single file (then its folder is watched for that file name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
