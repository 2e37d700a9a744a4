"""Passing Arrow batches of documents through Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shardwise.workspace import ensure_importable

SLICE_BYTES = 8 << 20


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text", slice_bytes: int = SLICE_BYTES, end: Callable[[], None] | None = None) -> DataFrame:
    """``work`` applied to slices of about ``slice_bytes`` of text, so that a batch of very long
    documents never needs more memory than its longest document and one slice. ``end`` is called
    when a task is done: Spark keeps its Python workers, and what they remember with them."""
    ensure_importable(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, text, slice_bytes):
                    yield work(part)
        finally:
            if end:
                end()

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], len(sizes)]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts and ends in them (null: empty)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def rows_of(counts: np.ndarray) -> np.ndarray:
    """Row numbers repeated ``counts`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each of several ranges, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class Words(dict):
    """Numbers for strings in order of appearance; ``fresh`` collects those seen for the first time."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def number(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the blank-separated words of all texts, and how many each text has."""
        numbers: list[int] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                before = len(numbers)
                numbers.extend(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))
                counts[i] = len(numbers) - before
        return np.array(numbers, np.int64), counts
