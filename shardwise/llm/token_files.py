"""Token ids of a corpus as files for training: sequences of equal length in the Arrow file format.

All documents, in order of their id, form one stream of tokens that is cut into sequences. Each file
holds a range of documents in record batches with three columns:

- ``ids``: a sequence, a fixed-size list of 16-bit numbers if they can hold the whole vocabulary,
  else of 32-bit ones;
- ``mask``: true for each token and false for padding, which only a file's last sequence has;
- ``documents``: the documents that start in the sequence, and where.

Every batch but the last has the same number of sequences, so any sequence can be found and used
without reading or copying another one: see ``sequence``. A Parquet table, ``files``, names the files
in order. Spark writes it when all tasks are done, so files of lost or repeated tasks aren't in it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardwise.llm.arrow import Words, gather, slices
from shardwise.workspace import ensure_importable

LENGTH = 2048
BATCH = 256
#: A worker forgets its words beyond this many.
REMEMBERED_WORDS = 1_000_000
_SLICE = 4 << 20


class WordEncoder:
    """The tokenizers library behind a memory of the words met so far.

    For tokenizers that never join text across white space and drop the white space itself.
    """

    def __init__(self, spec: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self.type = np.uint16 if max(largest, end_id) < 1 << 16 else np.uint32
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.ends, self.tokens = np.zeros(1, np.int64), np.zeros(0, self.type)

    def _learn(self) -> None:
        fresh, self.words.fresh = self.words.fresh, []
        for at in range(0, len(fresh), 20_000):
            part = fresh[at : at + 20_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(part))
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(counts)]
            self.tokens = np.r_[self.tokens, np.array(found.ids, self.type)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each with the end id after it, and where they start."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        words, per_text = self.words.number(texts)
        if self.words.fresh:
            self._learn()
        counts = self.ends[words + 1] - self.ends[words]
        sizes = np.diff(np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(per_text)]])
        ends = np.cumsum(sizes + 1)
        ids = np.full(ends[-1] if len(ends) else 0, self.end_id, self.type)
        inside = np.ones(len(ids), bool)
        inside[ends - 1] = False
        ids[inside] = self.tokens[gather(self.ends[words], counts)]
        return ids, ends - sizes - 1


@lru_cache(maxsize=2)
def _encoder(spec: str, end_id: int) -> WordEncoder:
    return WordEncoder(spec, end_id)


class _Writer:
    """One file; takes tokens in pieces of any size."""

    def __init__(self, path: str, length: int, token_type: type, id_type: pa.DataType):
        where, inner = fs.FileSystem.from_uri(path)
        where.create_dir(os.path.dirname(inner), recursive=True)
        self.token_type, self.id_type, self.length, self.count, self.documents = token_type, id_type, length, 0, 0
        self.kept: list[np.ndarray] = []
        self.open, self.starts, self.names = 0, [], []
        document = pa.struct([("doc_id", id_type), ("at", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(token_type), length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(document))])
        self.sink = where.open_output_stream(inner)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray, starts: np.ndarray, names: pa.Array) -> None:
        self.kept.append(ids)
        self.starts.append(starts + self.open)
        self.names.append(names)
        self.open, self.count, self.documents = self.open + len(ids), self.count + len(ids), self.documents + len(starts)
        if self.open >= BATCH * self.length:
            self._flush(self.open // (BATCH * self.length) * BATCH)

    def _flush(self, sequences: int) -> None:
        """Write so many sequences; what is left after them stays."""
        size = sequences * self.length
        ids, starts, names = np.concatenate(self.kept), np.concatenate(self.starts), pa.concat_arrays(self.names)
        used = min(size, len(ids))
        mask = np.arange(size) < used
        padded = np.zeros(size, self.token_type)
        padded[:used] = ids[:used]
        here = int(np.searchsorted(starts, used))
        found = pa.StructArray.from_arrays([names[:here].cast(self.id_type), pa.array((starts[:here] % self.length).astype(np.int32))], fields=list(self.schema.field("documents").type.value_type))
        bounds = pa.array(np.searchsorted(starts[:here], np.arange(sequences + 1) * self.length), pa.int32())
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        batch = pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(bounds, found, type=self.schema.field("documents").type)], schema=self.schema)
        for at in range(0, sequences, BATCH):
            self.file.write_batch(batch.slice(at, BATCH))
        self.kept, self.starts, self.names, self.open = [ids[used:]], [starts[here:] - used], [names[here:]], len(ids) - used

    def close(self) -> None:
        if self.open:
            self._flush(-(-self.open // self.length))
        self.file.close()
        self.sink.close()


def write(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all of ``docs`` and write them to files in ``folder``, which every executor can reach.

    Texts are encoded whole, without special tokens but with ``end_id`` after each; a null text is
    an empty one. Rows without an id come first, rows with equal ids in the order of their texts.
    An empty table gives no files. The folder's file system has to be one that Arrow can open.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = _encoder(spec, end_id), None, f"{folder}/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                writer = writer or _Writer(path, length, encoder.type, batch.schema.field("doc_id").type)
                writer.add(*encoder.encode(part.column("text").to_pylist()), part.column("doc_id"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path, "documents": writer.documents, "tokens": writer.count}])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "part bigint, path string, documents bigint, tokens bigint").write.parquet(f"{folder}/files")


def _documents(batches: Iterator[pa.RecordBatch], start: int) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
    """The documents that each batch of a file completes: their ids, starts and tokens as bytes."""
    begun: list[bytes] = []
    names, starts = None, np.zeros(0, np.int64)
    for batch in batches:
        length = batch.schema.field("ids").type.list_size
        lists, ids = batch.column("documents"), batch.column("ids").flatten().to_numpy()
        ids = ids[: batch.column("mask").flatten().true_count]
        found = lists.flatten()
        first = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()) * length + found.field("at").to_numpy()
        data = memoryview(ids.astype("<u4", copy=False)).cast("B")
        cuts = [0, *(4 * first).tolist(), len(data)]
        pieces = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        begun.append(bytes(pieces[0]))
        if len(first):
            if names is not None:
                yield names, starts, [b"".join(begun)]
            yield found.field("doc_id")[:-1], start + first[:-1], [bytes(p) for p in pieces[1:-1]]
            names, starts, begun = found.field("doc_id")[-1:], start + first[-1:], [bytes(pieces[-1])]
        start += len(ids)
    if names is not None:
        yield names, starts, [b"".join(begun)]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files that ``write`` left in ``folder``.

    ``start`` counts the tokens of all documents before it; ``ids`` are its token ids as
    little-endian unsigned 32-bit integers. One row per file passes through the driver.
    """
    files, start = [], 0
    for path, tokens in spark.read.parquet(f"{folder}/files").orderBy("part").select("path", "tokens").collect():
        files.append((path, start))
        start += tokens

    def run(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    for names, starts, ids in _documents((file.get_batch(i) for i in range(file.num_record_batches)), start):
                        yield pa.RecordBatch.from_arrays([names, pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    kind = "bigint"
    if files:
        with open_file(files[0][0]) as file:
            kind = {"string": "string", "int32": "int"}.get(str(file.schema.field("documents").type.value_type.field("doc_id").type), "bigint")
    each = spark.createDataFrame(files, "path string, start bigint").repartition(max(1, len(files)))
    return each.mapInArrow(run, f"doc_id {kind}, start bigint, ids binary")


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file for reading; a local one is mapped into memory instead of being read."""
    where, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(where, fs.LocalFileSystem) else where.open_input_file(inner))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[pa.Array, pa.BooleanArray]:
    """Ids and mask of one sequence, as views of the file's memory."""
    batch, length = file.get_batch(number // BATCH), file.schema.field("ids").type.list_size
    at = number % BATCH * length
    return tuple(batch.column(c).flatten().slice(at, length) for c in ("ids", "mask"))
