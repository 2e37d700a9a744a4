"""Jobs ``(spark, data_dir) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm import block_naming, bpe, decontaminate, language, ngram_join, secrets, shards, token_files, toxicity, vector_codes, whitening
from shardwise.llm.arrow import map_slices
from shardwise.sources.tables import read_table
from shardwise.workspace import run_dir

SHARDS = 24
#: Embeddings are turned into whole numbers of this unit.
UNITS = 1024
COMPONENTS = 8
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Added to token files after each document.
END_OF_DOCUMENT = 2


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the token ids and of the decoded text."""
    spec = bpe.read_spec(tokenizer_file())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        from hashlib import sha256

        model = bpe.load(spec)
        ids, offsets = model.encode(batch.column("text").to_pylist())
        texts = model.decode(ids, offsets)
        data = memoryview(ids.astype("<u4").tobytes())
        ends = (4 * offsets).tolist()
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array([sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]),
                pa.array([sha256(t.encode()).hexdigest() for t in texts]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return map_slices(docs, work, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", slice_bytes=4 << 20)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards; where each one went, and where it would go with one more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shards.sharded(docs, SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("bigint"),
        shards.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def _held_out(of: int, part: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(4, 2))
    model = language.fit(docs.filter("not held_out"))
    return language.predict(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~_held_out(5, 0))
    model = toxicity.fit(toxicity.labelled_sample(docs.select("doc_id", "text"), labels))
    return toxicity.predict(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that it contains."""
    return decontaminate.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; a source owns its documents, and each document is a repository.

    ``spans`` also marks as ``live`` the secrets that no other source has.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = secrets.judge_secrets(docs, repository="doc_id", owner="source", keep=("doc_id",))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def written(s):
        return F.concat_ws(":", s["kind"], s["start"], s["end"])

    base = F.array_join(F.transform("secrets", written), ",")
    every = F.flatten(F.transform("secrets", lambda s: F.when(s["live"], F.array(written(s), F.concat_ws(":", F.lit("live"), s["start"], s["end"]))).otherwise(F.array(written(s)))))
    examples = F.size(F.filter("secrets", lambda s: ~s["live"])).alias("n_examples")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"), examples)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each that stays."""
    return block_naming.copies(read_table(spark, data_dir, "documents")).drop("copy")


def _whole_numbers(vectors: DataFrame, limit: int, shift: int = 0) -> DataFrame:
    """``vectors`` with ``whole``, the embedding in 1024ths rounded down, plus ``shift``. Leaves out
    embeddings that are null or hold a null, a non-finite value or one of ``limit`` or more."""

    def sound(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False))

    real = vectors.filter(F.coalesce(F.forall("embedding", sound), F.lit(False)))
    return real.withColumn("whole", F.transform("embedding", lambda c: F.floor(c.cast("double") * UNITS) + shift)).drop("embedding")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading principal components of every embedding, each scaled to unit variance."""
    rows = _whole_numbers(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), limit=1 << 30, shift=100_000)
    model = whitening.fit(rows, "whole", COMPONENTS)
    found, k = whitening.transform(rows, "whole", model), len(model.variances)
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(found, model.n, k)).alias("identity_error"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with the error of each code and of each label."""
    rows = _whole_numbers(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"), limit=vector_codes.LIMIT // UNITS)
    books = vector_codes.fit(rows, "whole", "vec_id", PARTS, ENTRIES, ROUNDS)
    folder = f"{run_dir(spark, 'vector-code-table')}/codes"
    vector_codes.encode(rows, "whole", books).write.parquet(folder)
    coded = spark.read.parquet(folder)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as Arrow files, and where each document stands in them."""
    folder = run_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write(docs, tokenizer_file(), folder, END_OF_DOCUMENT)
    found = token_files.read(spark, folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
