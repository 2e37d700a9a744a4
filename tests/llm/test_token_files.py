"""Token files against the tokenizers library, read back whole and by sequence."""

import os
from zlib import crc32

import numpy as np
import pytest
from shardwise.llm import jobs, token_files
from tokenizers import Tokenizer

TEXTS = ["", None, "Two words", "Tab\tand odd blanks", "<|endoftext|> spelled out", "İstanbul ΣΣ é", "it's  'quoted'll", "word " * 3000, "x" * 5000, "!?" * 40, "\U0001f600 emoji"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(jobs.tokenizer_file())
    found.no_truncation()
    found.no_padding()
    return found


def expected(tokenizer, docs):
    """``doc_id, start, ids`` in the order of the files."""
    found, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, d[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        found.append((doc_id, start, ids))
        start += len(ids) // 4
    return found


@pytest.mark.parametrize("length", [1, 7, 64])
def test_documents_come_back(spark, tokenizer, tmp_path, length):
    docs = [(i * 7 % 101, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (3, "again"), (3, "again")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, start int").repartition(4)
    token_files.write(table, jobs.tokenizer_file(), str(tmp_path / "out"), end_id=2, length=length)
    got = [(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read(spark, str(tmp_path / "out")).orderBy("start").collect()]
    assert got == expected(tokenizer, docs)


def test_any_sequence_is_a_view_of_the_file(spark, tokenizer, tmp_path):
    docs = [(i, f"document {i} " * (i % 50)) for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    token_files.write(table, jobs.tokenizer_file(), str(tmp_path / "out"), end_id=2, length=16)
    stream = np.frombuffer(b"".join(ids for _, _, ids in expected(tokenizer, docs)), "<u4")
    at = 0
    for path, tokens in spark.read.parquet(str(tmp_path / "out/files")).orderBy("part").select("path", "tokens").collect():
        with token_files.open_file(path) as file:
            count = -(-tokens // 16)
            assert file.num_record_batches == -(-count // token_files.BATCH)
            for number in {0, count // 2, count - 1}:
                ids, mask = token_files.sequence(file, number)
                own = stream[at : at + tokens][16 * number : 16 * (number + 1)]
                assert ids[: len(own)].to_pylist() == own.tolist() and mask.to_pylist() == [True] * len(own) + [False] * (16 - len(own))
                assert np.shares_memory(ids.to_numpy(), token_files.sequence(file, number)[0].to_numpy())
        at += tokens
    assert at == len(stream)


def test_empty_table(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id bigint, text string"), jobs.tokenizer_file(), str(tmp_path / "out"), end_id=2)
    assert token_files.read(spark, str(tmp_path / "out")).collect() == []


def test_index_of_all_documents(spark, tokenizer, sf0001):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_file_index(spark, sf0001).collect()}
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    assert got == {i: (start, len(ids) // 4, crc32(ids)) for i, start, ids in expected(tokenizer, docs)}
