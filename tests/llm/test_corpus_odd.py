"""Corpus jobs on odd tables, and models against brute-force versions."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from shardwise.llm import grams, jobs, language, ngram_join, toxicity

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, sha string, score string"
LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels=()):
        spark.createDataFrame([(i, t, lang, "s", 0, "id", "sha", "own") for i, t, lang in docs], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(labels), LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_empty_tables(spark, folder):
    path = folder([])
    assert jobs.languages(spark, path).collect() == []
    assert jobs.toxicity_scores(spark, path).collect() == []
    assert corpus_pipeline.run(spark, path).collect() == []


def test_nothing_to_learn_from(spark, folder):
    docs = [(i, t, None) for i, t in enumerate(["some words", None, "", "123 !!", "some words"])]
    path = folder(docs, [(i, 0, i % 2) for i in range(1, 4)])
    assert {(r.lang_pred, r.score) for r in jobs.languages(spark, path).collect()} == {("und", 0.0)}
    scores = jobs.toxicity_scores(spark, path).collect()
    assert len(scores) == 5 and all(r.score < 0.01 and r.predicted == 0 for r in scores)
    kept = corpus_pipeline.run(spark, path).collect()  # own columns called id, sha and score do no harm
    assert [(r.doc_id, r.n_tokens) for r in kept] == [(0, 2)]


def test_words_whose_letters_mirror_each_other_stay_apart():
    morse = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    pair = [morse, morse.translate({97: "b", 98: "a"})]
    hashes, counts = grams.words(pa.array(pair + ["a b", "b", "ab a", None, ""]), grams.BLANKS)
    assert counts.tolist() == [1, 1, 2, 1, 2, 0, 0]
    assert hashes[0] != hashes[1] and hashes[2] == hashes[6] and hashes[3] == hashes[4] and len(set(hashes.tolist())) == 5


def test_marginals_match_all_label_sequences():
    random = np.random.default_rng(4)
    likely, change = random.random((1, 5, 3)) + 0.1, random.random((3, 3)) + 0.1
    real = np.ones((1, 5), bool)
    expected, pairs, total = np.zeros((5, 3)), np.zeros((3, 3)), 0
    for labels in itertools.product(range(3), repeat=5):
        weight = np.prod([likely[0, t, y] for t, y in enumerate(labels)]) * np.prod([change[a, b] for a, b in zip(labels, labels[1:])])
        total += weight
        for t, y in enumerate(labels):
            expected[t, y] += weight
        for a, b in zip(labels, labels[1:]):
            pairs[a, b] += weight
    found, *messages = language._marginals(likely, change, real)
    np.testing.assert_allclose(found[0], expected / total)
    np.testing.assert_allclose(language._changes(*messages, change, real), pairs / total)


def test_long_texts_are_one_chain():
    random = np.random.default_rng(5)
    lengths, change = np.array([3, 0, 3 * language.STRETCH + 50, 1, language.STRETCH, language.STRETCH + 1]), random.random((4, 4)) + 0.1
    likely = random.random((lengths.sum(), 4)) + 0.1
    found, start = language._along_texts(likely, lengths, change), 0
    for n in lengths[lengths > 0]:
        own = slice(start, start := start + n)
        np.testing.assert_allclose(found[own], language._marginals(likely[None, own], change, np.ones((1, n), bool))[0][0])


def test_kernel_matches_a_sum_over_subsequences():
    """Two passages' kernel value is the sum over all pairs of equal subsequences of their weights."""
    passages = np.zeros((2, toxicity.LONGEST), np.uint32)
    for i, word in enumerate(["stupid", "s1tup2id"]):
        passages[i, : len(word)] = [ord(c) for c in word]
    (found, weights), table = toxicity._subsequences(passages), toxicity._landmark_table(passages[1:])
    direct = sum(a * b for x, a in zip(found[0], weights[0]) for y, b in zip(found[1], weights[1]) if x == y)
    assert toxicity._weigh(table, passages[:1])[0, 0] == pytest.approx(direct, rel=1e-5) and direct > 0


def test_product_counts_many_short_near_copies(monkeypatch):
    monkeypatch.setattr(ngram_join, "DENSE_CELLS", 50)
    sets = [[*range(9), 100 + i] for i in range(12)] + [[*range(200, 210)]]
    table = pa.table({"set_id": [*range(13), *range(13)], "component": [*range(13), *range(13)], "is_left": [True] * 13 + [False] * 13, "grams": pa.array(sets + sets, pa.list_(pa.int64()))})
    found = {tuple(p) for p in zip(*ngram_join._product(table).to_pydict().values())}
    assert found == {(a, b) for a in range(12) for b in range(12) if a != b}
