"""Whitened embeddings and vector codes against brute-force versions in numpy."""

import numpy as np
import pytest
from shardwise.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, whole string"


@pytest.fixture
def folder(spark, tmp_path):
    """Writes embeddings; the column ``whole`` clashes with a name that the jobs use."""

    def write(rows):
        spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)

    return write


def rows(n, width=12, seed=0):
    """Made-up vectors around a few centres, some repeated, and odd rows that have to be left out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    found = [(i, (centres[i % 5] + 0.2 * rng.normal(size=width)).astype(np.float32).tolist(), [None, 0, 1][i % 3]) for i in range(n)]
    found += [(n + i, found[0][1], 2) for i in range(40)]
    odd = [None, [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]
    return found, [(2 * n + 100 + i, v, 0) for i, v in enumerate(odd)]


def whole(found, shift=0):
    return np.floor(np.array([v for _, v, _ in found], np.float32).astype(float) * 1024).astype(np.int64) + shift


def test_whitening_matches_numpy(spark, folder):
    good, odd = rows(300)
    got = jobs.whitened_vectors(spark, folder(good + odd)).toPandas()
    x = whole(good, 100_000)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n and set(got.n) == {n}
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _, _ in good]].to_numpy()
    np.testing.assert_allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-8)
    exact = dict(zip((i for i, _, _ in good), ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert dict(zip(got.vec_id, got.deviation)) == exact
    np.testing.assert_allclose(got.groupby("component").explained.first(), values[::-1][:8] / values.sum())
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("spread", [np.arange(20) + 1.0, [5.0] * 10 + [1.0] * 10, [1e6, 1e6, 1.0, 1e-3] + [0.0] * 16, np.ones(20)])
def test_eigenvectors_with_ties_and_gaps(spread):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(20, 20)))
    matrix = turn @ np.diag(spread) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = whitening.leading_axes(matrix, 8)
    expected = np.sort(spread)[::-1][:8]
    np.testing.assert_allclose(values, expected[expected > 0], rtol=1e-6)
    np.testing.assert_allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(axes @ matrix, values[:, None] * axes, atol=1e-12 * max(spread))


def test_deviation_beyond_64_bits_is_null(spark):
    table = spark.createDataFrame([(1, [0, 0]), (2, [2**32, 1]), (3, [2**32 - 2, 1])], "vec_id bigint, v array<bigint>")
    got = {r.vec_id: r.deviation for r in whitening.transform(table, "v", whitening.fit(table, "v", 2)).collect()}
    assert got == {1: None, 2: None, 3: None}


def codes_by_hand(good, parts=4, size=256, rounds=4):
    good = sorted(good)
    x, books, found = whole(good), [], []
    for part in np.split(x, parts, axis=1):
        entries = part[:size].copy()
        for left in range(rounds, -1, -1):
            distance = ((part[:, None] - entries[None]) ** 2).sum(axis=2)
            near = distance.argmin(axis=1)
            for e in set(near.tolist()) if left else ():
                entries[e] = part[near == e].sum(axis=0) // (near == e).sum()
        books.append(entries), found.append((near, distance.min(axis=1)))
    codes = {good[i][0]: ("".join(f"{near[i]:02x}" for near, _ in found), int(sum(d[i] for _, d in found))) for i in range(len(x))}
    return codes, vector_codes.Codebooks([], books).digest()


@pytest.mark.parametrize("n", [700, 100])
def test_codes_match_plain_k_means(spark, folder, n):
    good, odd = rows(n, width=16, seed=n)
    got = jobs.vector_code_table(spark, folder(good + odd)).collect()
    codes, digest = codes_by_hand(good)
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(good)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {i: label for i, _, label in good}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in codes.items() if labels[i] == labels[r.vec_id])


def test_large_coordinates_stay_exact():
    rng = np.random.default_rng(3)
    points, entries = (rng.integers(-(2**26), 2**26, (n, 16)) for n in (200, 30))
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    found, error = vector_codes.assign(entries, points)
    assert (found == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_empty_tables_and_vectors(spark, folder):
    path = folder([(1, None, 0), (2, [], 1)])
    assert jobs.whitened_vectors(spark, path).collect() == []
    assert jobs.vector_code_table(spark, path).collect() == []


def test_one_distinct_vector(spark, folder):
    path = folder([(i, [0.5, -0.25, 0.0, 1.0], None) for i in range(5)])
    assert jobs.whitened_vectors(spark, path).collect() == []
    assert {(r.code, r.error, r.label_error) for r in jobs.vector_code_table(spark, path).collect()} == {("00000000", 0, 0)}
