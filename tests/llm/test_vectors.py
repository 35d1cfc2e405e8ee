import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.llm.eigen import leading_eigenpairs
from memberlens.llm.segment_search import top_products
from memberlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int"
ODD = [(900, None), (950, [1.0, None] + [0.0] * 10), (951, [math.inf] + [0.0] * 11), (1000, [math.nan] * 12)]


def made_up_rows(n=400, size=12, seed=4):
    """Random vectors; many share one vector, some appear twice, and some can't be used."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, size)) * np.linspace(1, 0.2, size) + 0.3
    x[n // 8 : n // 2] = x[n // 8]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    return rows + rows[:20] + ODD


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, 7) for i, v in rows], SCHEMA).repartition(4)


def integers(rows, scale, offset=0):
    return [(i, [math.floor(scale * c) + offset for c in v]) for i, v in rows[: -len(ODD)]]


def brute_force(rows, k):
    rows = sorted({(i, tuple(v)) for i, v in integers(rows, 256)})
    out = []
    for q, x in rows:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("n, k, block", [(400, 5, 20_000), (400, 5, 60), (4, 5, 20_000), (300, 1, 7)])
def test_top_products_equal_brute_force(spark, n, k, block):
    rows = made_up_rows(n)
    got = top_products(frame(spark, rows), F.col("vec_id") % 50 == 0, k=k, block=block, query_block=3)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]


def test_no_vectors(spark):
    for rows in ([], ODD):
        assert top_products(frame(spark, rows), F.col("vec_id") % 50 == 0).collect() == []
        assert whiten(frame(spark, rows)).collect() == []


@pytest.mark.parametrize("size, k", [(12, 16), (12, 4)])
def test_whitened_vectors_equal_a_direct_decomposition(spark, size, k):
    rows = made_up_rows(size=size)
    got = {}
    for r in whiten(frame(spark, rows), components=k).collect():
        got.setdefault(r.vec_id, {}).setdefault(r.component, []).append(r)
    used = integers(rows, 64, 1_000_000)
    fit = np.array(sorted({tuple(x) for _, x in used}), dtype=np.int64)
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    first = got[0][1][0]
    assert set(got) == {i for i, _ in used} and first.n == n and first.identity_error < 1e-10
    assert len(got[0][1]) == 2  # a repeated row has its own result
    signs = [np.sign(got[0][c + 1][0].whitened * ((np.array(used[0][1]) - mean) @ vectors[:, c])) for c in range(min(k, size))]
    for i, x in used:
        assert sorted(got[i]) == list(range(1, min(k, size) + 1))
        for c, sign in enumerate(signs):
            r = got[i][c + 1][0]
            assert r.whitened == pytest.approx(sign * (np.array(x) - mean) @ vectors[:, c] / values[c] ** 0.5, abs=1e-9)
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert r.deviation == Decimal(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0))))


def test_one_distinct_vector_has_no_components(spark):
    assert whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect() == []


def test_vectors_of_different_lengths(spark):
    rows = frame(spark, [(0, [1.0]), (50, [1.0, 2.0]), (3, [2.0]), (4, [0.5, 0.5])])
    got = top_products(rows, F.col("vec_id") % 50 == 0).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(0, 3), (50, 4)]
    with pytest.raises(ValueError):
        whiten(rows)


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(1, 1.01, 64), np.ones(64), np.r_[np.ones(5), np.full(20, 0.5), np.full(39, 0.1)], np.r_[10.0 ** -np.arange(13), np.zeros(7)], np.r_[3.0, 1.0, np.zeros(9)], np.array([2.0])],
)
def test_eigenvectors_of_close_equal_and_missing_eigenvalues(spectrum):
    rng = np.random.default_rng(8)
    turn = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
    a = turn * spectrum @ turn.T
    values, vectors = leading_eigenpairs((a + a.T) / 2, 16)
    want = np.sort(spectrum[spectrum > 1e-13])[::-1][:16]
    assert values == pytest.approx(want, abs=1e-13 * want[0])
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
