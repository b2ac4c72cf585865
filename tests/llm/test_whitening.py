"""Whitened vectors against numpy over the whole table."""

import numpy as np
import pytest

from matchflow.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>"


def plain(vectors):
    """(deviation, whitened, explained) of each vector by one decomposition of all distinct ones."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(variances), variances / np.trace(centred.T @ centred / n)


def test_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 12)) * np.arange(1, 13) + 7).astype(np.float32)
    vectors[100:1200] = vectors[0]
    table = spark.createDataFrame([(k % 2900, v.tolist()) for k, v in enumerate(vectors)], VECTORS).repartition(7)
    n, deviation, axes, explained = plain(vectors)
    expected, signs = {}, {}
    for k in range(len(vectors)):
        expected.setdefault(k % 2900, []).append(k)
    rows = whitening.whitened(table).collect()
    assert len(rows) == 4 * len(vectors)
    for r in rows:
        match = [k for k in expected[r.vec_id] if deviation[k] == r.deviation and abs(abs(axes[k, r.component - 1]) - abs(r.whitened)) < 1e-9]
        assert match and r.n == n and r.explained == pytest.approx(explained[r.component - 1]) and r.identity_error < 1e-9
        if abs(r.whitened) > 1e-3:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened) == np.sign(axes[match[0], r.component - 1]))
    assert all(len(s) == 1 for s in signs.values()) and len(signs) == 4


def test_unusable_vectors_and_further_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], 9), (2, [1.5, -1.0], 9), (3, None, 9), (4, [nan, 1.0], 9), (5, [inf, 1.0], 9), (6, [None, 1.0], 9),
            (7, [], 9), (8, [1.0, 2.0, 3.0], 9), (None, [0.5, 1.0], None)]
    found = whitening.whitened(spark.createDataFrame(rows, VECTORS + ", n int")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(k, c) for k in (0, 1, 2) for c in (1, 2)]
    assert {(r.n, round(abs(r.whitened), 9), round(r.explained, 9)) for r in found} == {(2, 1.0, 1.0), (2, 0.0, 0.0)}


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(k, [3e38, -0.5]) for k in range(3)], VECTORS)
    assert {(r.whitened, r.explained, r.identity_error) for r in whitening.whitened(same).collect()} == {(0.0, 0.0, 0.0)}
    empty = whitening.whitened(same.limit(0))
    assert empty.columns == whitening.whitened(same).columns and empty.count() == 0


def test_blocks_are_kept_for_the_products_and_then_released(spark, monkeypatch):
    on_disk = lambda matrix: matrix._java_matrix_wrapper._java_model.blocks().getStorageLevel().useDisk()
    product, factors = whitening.self_product, []

    def watched(matrix, splits):
        factors.append((matrix, on_disk(matrix)))
        return product(matrix, splits)

    monkeypatch.setattr(whitening, "self_product", watched)
    whitening.whitened(spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, -1.0])], VECTORS))
    assert [kept for _, kept in factors] == [True, True] and not any(on_disk(matrix) for matrix, _ in factors)
