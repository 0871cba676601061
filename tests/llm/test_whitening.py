"""Whitening against a plain eigendecomposition, and on rows that can't be used."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def _grid(vector) -> tuple[int, ...]:
    return tuple(math.floor(float(np.float32(v)) * 256) for v in vector)


@pytest.mark.parametrize("scale", [1.0, 5000.0])
def test_equals_plain_eigendecomposition(spark, scale):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 7)) * np.arange(1, 8) * scale).tolist()
    vectors += [vectors[0]] * 50  # copies count once
    bad = [None, [1.0] * 6 + [None], [1.0] * 6 + [math.nan], [math.inf] * 7, [1.0, 2.0], []]
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors + bad)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    assert sorted(r["vec_id"] for r in got) == list(range(len(vectors)))

    distinct = sorted({_grid(v) for v in vectors})
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = np.array(distinct) - np.array(sums) / n
    values, units = np.linalg.eigh(centred.T @ centred / n)
    values, units = values[::-1], units[:, ::-1]
    sign = {}
    for r in got:
        x = _grid(vectors[r["vec_id"]])
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r["n"] == n and r["deviation"] == (deviation if deviation < 1 << 63 else None)
        expected = (np.array(x) - np.array(sums) / n) @ units[:, :4] / np.sqrt(values[:4])
        for k, (a, b) in enumerate(zip(r["whitened"], expected)):
            assert abs(abs(a) - abs(b)) < 1e-9
            if abs(b) > 1e-6:
                assert sign.setdefault(k, a * b > 0) == (a * b > 0)
        assert np.allclose(r["explained"], values[:4] / values.sum(), rtol=1e-9)
        assert r["identity_error"] < 1e-9


def test_components_that_do_not_vary_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], 1, "x") for i in range(10)]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {len(r["whitened"]) for r in got} == {1} and got[0]["explained"] == [pytest.approx(1)]
    same = whitening.whitened(spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(3)], SCHEMA)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(1, 0, [])] * 3


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")], [(1, [], 1, "x")]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_rotations_keep_the_product_and_give_orthogonal_columns():
    for size in (1, 2, 5, 32):
        half = np.random.default_rng(size).normal(size=(size, size))
        factor = whitening.pivoted_cholesky(half @ half.T)
        columns = whitening.rotated(factor)
        assert np.allclose(columns @ columns.T, half @ half.T)
        products = columns.T @ columns
        assert np.abs(products - np.diag(np.diag(products))).max() < 1e-12 * products.max()
        assert (np.diff(np.diag(products)) <= 1e-9).all()
