"""Whitening of embeddings against exact Python integers."""

import math

import numpy as np
import pytest

from adlytics.llm import whitening
from adlytics.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def test_bit_counts_give_exact_products():
    rng = np.random.default_rng(3)
    for rows, spread in ((1, 5), (63, 1), (64, 2**11), (65, 2**40), (300, 2**20)):
        values = rng.integers(-spread, spread, size=(rows, 4), endpoint=True)
        want = [[sum(int(a) * int(b) for a, b in zip(values[:, i], values[:, j])) if i <= j else None
                 for j in range(4)] for i in range(4)]
        found = scatter(values)
        assert [[found[i, j] if i <= j else None for j in range(4)] for i in range(4)] == want


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PACKED_ROWS", 64)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)]
    rows[199] = (None, *rows[199][1:])
    rows[198] = (5, *rows[198][1:])
    odd = [(300, None, "", ""), (301, [None] * 6, "", ""), (302, [float("nan")] * 6, "", ""),
           (303, [float("inf")] + [0.0] * 5, "", ""), (304, [1.0], "", ""), (305, [], "", ""),
           (306, [1e30] * 6, "", "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=4).collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in found) == sorted(
        (row[0] is None, row[0]) for row in rows)

    whole = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*whole)]
    deviations = sorted(sum((200 * x - s)**2 for x, s in zip(row, sums)) for row in whole)
    assert sorted(int(r.deviation) for r in found) == deviations
    assert {r.n for r in found} == {200}
    values, axes = np.linalg.eigh(np.cov(np.array(whole).T, bias=True))
    want = (np.array(whole) - np.mean(whole, axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_id = {r.vec_id: r for r in found if r.vec_id not in (None, 5)}
    got = np.array([by_id[i].whitened for i in by_id])
    assert np.allclose(np.abs(got), np.abs(want[list(by_id)]), atol=1e-6)
    assert found[0].explained == pytest.approx((values[::-1] / values.sum())[:4].tolist())
    assert max(r.identity_error for r in found) < 1e-9


def test_axes_without_variance_have_no_numbers(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0], "", "") for i in range(5)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert [r.whitened[1:] for r in found] == [[None, None]] * 5
    assert [abs(r.whitened[0]) for r in found] == pytest.approx([2**0.5, 0.5**0.5, 0, 0.5**0.5, 2**0.5])
    single = whiten(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.identity_error) for r in single] == [(0, [None] * 3, None)]


def test_no_vectors(spark):
    found = whiten(spark.createDataFrame([(1, None, "", "")], SCHEMA))
    assert found.count() == 0 and found.columns[0] == "vec_id"
