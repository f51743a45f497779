"""Exact vector search against all inner products."""

import numpy as np

from adlytics.llm import vector_search
from adlytics.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_best_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 12)), 2).astype(np.float32)
    vectors[40:90] = vectors[50]  # many ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(300, None, ""), (350, [None] * 12, ""), (400, [float("nan")] * 12, ""), (450, [1.0], ""),
           (None, [1.0] * 12, "")]
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = {(q, rank + 1, i, s) for q in range(0, 300, 50) for rank, (s, i) in enumerate(
        sorted(((int(whole[q] @ whole[i]), i) for i in range(300) if i != q),
               key=lambda pair: (-pair[0], pair[1]))[:5])}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == want


def test_vectors_meet_those_of_their_length(spark):
    rows = [(i, [float(i), 1.0], "") for i in range(8)]
    rows += [(100, [1.0] * 5, ""), (101, [2.0] * 5, ""), (150, [9.0] * 7, ""), (200, [], "")]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), k=2, scale=1).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == {
        (0, 1, 1, 1), (0, 2, 2, 1), (100, 1, 101, 10)}


def test_the_result_holds_no_queries(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    rows = [(i, [float(i), 1.0], "") for i in range(300)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), k=1, scale=1)
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert {(r.query_id, r.vec_id) for r in found.collect()} == {
        (0, 1), *((i, 299) for i in range(50, 300, 50))}


def test_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
