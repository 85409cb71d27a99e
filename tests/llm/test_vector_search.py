"""Highest inner products against all products."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import vector_search


def plain(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("kind", ["clusters", "few values", "one value", "large"])
def test_equal_to_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(6)
    n, d = 2000, 12
    made = {"clusters": lambda: rng.normal(size=(20, d))[rng.integers(0, 20, n)] * 400 + rng.normal(size=(n, d)) * 60,
            "few values": lambda: rng.integers(-1, 2, (n, d)), "one value": lambda: np.full((n, d), 3),
            "large": lambda: rng.normal(size=(n, d)) * 1e7}[kind]().astype(np.int64)
    vectors = {i * 3: v for i, v in enumerate(made)}
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in vectors.items()],
                                 "vec_id long, vector array<long>, score string")
    found = vector_search.top_products(rows, rows.where("vec_id % 100 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == plain(vectors, [i for i in vectors if i % 100 == 0], 10)


def test_search_stops_early_on_proof():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (5000, 16))
    vectors[:20] = vectors[0]
    vectors[:20, :4] = 900
    possible = vector_search.ImpactIndex(vectors).search(vectors[0], 10)
    assert set(range(20)) <= set(possible) and len(possible) < 150


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame([(0, [1.0, -0.0001]), (1, [0.5]), (1, [0.5]), (2, None), (3, [nan, 1.0]), (4, [1.0, None]),
                                   (5, [inf]), (None, [1.0]), (6, [])], "vec_id long, embedding array<float>")
    whole = vector_search.whole_numbers(table)
    found = vector_search.top_products(whole, whole.where("vec_id % 100 = 0"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1024 * 512), (0, 2, 6, 0)]
    assert vector_search.top_products(whole.limit(0), whole).count() == 0
    assert vector_search.top_products(whole, whole.limit(0)).count() == 0


def test_every_hundredth_embedding(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, np.float64)).astype(np.int64) for r in rows}
    found = sorted(map(tuple, vector_search.nearest_embeddings(spark, sf_small).collect()))
    assert found == plain(vectors, sorted(i for i in vectors if i % 100 == 0), 10)
