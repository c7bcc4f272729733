"""Vector searches against brute force, with odd vectors among the candidates."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm.neighbours import nearest_neighbours
from cartwheel.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:160] = x[100]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] + [1.0] * 15, "x"),
           (9005, [float("inf")] * 16, "x"), (9006, [], "x")]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_neighbours_are_mostly_the_nearest(table, vectors):
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).collect()
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(x @ x[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores))[:5]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in mine)
        hits += len(set(best) & {r["vec_id"] for r in mine})
    assert hits >= 0.9 * 150
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 100] == [101, 102, 103, 104, 105]


def test_top_products_are_exact(table, vectors):
    found = top_products(table, table.where("vec_id % 100 = 0"), 10).collect()
    x = np.floor(vectors.astype(float) * 1024).astype(int)
    for q in range(0, 1500, 100):
        others = np.delete(np.arange(1500), q)
        scores = x[others] @ x[q]
        best = np.lexsort((others, -scores))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert mine == [(i, others[b], scores[b]) for i, b in enumerate(best, 1)]


def test_few_and_no_candidates(spark, table):
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few, 5).count() == top_products(few, few, 5).count() == 6
    assert nearest_neighbours(few.limit(0), few, 5).count() == top_products(few, few.limit(0), 5).count() == 0


def test_repeated_queries_ask_once(table):
    twice = table.where("vec_id in (0, 700)").unionAll(table.where("vec_id = 700"))
    for search in (nearest_neighbours, top_products):
        found = search(table, twice, 5).where("query_id = 700").collect()
        assert len({r["vec_id"] for r in found}) == len(found) == 5
