"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bargrade.llm import blocks, neighbours, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    made = rng.standard_normal((900, 24))
    made[100:140] = made[100]  # ties
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def expected(vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -np.round(scores, 9))) if i != query]
    return order[:k], scores


def frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>")


def test_top_k_is_exact_over_many_blocks(spark, vectors):
    whole = np.floor(64 * vectors)
    table = frame(spark, whole)
    found = blocks.search_blocks(table.where("vec_id % 20 = 0"), table, 20, topk.max_score, "bigint", 200, 10).collect()
    assert len(found) == 45 * 20
    for q in range(0, 900, 20):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        order, scores = expected(whole, q, 20)
        assert [(r.vec_id, r.score) for r in rows] == [(i, int(scores[i])) for i in order]


def test_neighbours_recall(spark, vectors):
    table = frame(spark, vectors)
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, 20).collect()
    hits = sum(r.vec_id in expected(vectors, r.query_id, 20)[0] for r in found)
    assert len(found) == 45 * 20 and hits >= 0.9 * len(found)
    assert all(np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) for r in found)


def test_few_candidates_unequal_lengths_and_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [3.0, 1.0]), (6, [float("inf")])]
    raw = spark.createDataFrame(rows, "vec_id bigint, v array<double>").where(topk.finite(F.col("v")))
    table = raw.select("vec_id", topk.quantize(F.col("v"), 1).alias("vector"))
    for search in (topk.top_k, neighbours.nearest):
        found = search(table.where("vec_id = 0"), table, 20).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == [(5, 5), (1, 1)]
        assert search(table.limit(0), table.limit(0), 20).count() == 0


def test_repeated_rows_take_one_place(spark, vectors):
    once = frame(spark, np.floor(64 * vectors[:60]))
    twice = once.union(once).union(once.where("vec_id < 9"))
    for search in (topk.top_k, neighbours.nearest):
        expected_rows, rows = (sorted(map(tuple, search(t.where("vec_id % 20 = 0"), t, 20).collect())) for t in (once, twice))
        assert rows == expected_rows and len(rows) == 3 * 20
