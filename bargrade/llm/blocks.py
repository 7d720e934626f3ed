"""Search a large set of vectors for many queries, one block of each at a time.

Candidates and queries are dealt into blocks of bounded size. Every query block meets every
candidate block in a task of its own, which returns each query's best matches in that block. The
best over all blocks follow. A task holds one block of each side, however large the tables are.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# (query vectors, candidate ids, candidate vectors, k) -> for each query: positions of candidates, and their scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal or unequal length as one matrix; missing components are 0."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, search: Search, score_type: str,
                  candidates_a_block: int = 8192, queries_a_block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best candidates, itself left out.

    Both tables have ``vec_id`` and ``vector`` without nulls. Rows that repeat a ``vec_id`` count once, with the
    smallest of their vectors. ``search`` is asked for ``k + 1`` matches, since one may be the query itself.
    """
    queries, candidates = (t.groupBy("vec_id").agg(F.min("vector").alias("vector")) for t in (queries, candidates))
    n_candidates = max(1, ceil(candidates.count() / candidates_a_block))
    n_queries = max(1, ceil(queries.count() / queries_a_block))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), "vec_id", "vector")

    def meet(asked: pa.Table, offered: pa.Table) -> pa.Table:
        query_ids, ids = asked["vec_id"].to_numpy(), offered["vec_id"].to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(query_ids) and len(ids):
            q, c = matrix(asked["vector"]), matrix(offered["vector"])
            width = max(q.shape[1], c.shape[1])
            q, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, c))
            for query, (found, scores) in zip(query_ids, search(q, ids, c, k + 1)):
                others = ids[found] != query
                out.append((np.full(others.sum(), query), ids[found][others], scores[others]))
        columns = [np.concatenate(part) for part in zip(*out)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1],
                         "score": columns[2].astype(np.int64 if score_type == "bigint" else np.float64)})

    asked = dealt(queries, "query_block", n_queries, "block", n_candidates)
    offered = dealt(candidates, "block", n_candidates, "query_block", n_queries)
    pairs = (asked.groupBy("block", "query_block").cogroup(offered.groupBy("block", "query_block"))
             .applyInArrow(meet, f"query_id bigint, vec_id bigint, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
