"""Exact top-k search by integer inner product, with MaxScore pruning.

Each component is a term, and a candidate's value is its weight in the term's postings. The
highest and lowest weight bound what a term can add to a query's score. Terms are taken in order
of that bound. While the terms left over could still lift an unseen candidate into the top k,
they are essential and their postings are traversed. After that, only candidates that can still
compete are probed in the other terms. Candidates that tie with the k-th score are kept, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm.blocks import best, search_blocks

FIRST = 256  # candidates scored in full, to begin with a useful k-th score
PROBED_AT_ONCE = 12


def finite(vector: Column) -> Column:
    """Whether a vector and all of its components are present and finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(usable, F.lit(False))


def quantize(vector: Column, steps: int) -> Column:
    """``array<double>`` of whole numbers: floor of ``steps`` times each component in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))


def max_score(queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list:
    """For each query: positions and scores of its ``k`` best candidates, ties by smaller id."""
    postings = np.ascontiguousarray(candidates.T)
    highest, lowest = postings.max(axis=1), postings.min(axis=1)
    bounds = np.maximum(queries * highest, queries * lowest)
    first = queries @ postings[:, :FIRST]
    out = []
    for query, bound, seen in zip(queries, bounds, first):
        threshold = np.partition(seen, -k)[-k] if len(seen) >= k else -np.inf
        order = np.argsort(-bound, kind="stable")
        rest = bound.sum() - np.cumsum(bound[order])  # most that the terms after each one can add
        essential = int(np.searchsorted(-rest, -threshold, side="right")) + 1
        terms = order[:essential]
        scores = query[terms] @ postings[terms]
        alive = np.arange(len(ids))
        at = len(terms)
        while at < len(order):
            competing = scores + rest[at - 1] >= threshold
            alive, scores = alive[competing], scores[competing]
            terms = order[at:at + PROBED_AT_ONCE]
            scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
            at += len(terms)
        found = best(ids[alive], scores, k)
        out.append((alive[found], scores[found]))
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products over all candidates but itself.

    Both tables have ``vec_id`` and ``vector`` (``array<double>`` of whole numbers). Scores must stay below 2**53.
    Ties go to the smaller ``vec_id``. With fewer than ``k`` candidates, all are returned.
    """
    return search_blocks(queries, candidates, k, max_score, "bigint")
