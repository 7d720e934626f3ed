"""Approximate nearest neighbours by counting collisions of single projections.

A block of vectors is projected on random lines, and each line keeps its vectors sorted by
projection. A query opens a window around its own projection on every line and widens all
windows step by step (virtual rehashing). A vector inside enough windows has collided often
enough to be verified with its exact inner product. The search of a block ends when enough
vectors were verified. No vector is left out of the index.

Largest inner product turns into nearest distance by one more component, which gives every
candidate of a block the same length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from bargrade.llm.blocks import best, search_blocks

LINES = 80
COLLISIONS = 0.8  # share of lines on which a vector must lie inside the query's window
WIDER = 1.15
FIRST_WIDTH = 1.3  # of the standard deviation of the projections
VERIFIED = 0.15  # share of a block to verify before the search ends, besides FEWEST
FEWEST = 100


def collide(queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list:
    """For each query: positions and inner products of the ``k`` best candidates found, ties by smaller id."""
    n, width = candidates.shape
    squares = np.einsum("ij,ij->i", candidates, candidates)
    level = np.column_stack([candidates, np.sqrt(np.maximum(squares.max() - squares, 0))])
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    scaled = np.column_stack([queries / lengths * np.sqrt(squares.max()), np.zeros(len(queries))])
    lines = np.random.default_rng(7).standard_normal((width + 1, LINES))
    projected, asked = (level @ lines).T, scaled @ lines
    order = np.argsort(projected, axis=1, kind="stable")
    values = np.take_along_axis(projected, order, axis=1)
    places = np.empty(order.shape, np.uint16 if n < 1 << 16 else np.int64)  # of each vector in the sorted arrays
    np.put_along_axis(places, order, np.arange(n, dtype=places.dtype)[None, :], axis=1)
    reach = FIRST_WIDTH * projected.std() or 1.0
    enough = min(n, FEWEST + k + int(VERIFIED * n))
    out: list = [None] * len(queries)
    active = np.arange(len(queries))
    while len(active):
        left = _borders(values, asked[active] - reach, "left").astype(places.dtype)
        right = _borders(values, asked[active] + reach, "right").astype(places.dtype)
        unfinished = []
        for q, a, b in zip(active, left, right):
            inside = (places >= a[:, None]) & (places < b[:, None])
            found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= COLLISIONS * LINES)
            if len(found) < enough:
                unfinished.append(q)
                continue
            scores = candidates[found] @ queries[q]
            top = best(ids[found], scores, k)
            out[q] = found[top], scores[top]
        active = np.array(unfinished, np.int64)
        reach *= WIDER
    return out


def _borders(values: np.ndarray, at: np.ndarray, side: str) -> np.ndarray:
    """Where each query's value falls on each sorted line: a row for each query, a column for each line."""
    return np.stack([np.searchsorted(line, x, side=side) for line, x in zip(values, at.T)], axis=1)


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: ``k`` candidates with (nearly always) the largest inner products.

    Both tables have ``vec_id`` and ``vector`` (``array<double>``) without zero vectors. A query is never its own
    neighbour. With fewer than ``k`` candidates, all are returned.
    """
    return search_blocks(queries, candidates, k, collide, "double")
