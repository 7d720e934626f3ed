"""Robust scores and deviations of many short lists of numbers at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The MAD of a normal sample times this constant estimates its standard deviation.
MAD_SCALE = 1.4826


def _medians(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The median of the first ``counts`` values of each ascending row, NaN for none."""
    at = np.arange(len(rows))
    last = np.maximum(counts - 1, 0)
    low, high = rows[at, last // 2], rows[at, (last + 1) // 2]
    return np.where(last % 2 == 0, low, (low + high) / 2)


def latest_robust_scores(lists: pa.Array, min_count: int) -> np.ndarray:
    """``(x - median) / (1.4826 * MAD)`` of each list's last number ``x`` against the whole list.

    0 for lists shorter than ``min_count``, with a MAD of 0 or NaN, or with a score of NaN.
    """
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    scores = np.zeros(len(counts))
    if not len(values):
        return scores
    # NaN is sorted last, so the unused end of a short list does not move its middle.
    rows = np.full((len(counts), counts.max()), np.nan)
    rows[np.arange(rows.shape[1]) < counts[:, None]] = values
    latest = rows[np.arange(len(rows)), np.maximum(counts - 1, 0)]
    with np.errstate(all="ignore"):
        rows.sort(axis=1)
        median = _medians(rows, counts)
        rows -= median[:, None]
        np.abs(rows, out=rows)
        rows.sort(axis=1)
        scale = MAD_SCALE * _medians(rows, counts)
        found = (latest - median) / scale
    known = (counts >= min_count) & (scale != 0) & ~np.isnan(found)
    scores[known] = found[known]
    return scores


def deviations_of_full(lists: pa.Array, n: int) -> pa.Array:
    """The sample standard deviation of each list of ``n`` numbers; null for shorter lists and for ``n = 1``."""
    full = lists.value_lengths().to_numpy(zero_copy_only=False) == n
    found = np.zeros(len(full))
    if n > 1 and full.any():
        found[full] = lists.filter(pa.array(full)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n).std(axis=1, ddof=1)
    return pa.array(found, mask=~full if n > 1 else np.ones(len(full), bool))
