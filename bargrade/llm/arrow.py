"""Small helpers for Arrow columns of text inside Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20


def bound_batches() -> None:
    """Bound Arrow batches by bytes, since ten thousand long texts would not fit beside each other.

    This is a setting of the session; it stays in place, as a plan is made only when its result is used.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_udf(work: Callable[..., pa.Array], kind: str) -> Callable[..., Column]:
    """A column function that runs ``work`` on Arrow columns, in batches of bounded size, in Python workers."""
    bound_batches()
    return F.arrow_udf(work, kind)


def kept_by_workers(make: Callable, *given) -> Callable:
    """A function that gives ``make(*given)``. Each Python worker makes it once and keeps it from task to task, as it
    does with a broadcast value, until it works for a query without it."""
    kept = SparkSession.active().sparkContext.broadcast({"given": given})

    def made():
        if "made" not in kept.value:
            kept.value["made"] = make(*kept.value["given"])
        return kept.value["made"]

    return made


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``most`` bytes, so that the Python objects
    made for one run stay small however long the texts are. A longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield texts.slice(at, to - at)
        at = to


def by_slices(texts: pa.Array, work, kind: pa.DataType) -> pa.Array:
    """``work`` applied to each run of ``text_slices``, joined into one column of ``kind``."""
    parts = [work(part) for part in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
