"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 30


def about(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """All ``rows`` if there are at most ``most``, else about that many, chosen by a hash of ``key``.

    The same rows are chosen in every run and on every retry.
    """
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) < int(PARTS * most / n))


def about_each(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """For each value of ``group``: all of its rows if there are at most ``most``, else about that many."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("rows_in_group"))
    chosen = F.pmod(F.xxhash64(key), F.lit(PARTS)) < F.lit(float(PARTS) * most) / F.col("rows_in_group")
    return rows.join(F.broadcast(sizes), group).where(chosen).select(*rows.columns)
