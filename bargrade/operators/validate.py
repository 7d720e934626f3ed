"""Structural checks of daily bars (the validator)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargrade.functions.columns import false_if_null

CHECKS = (
    "low_gt_open", "low_gt_close", "open_gt_high", "close_gt_high",
    "negative_volume", "null_close", "null_volume", "zero_close",
)


def check_columns() -> dict[str, F.Column]:
    """The eight checks; strict inequalities, and a comparison with NULL is false."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return {
        "low_gt_open": false_if_null(lo > o),
        "low_gt_close": false_if_null(lo > c),
        "open_gt_high": false_if_null(o > h),
        "close_gt_high": false_if_null(c > h),
        "negative_volume": false_if_null(v < 0),
        "null_close": c.isNull(),
        "null_volume": v.isNull(),
        "zero_close": false_if_null(c == 0),
    }


def violation_flags(bars: DataFrame) -> DataFrame:
    """Per bar, the eight checks as booleans and ``n_failed``, the number that fail."""
    checks = check_columns()
    n_failed = sum((F.col(k).cast("int") for k in CHECKS), F.lit(0))
    return bars.select("ticker", "date", *[v.alias(k) for k, v in checks.items()]).withColumn(
        "n_failed", n_failed.cast("int")
    )


def validation_counts(bars: DataFrame) -> DataFrame:
    """Per ticker with bars: the count of each check, ``n_rows`` and ``n_violations``."""
    checks = check_columns()
    aggs = [F.count_if(v).cast("long").alias(k) for k, v in checks.items()]
    out = bars.groupBy("ticker").agg(F.count("*").cast("long").alias("n_rows"), *aggs)
    return out.withColumn("n_violations", sum((F.col(k) for k in CHECKS), F.lit(0)).cast("long"))


def validity_rate(n_rows: F.Column, n_violations: F.Column) -> F.Column:
    """``max(0, (rows - violations) / rows)``, and 1.0 for a ticker without rows."""
    rate = F.greatest(F.lit(0.0), (n_rows - n_violations) / n_rows)
    return F.when(n_rows > 0, rate).otherwise(F.lit(1.0))


def validation_summary(bars: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Validation per ticker; ``tickers`` (one column ``ticker``) adds listed tickers
    without bars, which get zero counts and a rate of 1.0."""
    counts = validation_counts(bars)
    if tickers is not None:
        counts = tickers.select("ticker").distinct().join(counts, "ticker", "full")
        counts = counts.fillna(0, subset=["n_rows", "n_violations", *CHECKS])
    return counts.select(
        "ticker", "n_rows", "n_violations",
        (F.col("n_violations") == 0).alias("valid"),
        validity_rate(F.col("n_rows"), F.col("n_violations")).alias("validity_rate"),
        *CHECKS,
    )
