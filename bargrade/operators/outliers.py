"""Robust outlier statistics: median absolute deviation and modified z-scores.

Spark has no rolling median, so the trailing window is gathered into a bounded array
(at most ``window`` values) with ``collect_list`` over a row frame, sorted, and read at
its middle; the deviations from *that window's* median are sorted again for the MAD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import MAD_SCALE, with_rolling_robust_score
from bargrade.functions.ranking import with_global_rank

WINDOW, THRESHOLD, MIN_PERIODS = 63, 3.5, 20
SEVERE = 5.0


def add_rolling_outliers(df: DataFrame, value: str = "log_return", window: int = WINDOW,
                         threshold: float = THRESHOLD, min_periods: int = MIN_PERIODS,
                         partition=("ticker",), order=("date",)) -> DataFrame:
    """Add ``modified_z`` and ``is_outlier`` from each row's trailing window.

    The window holds this row and the ``window - 1`` before it; NULL values are dropped
    (infinities kept). Fewer than ``min_periods`` values, a MAD of 0 or NaN, or a NaN
    score give 0. A row whose own value is NULL takes the score of the window's latest
    non-null value.
    """
    if window <= 0 or threshold <= 0 or min_periods <= 0:
        raise ValueError("window, threshold and min_periods must be positive")
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(window - 1), 0)
    out = with_rolling_robust_score(df, value, w, min_periods, "modified_z")
    return out.withColumn("is_outlier", F.abs("modified_z") > F.lit(threshold))


def with_series_mad(df: DataFrame, value: str = "log_return") -> DataFrame:
    """Add each ticker's whole-series ``median_return`` and unscaled ``mad`` (0 without a value) to its rows."""
    series = Window.partitionBy("ticker")
    df = df.withColumn("_median", F.median(value).over(series))
    mad = F.median(F.abs(F.col(value) - F.col("_median"))).over(series)
    return df.withColumns({"median_return": F.coalesce("_median", F.lit(0.0)), "mad": F.coalesce(mad, F.lit(0.0))}).drop("_median")


def series_mad(df: DataFrame, value: str = "log_return") -> DataFrame:
    """Per ticker over the whole series: ``n``, ``median_return`` and the unscaled ``mad``."""
    return with_series_mad(df.select("ticker", value), value).groupBy("ticker").agg(
        F.count(value).cast("long").alias("n"), F.max("median_return").alias("median_return"), F.max("mad").alias("mad"))


def series_modified_z(df: DataFrame, value: str = "log_return") -> DataFrame:
    """Whole-series z per row: ``(x - median) / (1.4826 * mad)``; 0.0 on every row of a
    ticker whose MAD is 0 or NaN; otherwise NULL for a NULL value or a NaN result."""
    j = with_series_mad(df.select("ticker", "date", value), value)
    zero = (F.col("mad") == 0) | F.isnan("mad")
    z = F.try_divide(F.col(value) - F.col("median_return"), F.lit(MAD_SCALE) * F.col("mad"))
    return j.select("ticker", "date", value,
                    F.when(zero, F.lit(0.0)).when(F.isnan(z), F.lit(None)).otherwise(z).alias("z"))


def outlier_summary(clean: DataFrame) -> DataFrame:
    """Per ticker: ``n_outliers``, their dates ascending (empty, not NULL, when none),
    ``n_returns`` (non-null log returns, infinite ones included) and ``outlier_score``."""
    out = clean.groupBy("ticker").agg(
        F.count_if("is_outlier").cast("long").alias("n_outliers"),
        F.sort_array(F.collect_list(F.when(F.col("is_outlier"), F.col("date")))).alias("outlier_dates"),
        F.count("log_return").cast("long").alias("n_returns"),
    )
    return out.withColumn("outlier_score", 1 - F.col("n_outliers") / F.greatest(F.col("n_returns"), F.lit(1)))


def outlier_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("is_outlier")).select("ticker", "date", "log_return", "modified_z")


def outlier_events(clean: DataFrame, limit: int | None = None) -> DataFrame:
    """All outliers ranked by ``|modified_z|`` (ties: ticker, date), ``severe`` above 5.

    With a ``limit`` Spark plans a top-k and ranks only those ``limit`` rows.
    """
    rows = outlier_rows(clean)
    order = [F.abs("modified_z").desc(), F.col("ticker").asc(), F.col("date").asc()]
    if limit is not None:
        ranked = rows.orderBy(*order).limit(limit)
        ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        # A global window would gather every outlier in one task; rank distributedly.
        ranked = with_global_rank(rows, [-F.abs("modified_z"), F.col("ticker"), F.col("date")])
    return ranked.select("rank", "ticker", "date", "log_return", "modified_z",
                         (F.abs("modified_z") > F.lit(SEVERE)).alias("severe"))


def volume_outliers(bars: DataFrame, window: int = WINDOW, threshold: float = THRESHOLD,
                    min_periods: int = MIN_PERIODS) -> DataFrame:
    """Rolling robust score of log volume per ticker, over weekday bars with a volume of 0 or more.

    The window holds the bar's day and the ``window - 1`` weekdays before it. Days without a volume use up
    a place but add no value. The log of 0 is minus infinity, so a day without trading is a collapse.
    """
    bars = bars.where((F.weekday("date") < 5) & (F.col("volume") >= 0) & ~F.isnan("volume"))
    days = F.unix_date("date") + 3  # from a Monday
    bars = bars.select("ticker", "date", "volume", (F.floor(days / 7) * 5 + F.pmod(days, F.lit(7))).alias("_day"),
                       F.when(F.col("volume") > 0, F.log("volume")).otherwise(float("-inf")).alias("log_volume"))
    frame = Window.partitionBy("ticker").orderBy("_day").rangeBetween(-(window - 1), 0)
    out = with_rolling_robust_score(bars, "log_volume", frame, min_periods, "modified_z")
    out = out.withColumn("is_outlier", F.abs("modified_z") > threshold)
    direction = F.when(F.col("is_outlier"), F.when(F.col("modified_z") > 0, "spike").otherwise("collapse"))
    return out.select("ticker", "date", "volume", "log_volume", "modified_z", "is_outlier", direction.alias("direction"))
