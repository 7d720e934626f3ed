"""Distribution profiles of the clean series: descriptive statistics, histograms,
fitted normal densities and excess kurtosis.

Every statistic is a per-ticker aggregate over finite values, so each is one hash
aggregate with map-side partial combining. Exact quartiles use ``percentile`` (all of a
ticker's values in one buffer, bounded by the length of a daily series); the approximate
variant uses ``percentile_approx`` sketches, whose size is fixed by the accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import finite_or_null, is_finite

MEASURES = ("close", "simple_return", "log_return", "realized_vol_20d", "realized_vol_60d")
N_BINS = 40
N_POINTS = 200
QUARTILES = (0.25, 0.5, 0.75)


def _long_finite(clean: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per (ticker, measure, finite value)."""
    present = [m for m in measures if m in clean.columns]
    stack = clean.select("ticker", *[finite_or_null(m).alias(m) for m in present]).unpivot(
        "ticker", present, "measure", "x")
    return stack.where(F.col("x").isNotNull())


def _stats(long: DataFrame, quartiles: F.Column) -> DataFrame:
    out = long.groupBy("ticker", "measure").agg(
        F.count("x").cast("long").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), quartiles.alias("q"),
        F.max("x").alias("max"))
    return out.select(
        "ticker", "measure", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def summary_stats(clean: DataFrame, measures=MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max of
    each measure's finite values, per ticker and measure with at least one."""
    q = F.percentile("x", F.array(*[F.lit(v) for v in QUARTILES]))
    return _stats(_long_finite(clean, measures), q)


def summary_stats_approx(clean: DataFrame, measures=MEASURES, accuracy: int = 10000) -> DataFrame:
    """As :func:`summary_stats` with sketch quartiles: each is an input value whose rank
    is within ``count / accuracy`` of the exact one; the other statistics are exact."""
    q = F.percentile_approx("x", [*QUARTILES], accuracy)
    return _stats(_long_finite(clean, measures), q)


def _finite_returns(clean: DataFrame, value: str) -> DataFrame:
    return clean.where(is_finite(value)).select("ticker", F.col(value).alias("x"))


def _moments() -> dict[str, F.Column]:
    """Aggregates of a ticker's finite values ``x``."""
    return {"n": F.count("x"), "mean": F.avg("x"), "sd": F.stddev_samp("x"), "m2": F.var_pop("x"),
            "g2": F.kurtosis("x"), "lo": F.min("x"), "hi": F.max("x")}


def _with_kurtosis(moments: DataFrame) -> DataFrame:
    n, g2 = F.col("n"), F.col("g2")
    corrected = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return moments.withColumn("kurtosis", F.when((n > 3) & (F.col("m2") > 0), corrected))


def return_moments(clean: DataFrame, value: str = "log_return") -> DataFrame:
    """Per ticker with finite values: n, mean, sample deviation, min, max, excess kurtosis
    (bias-corrected when n > 3 and the variance is positive)."""
    return _with_kurtosis(_finite_returns(clean, value).groupBy("ticker").agg(*[c.alias(k) for k, c in _moments().items()]))


def excess_kurtosis(clean: DataFrame, value: str = "log_return") -> DataFrame:
    """One row per ticker of ``clean``: n finite values and the bias-corrected excess
    kurtosis (NULL when n <= 3 or the variance is 0)."""
    tickers = clean.select("ticker").distinct()
    mom = return_moments(clean, value).select("ticker", "n", "kurtosis")
    return tickers.join(mom, "ticker", "left").select(
        "ticker", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "kurtosis")


def _bin_edges(values: DataFrame) -> DataFrame:
    """For values with their ticker's moments: histogram range (a constant series spans its value +- 0.5) and width."""
    same = F.col("lo") == F.col("hi")
    return values.select(
        "ticker", "x", "n", "mean", "sd", "kurtosis",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("blo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("bhi"),
    ).withColumn("w", (F.col("bhi") - F.col("blo")) / N_BINS)


def return_histogram(clean: DataFrame, value: str = "log_return") -> DataFrame:
    """Per ticker, 40 equal bins from min to max of the finite values (the last
    bin includes the maximum), empty bins included, with density ``count / (n * w)``.

    Each value carries its ticker's moments, so the series is computed once.
    """
    series = Window.partitionBy("ticker")
    x = _finite_returns(clean, value)
    x = x.select("*", *[c.over(series).alias(k) for k, c in _moments().items()])
    edges = _bin_edges(_with_kurtosis(x))
    b = F.least(F.greatest(F.floor((F.col("x") - F.col("blo")) / F.col("w")) + 1, F.lit(1)), F.lit(N_BINS))
    shape = ("n", "mean", "sd", "kurtosis", "blo", "w")
    counts = edges.groupBy("ticker", b.cast("int").alias("bin")).agg(
        F.count("*").alias("count"), F.first(F.struct(*shape)).alias("shape"))
    per_ticker = counts.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"), F.first("shape").alias("shape"))
    out = per_ticker.select("ticker", "shape.*", "counts", F.explode(F.sequence(F.lit(1), F.lit(N_BINS))).alias("bin"))
    out = out.withColumn("count", F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)).cast("long"))
    return out.select(
        "ticker", "bin",
        (F.col("blo") + (F.col("bin") - 1) * F.col("w")).alias("lo_edge"),
        (F.col("blo") + F.col("bin") * F.col("w")).alias("hi_edge"),
        "count", (F.col("count") / (F.col("n") * F.col("w"))).alias("density"),
        "mean", "sd", "n", "kurtosis")


def normal_density(x: F.Column, mean: F.Column, sd: F.Column) -> F.Column:
    return F.exp(-((x - mean) ** 2) / (2 * sd * sd)) / (sd * F.lit(math.sqrt(2 * math.pi)))


def normal_fit(clean: DataFrame, value: str = "log_return", points: int = N_POINTS) -> DataFrame:
    """Fitted normal density at ``points`` evenly spaced values from min to max (end
    points included), for tickers with n > 1 and a positive sample deviation."""
    mom = return_moments(clean, value).where((F.col("n") > 1) & (F.col("sd") > 0))
    grid = mom.select("ticker", "mean", "sd", "lo", "hi",
                      F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    xk = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)
    return grid.select("ticker", F.col("k").cast("int"), xk.alias("x"),
                       normal_density(xk, F.col("mean"), F.col("sd")).alias("density"))


def fat_tail_comparison(clean: DataFrame, tickers: list[str] | None = None,
                        value: str = "log_return") -> DataFrame:
    """Histogram rows of the chosen tickers beside the fitted normal density at each
    bin's midpoint and the ticker's excess kurtosis."""
    if tickers is not None:
        wanted = sorted({t.strip().upper() for t in tickers})
        clean = clean.where(F.col("ticker").isin(wanted))
    h = return_histogram(clean, value)
    mid = (F.col("lo_edge") + F.col("hi_edge")) / 2
    fit_ok = (F.col("n") > 1) & (F.col("sd") > 0)
    return h.select("ticker", "bin", "count", "density",
                    F.when(fit_ok, normal_density(mid, F.col("mean"), F.col("sd"))).alias("normal_density"),
                    "kurtosis")
