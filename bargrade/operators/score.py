"""Quality scores, grades, health labels and the cross-ticker summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargrade.functions.columns import clamp01
from bargrade.operators.validate import validity_rate

COMPONENTS = ("validity", "completeness", "outlier_score")
GRADES = ("A", "B", "C", "F")
ALERT_LABEL = "ALERT - DO NOT USE"


def grade(overall: F.Column) -> F.Column:
    """A at 0.99 or more, B at 0.95, C at 0.90, otherwise F (there is no D)."""
    return (F.when(overall >= 0.99, "A").when(overall >= 0.95, "B")
            .when(overall >= 0.90, "C").otherwise("F"))


def status(overall: F.Column) -> F.Column:
    return F.when(overall >= 0.95, "HEALTHY").when(overall >= 0.90, "WARNING").otherwise(ALERT_LABEL)


def with_grade(df: DataFrame) -> DataFrame:
    """Clamp the three components in place to [0, 1] (NULL and NaN as 0), and add
    ``overall`` (their product in that order, unrounded) and ``grade``."""
    c = df.withColumns({k: clamp01(k) for k in COMPONENTS})
    overall = F.col("validity") * F.col("completeness") * F.col("outlier_score")
    return c.withColumn("overall", overall).withColumn("grade", grade(F.col("overall")))


def raw_components(n_rows: F.Column, n_violations: F.Column, n_aligned: F.Column, n_filled_rows: F.Column,
                   n_returns: F.Column, n_outliers: F.Column) -> list[F.Column]:
    """The three components from a ticker's counts, before clamping."""
    return [validity_rate(n_rows, n_violations).alias("validity"),
            (1 - n_filled_rows / F.greatest(n_aligned, F.lit(1))).alias("completeness"),
            (1 - n_outliers / F.greatest(n_returns, F.lit(1))).alias("outlier_score")]


def quality_grade(components: DataFrame) -> DataFrame:
    return with_grade(components).select("ticker", *COMPONENTS, "overall", "grade")


def health_status(scores: DataFrame) -> DataFrame:
    return scores.select("ticker", "overall", status(F.col("overall")).alias("status"))


def quality_alerts(scorecard: DataFrame) -> DataFrame:
    """Tickers under 0.95: 'alert' under 0.90, else 'warning', with the weakest component
    (ties go to validity, then completeness)."""
    parts = F.array(*[F.struct(F.col(k).alias("v"), F.lit(i).alias("i"), F.lit(k).alias("name"))
                      for i, k in enumerate(COMPONENTS)])
    weakest = F.array_min(parts)
    return scorecard.where(F.col("overall") < 0.95).select(
        "ticker", "overall",
        F.when(F.col("overall") < 0.90, "alert").otherwise("warning").alias("level"),
        weakest["name"].alias("weakest"), weakest["v"].alias("weakest_value"))


def score_components(scorecard: DataFrame) -> DataFrame:
    """One row per ticker and component, labelled in title case ('Outlier Score')."""
    long = scorecard.select("ticker", *COMPONENTS).unpivot(
        "ticker", list(COMPONENTS), "component", "value")
    return long.select("ticker", F.initcap(F.replace("component", F.lit("_"), F.lit(" "))).alias("component"), "value")


def grade_counts(scorecard: DataFrame) -> DataFrame:
    """Exactly one row over all tickers: totals per grade (zeros kept) and under 0.90."""
    return scorecard.agg(
        F.count("*").cast("long").alias("n_tickers"),
        *[F.count_if(F.col("grade") == g).cast("long").alias(f"n_{g.lower()}") for g in GRADES],
        F.count_if(F.col("overall") < 0.90).cast("long").alias("n_below_090"),
    )
