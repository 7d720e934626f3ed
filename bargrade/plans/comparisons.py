"""The daily plan run on several versions of the bars at once, to compare what comes out.

The versions share one pass: each series is keyed by its ticker and version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.operators.score import COMPONENTS
from bargrade.operators.vendors import stacked
from bargrade.plans.daily import DailyRun
from bargrade.plans.jobs import for_each, keyed, split_key
from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import by_ticker_day, standardize_rows, version_order

TOLERANCE = 1e-9
TIE = 1e-12


def cross_vendor_scorecard(feeds: dict[str, DataFrame], splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Each feed's quality scores side by side per ticker, and the component in which the feeds differ most.

    Every feed is adjusted, aligned and scored on its own bars. Columns end in the feed's name (lower case).
    """
    run = DailyRun(bars=keyed(stacked(feeds), F.col("feed")).drop("feed"), splits=for_each(splits, feeds),
                   dividends=for_each(dividends, feeds))
    scores = F.struct(*COMPONENTS, "overall", "grade")
    cards = split_key(run.scorecard, "feed").groupBy("ticker").agg(
        F.count("*").alias("n_feeds"), *[F.max(F.when(F.col("feed") == name, scores)).alias(name) for name in feeds])

    def spread(component: str) -> Column:
        values = F.array(*[F.col(f"{name}.{component}") for name in feeds])
        return F.array_max(values) - F.array_min(values)

    spreads = F.array(*[F.struct(F.lit(c).alias("component"), spread(c).alias("spread")) for c in COMPONENTS])
    cards = cards.withColumn("spreads", F.when(F.col("n_feeds") > 1, spreads))
    near_widest = F.filter("spreads", lambda s: s["spread"] > F.array_max("spreads.spread") - TIE)
    return cards.withColumn("widest", F.get(near_widest, 0)).select(
        "ticker", *[F.col(f"{name}.{c}").alias(f"{c}_{name}") for name in feeds for c in (*COMPONENTS, "overall", "grade")],
        F.col("widest.component").alias("widest_component"), F.col("widest.spread").alias("widest_spread"))


def _differs(a: Column, b: Column) -> Column:
    far = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & F.coalesce(far, F.lit(True))


def rows_differ(a: str, b: str) -> Column:
    """Whether two structs of a clean row differ in a price, the volume or the outlier flag, beyond rounding."""
    out = F.col(f"{a}.is_outlier") != F.col(f"{b}.is_outlier")
    for c in BAR_COLS:
        out = out | _differs(F.col(f"{a}.{c}"), F.col(f"{b}.{c}"))
    return out


def restatement_impact(raw: DataFrame, splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Clean rows that differ between the bars as first delivered and as last restated.

    One restated bar can change other days through filling, dividend factors and the rolling window.
    ``restated`` tells whether the day's own bar was delivered at more than one time.
    """
    n_rows = raw.count()
    rows = by_ticker_day(standardize_rows(raw), n_rows)
    bar = F.struct(*BAR_COLS)
    versions = rows.groupBy("ticker", "date").agg(
        F.max_by(bar, version_order(-F.unix_micros("received_at"))).alias("original"),
        F.max_by(bar, version_order()).alias("current"))
    names = ("original", "current")
    both = versions.select("ticker", "date", F.inline(F.array(*[
        F.struct(F.lit(v).alias("version"), *[F.col(f"{v}.{c}").alias(c) for c in BAR_COLS]) for v in names])))
    run = DailyRun(bars=keyed(both, F.col("version")).drop("version"), splits=for_each(splits, names),
                   dividends=for_each(dividends, names), n_bars=n_rows * len(names))
    values = F.struct(*BAR_COLS, "is_outlier")
    days = by_ticker_day(split_key(run.clean_bars, "version"), n_rows * len(names)).groupBy("ticker", "date").agg(
        *[F.max(F.when(F.col("version") == v, values)).alias(v) for v in names])
    restated = rows.groupBy("ticker", "date").agg((F.min("received_at") < F.max("received_at")).alias("restated"))
    return days.where(rows_differ("original", "current")).join(restated.where("restated"), ["ticker", "date"], "left").select(
        "ticker", "date", F.coalesce("restated", F.lit(False)).alias("restated"),
        *[F.col(f"{v}.close").alias(f"{v}_close") for v in names],
        *[F.col(f"{v}.is_outlier").alias(f"{v}_is_outlier") for v in names])
