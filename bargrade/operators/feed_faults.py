"""Faults that show only beside other tables: series that stop too early, and splits nobody recorded."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import sorted_median
from bargrade.operators.actions import distinct_events
from bargrade.operators.vendors import stacked
from bargrade.sources.bars import ticker_key

DAYS_TO_REACH = 5  # a series reaches a day that is fewer days after its last bar
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 10, 20)  # usual ones; their inverses count too
BARS_A_SIDE = 5


def series_ends(bars: DataFrame, others: list[DataFrame], instruments: DataFrame, coupons: DataFrame,
                as_of: dt.date) -> DataFrame:
    """When each ticker's bars stop, and why: the first ``reason`` that applies of ``no_bars``, ``current``,
    ``delisted``, ``matured``, ``feed_lost`` (another feed goes on) and ``unexplained``.

    ``bars`` has one row per ticker and day, ``others`` are further feeds. Bars after ``as_of`` don't count.
    """
    until = F.col("date") <= F.lit(as_of)
    listed = instruments.select(ticker_key("ticker").alias("ticker"), "asset_class", "listed_on", "delisted_on")
    outside = (F.col("date") < F.col("listed_on")) | (F.col("date") > F.col("delisted_on"))
    own = bars.where(until).select("ticker", "date").join(listed, "ticker", "full").groupBy("ticker").agg(
        F.max("asset_class").alias("asset_class"), F.max("delisted_on").alias("delisted_on"),
        F.min("date").alias("first_bar"), F.max("date").alias("last_bar"), F.count_if(outside).alias("n_outside"))
    elsewhere = (reduce(DataFrame.unionByName, [o.select("ticker", "date") for o in others])
                 .where(until).groupBy("ticker").agg(F.max("date").alias("other_last_bar")))
    matured = coupons.groupBy(ticker_key("ticker").alias("ticker")).agg(F.max("maturity_date").alias("maturity_date"))

    def reaches(day):
        return F.date_diff(day, "last_bar") < DAYS_TO_REACH

    def ended(day: str):
        return (F.col(day) <= F.lit(as_of)) & reaches(F.col(day))

    reason = (F.when(F.col("last_bar").isNull(), "no_bars").when(reaches(F.lit(as_of)), "current")
              .when(ended("delisted_on"), "delisted").when(ended("maturity_date"), "matured")
              .when(F.col("other_last_bar") > F.col("last_bar"), "feed_lost").otherwise("unexplained"))
    return own.join(elsewhere, "ticker", "left").join(matured, "ticker", "left").select(
        "ticker", "asset_class", "first_bar", "last_bar", "other_last_bar", "n_outside", reason.alias("reason"))


def unrecorded_splits(bars: DataFrame, others: dict[str, DataFrame], splits: DataFrame, jump_tolerance: float = 0.1,
                      level_tolerance: float = 0.2) -> DataFrame:
    """Lasting jumps between two consecutive bars that are near a usual split ratio without a valid split there.

    ``level`` compares the medians of the bars on both sides, so that an error of one day is no split. Tolerances
    are differences of logarithms. ``n_confirming`` counts the ``others`` (feeds by name) with the same jump, and
    ``unusable_event`` tells whether a split without a positive ratio is recorded there.
    """
    series = Window.partitionBy("ticker").orderBy("date")

    def median(first: int, last: int):
        return sorted_median(F.sort_array(F.collect_list("close").over(series.rowsBetween(first, last))))

    def apart(value, ratio):
        return F.abs(F.log(value / ratio))

    trading = bars.where((F.weekday("date") < 5) & (F.col("open") > 0) & (F.col("close") > 0))
    ratios = F.array(*[F.lit(float(r)) for r in SPLIT_RATIOS], *[F.lit(1 / r) for r in SPLIT_RATIOS])
    nearest = F.array_min(F.transform(ratios, lambda r: F.struct(apart(F.col("observed"), r).alias("apart"), r.alias("ratio"))))
    jumps = (trading.select("ticker", F.lag("date").over(series).alias("before_date"), F.col("date").alias("after_date"),
                            (F.lag("close").over(series) / F.col("open")).alias("observed"),
                            (median(-BARS_A_SIDE, -1) / median(0, BARS_A_SIDE - 1)).alias("level"))
             .withColumn("near", nearest)
             .where((F.col("near.apart") <= jump_tolerance) & (apart(F.col("level"), F.col("near.ratio")) <= level_tolerance))
             .select("ticker", "before_date", "after_date", "observed", F.col("near.ratio").alias("ratio"), "level"))

    # A ticker has few splits, so they travel as one list.
    events = distinct_events(splits, None).groupBy("ticker").agg(F.collect_list(
        F.struct("date", F.coalesce(F.col("value") > 0, F.lit(False)).alias("valid"))).alias("events"))
    between = F.filter("events", lambda e: (e["date"] > F.col("before_date")) & (e["date"] <= F.col("after_date")))
    events_there = F.coalesce(between, F.expr("CAST(array() AS array<struct<date:date,valid:boolean>>)"))
    found = (jumps.join(events, "ticker", "left").withColumn("events", events_there)
             .where(~F.exists("events", lambda e: e["valid"]))
             .withColumn("unusable_event", F.size("events") > 0).drop("events"))

    closes = stacked(others).where(F.col("close") > 0).select("feed", "ticker", "date", "close")
    sides = found.withColumn("date", F.explode(F.array("before_date", "after_date"))).join(closes, ["ticker", "date"], "left")

    def close(feed: str, day: str):
        return F.max(F.when((F.col("feed") == feed) & (F.col("date") == F.col(day)), F.col("close")))

    confirming = sum((F.coalesce(apart(close(f, "before_date") / close(f, "after_date"), F.col("ratio")) <= jump_tolerance,
                                 F.lit(False)).cast("int") for f in others), F.lit(0))
    return sides.groupBy(*found.columns).agg(confirming.alias("n_confirming")).select(
        "ticker", "before_date", "after_date", "observed", "ratio", "level", "n_confirming", "unusable_event")
