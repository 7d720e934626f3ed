"""Several vendors' daily bars side by side: one agreed bar table, and splits already in a feed's prices.

``feeds`` maps a feed's name to its ``ticker, date, open, high, low, close, volume``, the most trusted
feed first, with one row per ticker and day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import sorted_median
from bargrade.operators.actions import SPLIT, distinct_events
from bargrade.operators.reconcile import PRICE_THRESHOLD, VOLUME_THRESHOLD
from bargrade.schemas import BAR_COLS

TOLERANCE = 1e-9


def stacked(feeds: dict[str, DataFrame]) -> DataFrame:
    """All feeds' bars in one table, with the name of their ``feed``."""
    return reduce(DataFrame.unionByName, (
        bars.select(F.lit(name).alias("feed"), "ticker", "date", *BAR_COLS) for name, bars in feeds.items()))


def _departs(value: Column, trusted: Column, threshold: float) -> Column:
    """Whether a value is further from the trusted one than the threshold allows; from 0, any other value is."""
    far = F.abs(value - trusted) / F.abs(trusted) - threshold > TOLERANCE
    return (value != trusted) & F.when(trusted == 0, True).otherwise(far)


def decide(feeds: dict[str, DataFrame], price_threshold: float = PRICE_THRESHOLD,
           volume_threshold: float = VOLUME_THRESHOLD) -> DataFrame:
    """Per ticker and day of any feed: ``n_sources``, and per field a decision.

    A decision holds each feed's value, whether any departs from the trusted one (the first that is not
    missing), and the ``chosen`` value: the trusted one, or the median where the feeds disagree. The feeds
    are stacked and grouped once, so there is one shuffle however many feeds there are.
    """
    rows = stacked(feeds).groupBy("ticker", "date").agg(
        *[F.max(F.when(F.col("feed") == name, F.struct(*BAR_COLS))).alias(f"from_{name}") for name in feeds])
    n_sources = sum((F.col(f"from_{name}").isNotNull().cast("int") for name in feeds), F.lit(0))
    values = [F.struct(*[F.col(f"from_{name}.{c}").alias(name) for name in feeds]).alias(c) for c in BAR_COLS]
    rows = rows.select("ticker", "date", n_sources.alias("n_sources"), *values)
    decisions = []
    for c in BAR_COLS:
        each = [F.col(f"{c}.{name}") for name in feeds]
        trusted = F.coalesce(*each)
        threshold = volume_threshold if c == "volume" else price_threshold
        flagged = reduce(Column.__or__, (F.coalesce(_departs(v, trusted, threshold), F.lit(False)) for v in each))
        median = sorted_median(F.sort_array(F.array_compact(F.array(*each))))
        decisions.append(F.struct(F.col(c).alias("values"), flagged.alias("flagged"),
                                  F.when(flagged, median).otherwise(trusted).alias("chosen")).alias(c))
    return rows.select("ticker", "date", "n_sources", *decisions)


def consensus_bars(decided: DataFrame) -> DataFrame:
    """One bar per ticker and day from :func:`decide`, with the names of the fields the feeds disagreed on."""
    flagged = F.array_compact(F.array(*[F.when(F.col(f"{c}.flagged"), F.lit(c)) for c in BAR_COLS]))
    return decided.select("ticker", "date", *[F.col(f"{c}.chosen").alias(c) for c in BAR_COLS], "n_sources",
                          flagged.alias("flagged_fields"))


def disagreements(decided: DataFrame) -> DataFrame:
    """One row per flagged field of :func:`decide`: every feed's value and the chosen one."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("decision")) for c in BAR_COLS])
    return decided.select("ticker", "date", F.inline(cells)).where("decision.flagged").select(
        "ticker", "date", "field", "decision.values.*", "decision.chosen")


def split_evidence(feeds: dict[str, DataFrame], splits: DataFrame) -> DataFrame:
    """Whether each feed's prices jump at each recorded split of a ticker it holds.

    ``in_prices`` means that they do, so the feed still needs adjusting; ``not_in_prices`` that it comes
    adjusted already. The jump is measured from the last positive close before the split to the first
    positive open from its date on, and judged against all splits between these two bars together.
    Bars and splits are walked in date order in one table, without a range join.
    """
    valid = distinct_events(splits, None).where((F.col("k") == SPLIT) & (F.col("value") > 0))
    marks = valid.select(F.explode(F.array(*[F.lit(name) for name in feeds])).alias("feed"), "ticker", "date",
                         F.col("value").alias("ratio"))
    rows = stacked(feeds).select("feed", "ticker", "date", "open", "close").unionByName(marks, allowMissingColumns=True)
    series = Window.partitionBy("feed", "ticker")
    is_bar = F.col("ratio").isNull()
    so_far = (Window.unboundedPreceding, Window.currentRow)
    # On a split's own date its bar comes after it, so the backward walk meets the bar first.
    forward = series.orderBy("date", is_bar).rowsBetween(*so_far)
    backward = series.orderBy(F.desc("date"), is_bar.desc()).rowsBetween(*so_far)
    before = F.when(is_bar & (F.col("close") > 0), F.struct("date", F.col("close").alias("price")))
    after = F.when(is_bar & (F.col("open") > 0), F.struct("date", F.col("open").alias("price")))
    rows = rows.select(
        "*", F.last(before, ignorenulls=True).over(forward).alias("before"),
        F.last(after, ignorenulls=True).over(backward).alias("after"),
        F.max(is_bar).over(series).alias("in_feed"),
        F.collect_list(F.when(~is_bar, F.struct("date", "ratio"))).over(series).alias("splits"))
    between = F.filter("splits", lambda s: (s["date"] > F.col("before.date")) & (s["date"] <= F.col("after.date")))
    product = F.aggregate(between, F.lit(1.0), lambda total, s: total * s["ratio"])
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    found = rows.where(~is_bar & F.col("in_feed")).select(
        "feed", "ticker", F.col("date").alias("ex_date"), "ratio",
        F.col("before.date").alias("before_date"), F.col("before.price").alias("before_close"),
        F.col("after.date").alias("after_date"), F.col("after.price").alias("after_open"),
        F.when(both, product).alias("expected"),
        (F.col("before.price") / F.col("after.price")).alias("observed"))
    jumps = F.abs(F.log(F.col("observed") / F.col("expected"))) < F.abs(F.log("observed"))
    verdict = (F.when(F.col("expected").isNull() | (F.col("expected") == 1), "unclear")
               .when(jumps, "in_prices").otherwise("not_in_prices"))
    return found.withColumn("verdict", verdict)
