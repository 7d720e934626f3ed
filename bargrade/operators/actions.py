"""Corporate actions: split and dividend adjustment, dividend anchors and event errors.

Catalyst has no range or as-of join, so both adjustments are written as one union of
bars and events per ticker, walked by window functions that all share one shuffle on
``ticker``:

1. Descending by date, bars before events on the same date: the running product of
   split ratios is each bar's split factor (splits strictly after the bar), and the
   last bar seen so far is each bar's next bar date.
2. Ascending, events before bars on the same date: the last bar so far is each event's
   anchor, the latest bar strictly before its ex-date, with its split-adjusted close.
3. Per anchor: dividends sharing an anchor telescope to one factor
   ``1 - sum(amounts) / anchor_close``, so no recursion is needed.
4. Descending again: the running product of anchor factors is each bar's dividend factor.

A daily series is bounded (about 26,000 bars a century), so a ticker partition is
always small enough for one task however skewed the number of tickers is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import nan_to_null
from bargrade.schemas import BAR_COLS, PRICE_COLS
from bargrade.sources.bars import ticker_key

BAR, SPLIT, DIVIDEND = 0, 1, 2
BARS_PER_TASK = 1 << 15


def distinct_events(splits: DataFrame | None, dividends: DataFrame | None) -> DataFrame:
    """Distinct ``(kind, ticker, date, value)`` events with ``n_copies``, NaN as NULL."""
    parts = []
    if splits is not None:
        parts.append(splits.select(
            F.lit(SPLIT).alias("k"), ticker_key("ticker").alias("ticker"),
            F.col("ex_date").alias("date"), nan_to_null(F.col("ratio").cast("double")).alias("value")))
    if dividends is not None:
        parts.append(dividends.select(
            F.lit(DIVIDEND).alias("k"), ticker_key("ticker").alias("ticker"),
            F.col("ex_date").alias("date"), nan_to_null(F.col("amount").cast("double")).alias("value")))
    if not parts:
        raise ValueError("no events given")
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    return ev.groupBy("k", "ticker", "date", "value").agg(F.count("*").cast("long").alias("n_copies"))


class Adjustment:
    """Bars and events of each ticker walked once; exposes the adjusted bars, the
    dividend anchors and the events that cannot be applied.

    ``n_bars``, about how many bars there are, sets the number of tasks. Every later window sorts
    what one task holds, so a task's memory stays the same however many tickers there are.
    """

    def __init__(self, bars: DataFrame, splits: DataFrame | None, dividends: DataFrame | None,
                 n_bars: int | None = None):
        self.with_dividends = dividends is not None
        bar_rows = bars.select(
            "ticker", "date", F.lit(BAR).alias("k"), *BAR_COLS,
            F.lit(None).cast("double").alias("value"), F.lit(None).cast("long").alias("n_copies"))
        rows = bar_rows
        if splits is not None or dividends is not None:
            ev = distinct_events(splits, dividends).select(
                "ticker", "date", "k", *[F.lit(None).cast("double").alias(c) for c in BAR_COLS],
                "value", "n_copies")
            rows = bar_rows.unionByName(ev)
        if n_bars is not None:
            rows = rows.repartition(n_bars // BARS_PER_TASK + 1, "ticker")
        self.frame = self._walk(rows)

    def _walk(self, rows: DataFrame) -> DataFrame:
        is_bar = F.col("k") == BAR
        desc = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("k").asc())
        asc = Window.partitionBy("ticker").orderBy(F.col("date").asc(), F.col("k").desc())
        upto = (Window.unboundedPreceding, Window.currentRow)
        good_split = (F.col("k") == SPLIT) & (F.col("value") > 0)
        s1 = rows.select(
            "*",
            F.product(F.when(good_split, F.col("value")).otherwise(F.lit(1.0)))
            .over(desc.rowsBetween(*upto)).alias("split_factor"),
            F.last(F.when(is_bar, F.col("date")), ignorenulls=True)
            .over(desc.rowsBetween(Window.unboundedPreceding, -1)).alias("next_date"),
        )
        if not self.with_dividends:
            return s1.withColumn("dividend_factor", F.lit(1.0))
        s2 = s1.withColumn(
            "anchor",
            F.last(F.when(is_bar, F.struct(F.col("date").alias("date"),
                                           (F.col("close") / F.col("split_factor")).alias("close"))),
                   ignorenulls=True).over(asc.rowsBetween(*upto)),
        )
        is_div = (F.col("k") == DIVIDEND) & F.col("value").isNotNull() & F.col("anchor").isNotNull()
        grp = Window.partitionBy("ticker", F.col("anchor.date"))
        key = F.struct("date", "value")
        s3 = s2.select(
            "*",
            F.sum(F.when(is_div, F.col("value"))).over(grp).alias("anchor_total"),
            F.count(F.when(is_div, F.lit(1))).over(grp).alias("anchor_n"),
            (is_div & (key == F.min(F.when(is_div, key)).over(grp))).alias("anchor_first"),
        )
        c = F.col("anchor.close")
        valid = F.coalesce((c > 0) & (F.col("anchor_total") < c), F.lit(False))
        s4 = s3.withColumn("anchor_valid", is_div & valid).withColumn(
            "anchor_factor", F.when(F.col("anchor_valid"), 1 - F.col("anchor_total") / c))
        return s4.withColumn(
            "dividend_factor",
            F.product(F.when(F.col("anchor_first") & F.col("anchor_valid"), F.col("anchor_factor"))
                      .otherwise(F.lit(1.0))).over(desc.rowsBetween(*upto)),
        )

    def bars(self, keep_next_date: bool = False) -> DataFrame:
        """Split- then dividend-adjusted bars with ``split_factor`` and ``dividend_factor``."""
        f, g = F.col("split_factor"), F.col("dividend_factor")
        cols = [((F.col(p) / f) * g).alias(p) for p in PRICE_COLS]
        extra = ["next_date"] if keep_next_date else []
        return self.frame.where(F.col("k") == BAR).select(
            "ticker", "date", *cols, (F.col("volume") * f).alias("volume"),
            "split_factor", "dividend_factor", *extra)

    def split_adjusted(self) -> DataFrame:
        f = F.col("split_factor")
        return self.frame.where(F.col("k") == BAR).select(
            "ticker", "date", *[(F.col(p) / f).alias(p) for p in PRICE_COLS],
            (F.col("volume") * f).alias("volume"), "split_factor")

    def dividend_anchors(self) -> DataFrame:
        """One row per ``(ticker, anchor_date)`` holding at least one dividend."""
        return self.frame.where(F.col("anchor_first")).select(
            "ticker", F.col("anchor.date").alias("anchor_date"),
            F.col("anchor.close").alias("anchor_close"),
            F.col("anchor_total").alias("total_amount"),
            F.col("anchor_n").cast("long").alias("n_dividends"),
            F.col("anchor_factor").alias("factor"),
            F.col("anchor_valid").alias("valid"))

    def event_errors(self) -> DataFrame:
        """Events that cannot be applied, or arrived more than once, with the first reason."""
        k, v = F.col("k"), F.col("value")
        has_anchor = F.col("anchor").isNotNull() if self.with_dividends else F.lit(None)
        frame = self.frame
        if not self.with_dividends:
            # Without dividends the walk has no anchor column; find prior bars the same way.
            asc = Window.partitionBy("ticker").orderBy(F.col("date").asc(), F.col("k").desc())
            frame = frame.withColumn("anchor", F.last(F.when(k == BAR, F.struct("date")), ignorenulls=True)
                                     .over(asc.rowsBetween(Window.unboundedPreceding, 0)))
            has_anchor = F.col("anchor").isNotNull()
        c = F.col("anchor.close") if self.with_dividends else F.lit(None).cast("double")
        is_div = k == DIVIDEND
        reason = (
            F.when(v.isNull(), "null_value")
            .when((k == SPLIT) & (v <= 0), "nonpositive_ratio")
            .when(~has_anchor, "no_prior_bar")
            .when(is_div & c.isNull(), "prior_close_missing")
            .when(is_div & (c <= 0), "prior_close_not_positive")
            .when(is_div & (F.col("anchor_total") >= c), "amount_not_below_close")
            .when(F.col("n_copies") > 1, "repeated")
        ) if self.with_dividends else (
            F.when(v.isNull(), "null_value")
            .when((k == SPLIT) & (v <= 0), "nonpositive_ratio")
            .when(~has_anchor, "no_prior_bar")
            .when(F.col("n_copies") > 1, "repeated")
        )
        kind = F.when(k == SPLIT, "split").otherwise("dividend")
        return frame.where(k != BAR).select(
            kind.alias("kind"), "ticker", F.col("date").alias("ex_date"), F.col("value"),
            "n_copies", reason.alias("reason")).where(F.col("reason").isNotNull())
