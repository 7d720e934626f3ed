"""Quote-tick checks, minute bars and tick-to-bar reconciliation.

Tick activity is heavily skewed: one ticker can hold a large share of all ticks, so no
operator here puts a whole ticker's series into one task. ``seq`` is a global arrival
sequence, so fixed seq ranges ("blocks") cut every ticker's series into bounded,
contiguous pieces. Order-dependent state (a running position, a running maximum, the
start of a run of identical quotes) is computed inside each ``(ticker, block)`` piece
and stitched across pieces through a small per-block summary table scanned in block
order: that table has one row per ticker and block, not per tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import false_if_null, is_finite, utc_date, utc_minute, utc_seconds_of_day
from bargrade.operators.score import grade

# Target ticks per block: about the most ticks one window partition should hold.
ROWS_PER_BLOCK = 1 << 20
# Ticks of all tickers in a block whose pieces are only numbered.
ROWS_PER_PIECE = 1 << 22

REGULAR = ("14:30", "21:00")
SESSIONS = (("pre", "09:00", "14:30"), ("regular", "14:30", "21:00"), ("post", "21:00", "01:00"))
STALE_SECONDS = 60


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Repeated deliveries (same ``seq``, identical rows) collapsed to one row.

    An aggregate on ``seq`` alone: seq values are unique per tick, so the shuffle is
    even however skewed the tickers are.
    """
    return ticks.dropDuplicates(["seq"])


def block_width(df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Width in seq values of a block holding about ``rows_per_block`` ticks on average.

    Seq values are sparse, so the width is sized from the data: one aggregate of the
    seq range and the row count (three numbers reach the driver).
    """
    lo, hi, n = df.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    if not n:
        return 1
    return max(1, int((hi - lo + 1) * rows_per_block // n) + 1)


def with_block(df: DataFrame, width: int | None = None) -> DataFrame:
    """Add ``_blk``, the fixed seq range a tick falls in (``width`` sized from the data
    when not given). Blocks are contiguous in arrival order."""
    w = block_width(df) if width is None else width
    return df.withColumn("_blk", F.floor(F.col("seq") / F.lit(w)))


def _in_block(order: str = "seq") -> Window:
    return Window.partitionBy("ticker", "_blk").orderBy(order)


def _across_blocks() -> Window:
    return Window.partitionBy("ticker").orderBy("_blk")


def tick_positions(ticks: DataFrame, block: int | None = None) -> DataFrame:
    """Distinct ticks with ``pos``: rank by ``seq`` within the ticker, from 1.

    Rank within the ``(ticker, block)`` piece plus the tick count of the ticker's
    earlier blocks.
    """
    # Repeats lie beside each other in a piece, so they are dropped there and need no shuffle of their own.
    t = with_block(ticks, block_width(ticks, ROWS_PER_PIECE) if block is None else block)
    sizes = t.select("ticker", "_blk", "seq").distinct().groupBy("ticker", "_blk").agg(F.count("*").alias("_n"))
    t = t.select("*", F.dense_rank().over(_in_block()).alias("_local"),
                 F.lag("seq").over(_in_block()).eqNullSafe(F.col("seq")).alias("_repeat")).where(~F.col("_repeat"))
    before = _across_blocks().rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("ticker", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = t.join(offsets, ["ticker", "_blk"])
    return out.withColumn("pos", (F.col("_off") + F.col("_local")).cast("long")).drop("_blk", "_local", "_off", "_repeat")


def tick_load(ticks: DataFrame, block: int | None = None) -> DataFrame:
    """One row per distinct tick, all source columns unchanged, with ``pos``."""
    return tick_positions(ticks, block).select(
        "seq", "pos", "ticker", "event_time", "bid", "ask", "last", "size", "venue", "condition")


def in_session(ts: Column, start: str, end: str) -> Column:
    """``ts`` (UTC) falls in ``[start, end)`` by time of day; wraps past midnight."""
    minutes = F.floor(utc_seconds_of_day(ts) / 60)
    s = int(start[:2]) * 60 + int(start[3:])
    e = int(end[:2]) * 60 + int(end[3:])
    if s < e:
        return (minutes >= s) & (minutes < e)
    return (minutes >= s) | (minutes < e)


def session_of(ts: Column) -> Column:
    """'pre' 09:00-14:30, 'regular' 14:30-21:00, 'post' 21:00-01:00 UTC, else 'closed'."""
    out = None
    for name, s, e in SESSIONS:
        cond = in_session(ts, s, e)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise("closed")


def tick_validate(ticks: DataFrame, stale_seconds: int = STALE_SECONDS, block: int | None = None) -> DataFrame:
    """Per distinct tick: duplicate timestamps, out-of-sequence prints, crossed and
    stale quotes, missing quotes, and ``valid`` when none applies.

    * ``dup_timestamp``: another tick of the ticker shares the event time (a count over
      ``(ticker, event_time)``, bounded by the prints of one instant).
    * ``out_of_sequence``: earlier than the latest event time of the ticker's smaller
      seqs: a running maximum within each block, seeded with the maximum of the
      ticker's earlier blocks.
    * ``stale``: the quote equals the previous tick's, lies in the regular session, and
      its unbroken run of identical quotes began ``stale_seconds`` or more earlier. Run
      starts are found within blocks; a block without one inherits the start of the
      latest earlier block that has one.
    """
    t = with_block(distinct_ticks(ticks), block_width(ticks) if block is None else block).select(
        "seq", "ticker", "event_time", "bid", "ask", "_blk")
    t = t.withColumn("dup_timestamp", F.count("*").over(Window.partitionBy("ticker", "event_time")) > 1)

    w = _in_block()
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    quote = F.struct("bid", "ask")
    t = t.select(
        "*",
        F.max("event_time").over(excl).alias("_run_max"),
        F.lag(quote).over(w).alias("_prev_q"),
        F.row_number().over(w).alias("_i"),
    )
    # Per-block summary: its max event time, first and last quote, and latest run start.
    same_as_prev = F.coalesce((F.col("_prev_q.bid") == F.col("bid")) & (F.col("_prev_q.ask") == F.col("ask")),
                              F.lit(False))
    t = t.withColumn("_starts_in_block", (F.col("_i") > 1) & ~same_as_prev)
    summary = t.groupBy("ticker", "_blk").agg(
        F.max("event_time").alias("_bmax"),
        F.min_by(quote, "seq").alias("_first_q"),
        F.min_by("event_time", "seq").alias("_first_t"),
        F.max_by(quote, "seq").alias("_last_q"),
        F.max_by(F.when(F.col("_starts_in_block"), F.col("event_time")),
                 F.when(F.col("_starts_in_block"), F.col("seq"))).alias("_last_start"),
    )
    ab = _across_blocks()
    prev_last_q = F.lag("_last_q").over(ab)
    first_continues = F.coalesce((prev_last_q.bid == F.col("_first_q.bid")) & (prev_last_q.ask == F.col("_first_q.ask")),
                                 F.lit(False))
    summary = summary.select(
        "*",
        F.max("_bmax").over(ab.rowsBetween(Window.unboundedPreceding, -1)).alias("_seed_max"),
        prev_last_q.alias("_carry_q"),
        first_continues.alias("_first_continues"),
    )
    # Latest run start of each block, counting its first tick when it breaks the run.
    block_start = F.coalesce(F.col("_last_start"), F.when(~F.col("_first_continues"), F.col("_first_t")))
    summary = summary.withColumn("_block_start", block_start).withColumn(
        "_carry_start", F.last("_block_start", ignorenulls=True).over(ab.rowsBetween(Window.unboundedPreceding, -1)))
    t = t.join(summary.select("ticker", "_blk", "_seed_max", "_carry_q", "_first_continues", "_carry_start"),
               ["ticker", "_blk"])

    prev_q = F.when(F.col("_i") == 1, F.col("_carry_q")).otherwise(F.col("_prev_q"))
    equal_prev = F.coalesce((prev_q.bid == F.col("bid")) & (prev_q.ask == F.col("ask")), F.lit(False))
    starts_here = ~equal_prev
    t = t.withColumn("_start_t", F.when(starts_here, F.col("event_time")))
    run_start = F.coalesce(
        F.last("_start_t", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.col("_carry_start"))
    t = t.withColumn("_run_start", run_start)
    prior_max = F.greatest(F.col("_run_max"), F.col("_seed_max"))
    lo, hi = REGULAR
    stale = (
        F.col("bid").isNotNull() & F.col("ask").isNotNull() & equal_prev
        & in_session(F.col("event_time"), lo, hi)
        & (F.col("event_time") >= F.col("_run_start") + F.make_dt_interval(secs=F.lit(stale_seconds)))
    )
    flags = {
        "dup_timestamp": F.col("dup_timestamp"),
        "out_of_sequence": false_if_null(F.col("event_time") < prior_max),
        "crossed": false_if_null(F.col("bid") > F.col("ask")),
        "stale": false_if_null(stale),
        "missing_quote": F.col("bid").isNull() | F.col("ask").isNull(),
    }
    out = t.select("seq", "ticker", "event_time", *[v.alias(k) for k, v in flags.items()])
    return out.withColumn("valid", ~(F.col("dup_timestamp") | F.col("out_of_sequence") | F.col("crossed")
                                     | F.col("stale") | F.col("missing_quote")))


def is_print() -> Column:
    """A trade print: a real last price, a positive size, and not a cancel."""
    last, size, condition = F.col("last"), F.col("size"), F.col("condition")
    return false_if_null(last.isNotNull() & ~F.isnan(last) & (size > 0)
                         & (F.coalesce(condition, F.lit("")) != F.lit("cancel")))


def minute_bars(prints: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per ticker from prints (``ticker, event_time, seq, last,
    size``): open and close the first and last print by (event_time, seq).

    A hash aggregate on (ticker, minute) with partial combining, so a hot ticker is
    spread over its minutes.
    """
    key = F.struct("event_time", "seq")
    return prints.groupBy("ticker", utc_minute(F.col("event_time")).alias("minute")).agg(
        F.min_by("last", key).alias("open"), F.max("last").alias("high"), F.min("last").alias("low"),
        F.max_by("last", key).alias("close"), F.sum("size").alias("volume"),
        F.count("*").cast("long").alias("n_prints"),
    ).select("ticker", "minute", session_of(F.col("minute")).alias("session"),
             "open", "high", "low", "close", "volume", "n_prints")


def intraday_bars(ticks: DataFrame) -> DataFrame:
    return minute_bars(distinct_ticks(ticks).where(is_print()))


def dollar_bars(ticks: DataFrame, bar_value: float = 10_000_000) -> DataFrame:
    """Bars that each hold about ``bar_value`` of trading, from prints in (event_time, seq) order.

    A print belongs to bar ``k`` when the ticker's earlier prints are worth ``k`` times ``bar_value`` or
    more, but not ``k + 1`` times. Values are decimals of 4 places, so running totals are exact. They run
    within each minute and start from the totals of the ticker's earlier minutes, which keeps a hot
    ticker out of a single task.
    """
    if not bar_value > 0:
        raise ValueError("bar_value must be positive")
    prints = distinct_ticks(ticks).where(is_print() & (F.col("last") > 0) & is_finite(F.col("last") * F.col("size")))
    prints = prints.select("ticker", "seq", "event_time", "last", "size", utc_minute(F.col("event_time")).alias("minute"),
                           (F.col("last") * F.col("size")).cast("decimal(28,4)").alias("value"))
    nothing = F.lit(0).cast("decimal(38,4)")
    earlier = (Window.unboundedPreceding, -1)
    minutes = prints.groupBy("ticker", "minute").agg(F.sum("value").alias("total"))
    minutes = minutes.select("ticker", "minute", F.coalesce(
        F.sum("total").over(Window.partitionBy("ticker").orderBy("minute").rowsBetween(*earlier)), nothing).alias("before"))
    within = Window.partitionBy("ticker", "minute").orderBy("event_time", "seq").rowsBetween(*earlier)
    prints = prints.withColumn("within", F.coalesce(F.sum("value").over(within), nothing)).join(minutes, ["ticker", "minute"])
    order = F.struct("event_time", "seq")
    bar = F.expr(f"(before + within) div CAST('{bar_value}' AS DECIMAL(28,4))")
    return prints.groupBy("ticker", bar.alias("bar")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.min_by("last", order).alias("open"), F.max("last").alias("high"), F.min("last").alias("low"),
        F.max_by("last", order).alias("close"), F.sum("size").alias("volume"),
        F.sum("value").cast("double").alias("traded_value"), F.count("*").alias("n_prints"))


def tick_bar_reconcile(ticks: DataFrame, bars: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Daily close and volume of regular-session prints beside the daily bar of the
    same ticker and UTC date."""
    lo, hi = REGULAR
    prints = distinct_ticks(ticks).where(is_print() & in_session(F.col("event_time"), lo, hi))
    daily = prints.groupBy("ticker", utc_date(F.col("event_time")).alias("date")).agg(
        F.max_by("last", F.struct("event_time", "seq")).alias("tick_close"),
        F.sum("size").alias("tick_volume"))
    b = bars.select("ticker", "date", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    j = daily.join(b, ["ticker", "date"])
    diff = F.when(F.col("bar_close").isNotNull() & (F.col("bar_close") != 0),
                  F.abs(F.col("tick_close") - F.col("bar_close")) / F.abs(F.col("bar_close")))
    return j.select("ticker", "date", "tick_close", "tick_volume", "bar_close", "bar_volume",
                    diff.alias("close_diff"), false_if_null(diff > threshold).alias("flagged"))


MINUTES_PER_SESSION = 390
OPEN_SECOND = (14 * 60 + 30) * 60


def intraday_scorecard(ticks: DataFrame, window: int = 63, threshold: float = 3.5,
                       min_periods: int = 20) -> DataFrame:
    """Per ticker and trading day, the daily quality method applied to the regular
    session's minute bars: align to all 390 minutes from 14:30, carry prices forward
    within the day, log returns minute to minute, rolling robust outliers, and the
    product of validity, completeness and outlier score.

    Minute bars come from a partially combined aggregate on (ticker, minute), so a hot
    ticker is spread over its minutes. After that, one shuffle on (ticker, date): each
    bar emits the minutes it covers up to the next bar (the day's first bar also emits
    the empty minutes from 14:30 before it), which aligns and forward-fills without a
    calendar join, and the return, rolling-score and per-day windows and aggregates
    all reuse that partitioning. A day holds at most 390 rows however skewed the
    tickers are.
    """
    from bargrade.functions.columns import with_rolling_robust_score
    from bargrade.operators.returns import log_return

    bars = (intraday_bars(ticks).where(F.col("session") == "regular")
            .select("ticker", utc_date(F.col("minute")).alias("date"), "minute", "open", "high", "low", "close"))
    day = Window.partitionBy("ticker", "date")
    by_minute = day.orderBy("minute")
    one_minute = F.make_dt_interval(mins=F.lit(1))
    open_at = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400 + OPEN_SECOND)
    last_minute = open_at + F.make_dt_interval(mins=F.lit(MINUTES_PER_SESSION - 1))
    valid_bar = false_if_null((F.col("low") <= F.least("open", "close"))
                              & (F.greatest("open", "close") <= F.col("high")))
    bars = bars.select("ticker", "date", "minute", "close", valid_bar.alias("_valid"),
                       (F.row_number().over(by_minute) == 1).alias("_first"),
                       F.lead("minute").over(by_minute).alias("_next"))
    covers = F.sequence(F.when(F.col("_first"), open_at).otherwise(F.col("minute")),
                        F.coalesce(F.col("_next") - one_minute, last_minute), one_minute)
    aligned = bars.select("ticker", "date", "minute", "close", "_valid", F.explode(covers).alias("m"))
    present = F.col("m") == F.col("minute")
    series = aligned.select(
        "ticker", "date", "m", present.alias("_present"), (present & F.col("_valid")).alias("_valid"),
        F.when(F.col("m") >= F.col("minute"), F.col("close")).alias("close"))
    w = day.orderBy("m")
    rets = series.withColumn("log_return", log_return(F.col("close"), F.lag("close").over(w)))
    rets = with_rolling_robust_score(rets, "log_return", w.rowsBetween(-(window - 1), 0), min_periods, "_z")
    per_day = rets.groupBy("ticker", "date").agg(
        F.count_if("_present").cast("long").alias("n_bars"),
        F.count_if("_valid").cast("long").alias("n_valid"),
        F.count_if(~F.col("_present")).cast("long").alias("n_filled"),
        F.count_if(F.abs("_z") > threshold).cast("long").alias("n_outliers"),
        F.count("log_return").cast("long").alias("n_returns"))
    validity = F.col("n_valid") / F.col("n_bars")
    completeness = 1 - F.col("n_filled") / F.lit(float(MINUTES_PER_SESSION))
    outlier_score = 1 - F.col("n_outliers") / F.greatest(F.col("n_returns"), F.lit(1))
    out = per_day.select("ticker", "date", "n_bars", "n_filled", "n_outliers", validity.alias("validity"),
                         completeness.alias("completeness"), outlier_score.alias("outlier_score"))
    out = out.withColumn("overall", F.col("validity") * F.col("completeness") * F.col("outlier_score"))
    return out.withColumn("grade", grade(F.col("overall")))
