"""Tick checks: hand-made cases, and block-wise results equal to whole-series ones."""

import datetime as dt

from pyspark.sql import functions as F

from bargrade.operators import ticks
from bargrade.sources.tables import Tables
from compare import assert_same_frames

UTC = dt.timezone.utc
SCHEMA = ("ticker string, seq long, event_time timestamp, bid double, ask double, last double, "
          "size double, venue string, condition string")


def t(h, m, s=0):
    return dt.datetime(2024, 12, 2, h, m, s, tzinfo=UTC)


def made_up_ticks(spark):
    # Invented ticks for the test: a repeat, a shared instant, a late print, a crossed
    # quote, a missing ask and a frozen book in the regular session.
    rows = [
        ("AAA", 1, t(15, 0, 0), 10.0, 10.1, 10.05, 100.0, "X", None),
        ("AAA", 1, t(15, 0, 0), 10.0, 10.1, 10.05, 100.0, "X", None),
        ("AAA", 2, t(15, 0, 0), 10.0, 10.1, 10.05, 50.0, "X", None),
        ("BBB", 3, t(15, 0, 5), 20.0, 19.0, 19.5, 10.0, "X", None),
        ("AAA", 4, t(14, 59, 0), 10.0, 10.1, float("nan"), 10.0, "X", None),
        ("AAA", 5, t(15, 1, 10), 10.0, 10.1, 10.06, 0.0, "X", "cancel"),
        ("BBB", 6, t(15, 2, 0), 20.0, None, 20.0, 5.0, "X", None),
        ("AAA", 7, t(15, 3, 0), 10.2, 10.3, 10.25, 10.0, "X", None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_tick_validate_flags(spark):
    out = {r["seq"]: r for r in ticks.tick_validate(made_up_ticks(spark)).collect()}
    assert len(out) == 7
    assert out[1]["dup_timestamp"] and out[2]["dup_timestamp"]
    assert out[4]["out_of_sequence"] and not out[2]["out_of_sequence"]
    assert out[3]["crossed"] and out[6]["missing_quote"]
    # seq 5 repeats the book first seen at 15:00:00, 70 s earlier; seq 2 only 0 s later.
    assert out[5]["stale"] and not out[2]["stale"] and not out[7]["stale"]
    assert out[7]["valid"] and not out[5]["valid"]


def test_blocks_do_not_change_results(spark, sf001):
    q = Tables(spark, sf001).quote_ticks
    whole = ticks.tick_validate(q, block=1 << 62)
    width = ticks.block_width(q, rows_per_block=500)
    pieces = ticks.tick_validate(q, block=width)
    assert_same_frames(whole, pieces, "tick_validate")
    pos_whole = ticks.tick_load(q, block=1 << 62)
    pos_pieces = ticks.tick_load(q, block=width)
    assert_same_frames(pos_whole, pos_pieces, "tick_load")


def test_tick_validate_matches_a_direct_statement(spark, sf001):
    """Out-of-sequence and stale flags against whole-ticker windows (fine at test size)."""
    from pyspark.sql import Window
    q = ticks.distinct_ticks(Tables(spark, sf001).quote_ticks)
    w = Window.partitionBy("ticker").orderBy("seq")
    prior = F.max("event_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    same = F.coalesce((F.lag("bid").over(w) == F.col("bid")) & (F.lag("ask").over(w) == F.col("ask")), F.lit(False))
    d = q.select("seq", "ticker", "event_time", "bid", "ask", F.coalesce(F.col("event_time") < prior, F.lit(False)).alias("oos"),
                 same.alias("same"))
    d = d.withColumn("start", F.when(~F.col("same"), F.col("event_time")))
    d = d.withColumn("run_start", F.last("start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    mins = F.hour("event_time") * 60 + F.minute("event_time")
    stale = (F.col("same") & (mins >= 870) & (mins < 1260)
             & (F.unix_micros("event_time") - F.unix_micros("run_start") >= 60_000_000))
    expected = d.select("seq", F.col("oos").alias("out_of_sequence"), F.coalesce(stale, F.lit(False)).alias("stale"))
    got = ticks.tick_validate(Tables(spark, sf001).quote_ticks).select("seq", "out_of_sequence", "stale")
    assert_same_frames(got, expected, "flags")


def test_minute_bars_open_and_close_by_time_then_seq(spark):
    bars = {(r["ticker"], r["minute"]): r for r in ticks.intraday_bars(made_up_ticks(spark)).collect()}
    m = bars[("AAA", dt.datetime(2024, 12, 2, 15, 0))]
    assert (m["open"], m["close"], m["n_prints"], m["volume"], m["session"]) == (10.05, 10.05, 2, 150.0, "regular")
    # The NaN print, the cancel and the zero size are not prints.
    assert ("AAA", dt.datetime(2024, 12, 2, 14, 59)) not in bars
    assert ("AAA", dt.datetime(2024, 12, 2, 15, 1)) not in bars


def test_intraday_scorecard_aligns_and_fills_within_the_day(spark):
    # Invented prints: AAA trades at 14:35 and 14:37, BBB only in the last minute.
    rows = [
        ("AAA", 1, t(14, 35, 5), 9.9, 10.1, 10.0, 100.0, "X", None),
        ("AAA", 2, t(14, 37, 0), 10.9, 11.1, 11.0, 100.0, "X", None),
        ("AAA", 3, t(22, 0, 0), 10.9, 11.1, 11.0, 100.0, "X", None),
        ("BBB", 4, t(20, 59, 59), 4.9, 5.1, 5.0, 10.0, "X", None),
    ]
    out = {r["ticker"]: r for r in ticks.intraday_scorecard(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = out["AAA"]
    assert (a["date"], a["n_bars"], a["n_filled"], a["n_outliers"]) == (dt.date(2024, 12, 2), 2, 388, 0)
    assert a["validity"] == 1.0 and a["completeness"] == 1 - 388 / 390
    b = out["BBB"]
    assert (b["n_bars"], b["n_filled"], b["outlier_score"]) == (1, 389, 1.0)
