"""Scores at past month ends equal scorecards made directly from what each run could see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bargrade.plans import history
from bargrade.plans.daily import DailyRun
from bargrade.sources.bars import normalize_bars
from bargrade.sources.tables import Tables
from compare import assert_same_frames

MONTHS = [dt.date(2016, 2, 29), dt.date(2021, 7, 31), dt.date(2024, 12, 31)]


@pytest.fixture(scope="module")
def feeds(spark, odd):
    t = Tables(spark, odd)
    return t.daily_bars, t.split_events, t.dividend_events


def direct(spark, feeds, month):
    raw, splits, dividends = feeds
    seen = F.col("ex_date") <= F.lit(month)
    run = DailyRun(bars=normalize_bars(raw).where(F.col("date") <= F.lit(month)), splits=splits.where(seen),
                   dividends=dividends.where(seen))
    return run.scorecard.select("ticker", F.to_timestamp(F.lit(month)).alias("run_ts"), "overall", "grade")


def test_runs_equal_direct_scorecards(spark, feeds):
    runs = history.score_runs(*feeds, MONTHS).cache()
    for month in MONTHS:
        assert_same_frames(runs.where(F.to_date("run_ts") == F.lit(month)), direct(spark, feeds, month), str(month))


def test_a_rerun_replaces_only_its_month(spark, feeds, tmp_path):
    path = str(tmp_path / "history")
    history.append_runs(history.score_runs(*feeds, MONTHS), path)
    before = {r.run: (r.n, r.total) for r in spark.read.parquet(path).groupBy("run").agg(
        F.count("*").alias("n"), F.round(F.sum("overall"), 9).alias("total")).collect()}
    raw, splits, dividends = feeds
    fewer = raw.where("crc32(upper(trim(symbol))) % 2 = 0")
    history.append_runs(history.score_runs(fewer, splits, dividends, MONTHS[1:2]), path)
    after = {r.run: (r.n, r.total) for r in spark.read.parquet(path).groupBy("run").agg(
        F.count("*").alias("n"), F.round(F.sum("overall"), 9).alias("total")).collect()}
    changed = [run for run in before if before[run] != after[run]]
    assert before.keys() == after.keys() and [str(r) for r in changed] == ["2021-07-31"]


def test_a_split_after_a_dividend_changes_the_dividends_day(spark):
    """Made-up closes that move by a hair every day; a dividend that only counts as large after a later split."""
    days, d = [], dt.date(2024, 1, 1)
    while d <= dt.date(2024, 3, 29):
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    closes = [100 + 0.3 * (i % 3) for i in range(len(days))]
    paid, split = days[30], dt.date(2024, 3, 11)
    rows = [("A", dt.datetime.combine(x, dt.time()), *[c if x < split else c / 4] * 4, 1.0, dt.datetime(2024, 4, 1))
            for x, c in zip(days, closes)]
    raw = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, open double, high double, low double, "
                                      "close double, volume double, received_at timestamp")
    splits = spark.createDataFrame([("a ", split, 4.0)], "ticker string, ex_date date, ratio double")
    dividends = spark.createDataFrame([("A", paid, 0.4)], "ticker string, ex_date date, amount double")
    months = [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    runs = history.score_runs(raw, splits, dividends, months)
    for month in months:
        assert_same_frames(runs.where(F.to_date("run_ts") == F.lit(month)),
                           direct(spark, (raw, splits, dividends), month), str(month))
    with pytest.raises(ValueError):
        history.score_runs(raw, splits, dividends, [dt.date(2024, 2, 28)])
