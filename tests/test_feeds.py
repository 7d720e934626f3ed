"""Stale closes, volume outliers, time zones, reruns and side lists, on rows made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bargrade.operators import assets, stale, ticks
from bargrade.operators.outliers import volume_outliers
from bargrade.plans import jobs, queries
from bargrade.sources.bars import normalize_bars
from bargrade.sources.store import upsert_bars, write_bar_table
from compare import assert_same_frames

MONDAY = dt.date(2024, 1, 1)


def weekdays(n):
    days = (MONDAY + dt.timedelta(i) for i in range(2 * n))
    return [d for d in days if d.weekday() < 5][:n]


def test_stale_runs_skip_weekends_and_gaps(spark):
    days = weekdays(12)
    rows = [("A", d, 5.0) for d in days[:7] if d != days[3]] + [("A", days[3], None), ("A", dt.date(2024, 1, 6), 9.0)]
    rows += [("A", d, 7.0) for d in days[7:9]] + [("B", d, 0.0) for d in days[:6]]
    feed = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = {r.ticker: r for r in stale.stale_close_runs({"x": feed}, 5).collect()}
    assert [(found[t].n_days, found[t].run_start, found[t].run_end, found[t].ongoing) for t in "AB"] == [
        (6, days[0], days[6], False), (6, days[0], days[5], True)]


def test_volume_spike_and_collapse(spark):
    days = weekdays(45)
    volumes = [100.0 + i % 7 for i in range(45)]
    volumes[30], volumes[35], volumes[40] = 1e6, 0.0, None
    bars = spark.createDataFrame([("A", d, v) for d, v in zip(days, volumes)], "ticker string, date date, volume double")
    rows = {r.date: r for r in volume_outliers(bars).collect()}
    assert len(rows) == 44
    assert {d: r.direction for d, r in rows.items() if r.is_outlier} == {days[30]: "spike", days[35]: "collapse"}
    logs = sorted(math.log(v) for v in volumes[:31])
    median = logs[15]
    mad = sorted(abs(x - median) for x in logs)[15]
    assert rows[days[30]].modified_z == pytest.approx((math.log(1e6) - median) / (1.4826 * mad))


def test_tick_results_ignore_the_session_time_zone(spark, sf001):
    table = queries.Tables(spark, sf001).quote_ticks
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            bars = ticks.intraday_bars(table).groupBy("session").agg(F.count("*"), F.sum(F.unix_seconds("minute")))
            found.append((sorted(map(tuple, bars.collect())), sorted(map(tuple, ticks.intraday_scorecard(table).collect()))))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_zero_rate_is_listed_not_used(spark):
    fx = spark.createDataFrame([("EUR", "USD", MONDAY, 0.0), ("USD", "JPY", MONDAY, 100.0)],
                               "base_ccy string, quote_ccy string, rate_date date, rate double")
    assert {(r.from_ccy, r.to_ccy) for r in assets.fx_cross_rates(fx).collect()} == {("USD", "JPY"), ("JPY", "USD")}
    assert [r.reason for r in assets.fx_quotes(fx)[1].collect()] == ["unusable_rate"]


def test_rerun_leaves_no_old_ticker(spark, tmp_path):
    rows = spark.createDataFrame([("AAA", 1), ("BBB", 2)], "ticker string, x int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for kept in (rows, rows.where("ticker = 'AAA'")):
            jobs.write_csv_by_ticker(kept, str(tmp_path / "out"), ["x"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [p.name for p in (tmp_path / "out").glob("ticker=*")] == ["ticker=AAA"]


def test_side_lists_are_written(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "run_folder", lambda _, name: str(tmp_path / name))
    for name in ("bars_from_arrays", "fx_cross_rates", "accrued_interest", "vendor_reconcile", "reconciled_bars"):
        getattr(queries, name)(spark, odd)
    queries.bars_load(spark, odd, ["NONE"])
    lists = {str(p.relative_to(tmp_path)) for p in tmp_path.glob("*/*")}
    assert lists == {"bars_from_arrays/rejected", "fx_cross_rates/unusable", "accrued_interest/unsupported", "bars_load/missing",
                     "vendor_reconcile/bars", "vendor_reconcile/decisions", "reconciled_bars/bars"}
    assert spark.read.parquet(str(tmp_path / "bars_load/missing")).count() == 1


def test_merging_a_batch_twice_changes_nothing(spark, sf001, tmp_path):
    raw = queries.Tables(spark, sf001).daily_bars.where("bar_time >= '2024-05-01'")
    is_new = F.col("received_at") >= F.lit("2024-07-01").cast("timestamp")
    path = str(tmp_path / "bars")
    write_bar_table(normalize_bars(raw.where(~is_new), keep_received_at=True), path)
    expected = normalize_bars(raw, keep_received_at=True)
    for _ in range(2):
        assert_same_frames(upsert_bars(spark, path, raw.where(is_new)), expected)


def test_dashboard_agrees_with_its_parts(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "run_folder", lambda _, name: str(tmp_path / name))
    rows = queries.quality_dashboard(spark, sf001).collect()
    grades = [r.grade for r in rows]
    assert all(r.n_same_grade == grades.count(r.grade) for r in rows)
    assert all(len(r.events or []) == r.n_outliers and (r.level is None) == (r.overall >= 0.95) for r in rows)
    ranks = sorted(e.rank for r in rows for e in r.events or [])
    assert ranks == list(range(1, len(ranks) + 1))
    counts = spark.read.parquet(str(tmp_path / "quality_dashboard/grade_counts")).first()
    assert counts.n_tickers == len(rows) and counts.n_a == grades.count("A")
