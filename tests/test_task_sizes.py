"""Tasks keep their size as tables grow, and costly steps run once."""

import re

import pytest
from pyspark.sql import functions as F

from bargrade.operators import actions, returns
from bargrade.plans import queries
from bargrade.sources import bars
from compare import assert_same_frames


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("most", [2_000, 500])
def test_more_bars_make_more_tasks(spark, sf001, monkeypatch, most):
    monkeypatch.setattr(actions, "BARS_PER_TASK", most, raising=False)
    run = queries._run(spark, sf001)
    expected = queries.Tables(spark, sf001).daily_bars.count() // most + 1
    assert run.enriched.select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] >= expected // 2


@pytest.mark.parametrize("name", ["scorecard_by_period", "restatement_impact"])
def test_copies_of_the_bars_make_more_tasks(spark, sf001, monkeypatch, capsys, name):
    monkeypatch.setattr(actions, "BARS_PER_TASK", 100, raising=False)
    n = queries.Tables(spark, sf001).daily_bars.count() * {"scorecard_by_period": 9, "restatement_impact": 2}[name]
    assert f", {n // 100 + 1})" in _plan(getattr(queries, name)(spark, sf001), capsys)


@pytest.mark.parametrize("name, groupings", [("scorecard_by_period", 1), ("restatement_impact", 3)])
def test_rows_are_dealt_out_before_they_are_grouped_by_ticker_and_day(spark, sf001, monkeypatch, capsys, name, groupings):
    expected = getattr(queries, name)(spark, sf001)
    monkeypatch.setattr(bars, "ROWS_PER_TASK", 500, raising=False)
    found = getattr(queries, name)(spark, sf001)
    plan = _plan(found, capsys)
    n = queries.Tables(spark, sf001).daily_bars.count()
    days = re.findall(r"hashpartitioning\(ticker#\d+, date#\d+, (\d+)\), (\w+)", plan)
    assert len(days) >= groupings and {kind for _, kind in days} == {"REPARTITION_BY_NUM"}
    assert {int(tasks) for tasks, _ in days} <= {k * n // 500 + 1 for k in (1, 2)}
    assert_same_frames(found, expected)


@pytest.mark.parametrize("n_rows, tasks", [(3 * bars.ROWS_PER_TASK, 4), (400 * bars.ROWS_PER_TASK, 200), (300 << 20, 301)])
def test_reading_tasks_gather_no_rows_until_there_are_very_many(spark, capsys, n_rows, tasks):
    rows = spark.createDataFrame([("AAA", 1)], "ticker string, date int")
    assert f", {tasks})" in _plan(bars.by_ticker_day(rows, n_rows), capsys)


def test_rolling_scores_are_computed_in_batches_and_once(spark, sf001, capsys):
    assert _plan(queries.outlier_rows(spark, sf001), capsys).count("ArrowEvalPython") == 1


def test_repeated_ticks_are_dropped_without_sorting_them_twice(spark, sf001, capsys):
    assert "SortAggregate" not in _plan(queries.tick_load(spark, sf001), capsys)


def test_quality_documents_read_the_raw_bars_once(spark, sf001, capsys):
    assert "daily_bars.parquet" not in _plan(queries.quality_documents(spark, sf001), capsys)


def test_volatility_needs_a_full_window_of_finite_returns(spark):
    values = [0.1, 0.2, 0.4, None, 0.1, 0.3, float("inf"), 0.2]
    rows = spark.createDataFrame([("AAA", i, v) for i, v in enumerate(values)], "ticker string, date int, log_return double")
    found = [r[3] for r in returns.add_realized_vol(rows, (2,)).orderBy("date").collect()]
    expected = [None, 0.1, 0.2, None, None, 0.2, None, None]
    assert found == [None if d is None else pytest.approx(d / 2 ** 0.5 * 252 ** 0.5) for d in expected]
