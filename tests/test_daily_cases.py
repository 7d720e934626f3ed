"""Small hand-built cases of the daily operators, each with a second ticker mixed in."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bargrade.operators import calendar, fill, outliers, returns, score
from bargrade.operators.actions import Adjustment
from bargrade.plans.daily import DailyRun
from bargrade.sources import bars as sources

D = dt.date
BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"


def bars(spark, rows):
    rows = [(r[0], r[1], *[None if v is None else float(v) for v in r[2:]]) for r in rows]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def closes(spark, ticker, start, values):
    """Bars on consecutive weekdays from ``start`` with the given closes."""
    out, d = [], start
    for v in values:
        while d.weekday() >= 5:
            d += dt.timedelta(days=1)
        out.append((ticker, d, v, v, v, v, 100.0))
        d += dt.timedelta(days=1)
    return out


def by_key(df, *cols):
    return {(r["ticker"], r["date"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_split_divides_prices_before_the_ex_date(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 1), [100, 100, 50]) + closes(spark, "BBB", D(2024, 1, 1), [10, 10, 10]))
    s = spark.createDataFrame([("AAA", D(2024, 1, 3), 2.0)], "ticker string, ex_date date, ratio double")
    out = by_key(Adjustment(b, s, None).split_adjusted(), "close", "volume", "split_factor")
    assert out[("AAA", D(2024, 1, 1))] == (50.0, 200.0, 2.0)
    assert out[("AAA", D(2024, 1, 3))] == (50.0, 100.0, 1.0)
    assert out[("BBB", D(2024, 1, 1))] == (10.0, 100.0, 1.0)


def test_dividend_scales_earlier_prices(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 1), [100, 99]) + closes(spark, "BBB", D(2024, 1, 1), [5, 5]))
    d = spark.createDataFrame([("AAA", D(2024, 1, 2), 1.0)], "ticker string, ex_date date, amount double")
    out = by_key(Adjustment(b, None, d).bars(), "close")
    assert out[("AAA", D(2024, 1, 1))][0] == pytest.approx(99.0)
    assert out[("AAA", D(2024, 1, 2))][0] == pytest.approx(99.0)
    assert out[("BBB", D(2024, 1, 1))][0] == 5.0


def test_dividends_sharing_an_anchor_telescope(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 1), [100, 90]))
    d = spark.createDataFrame([("AAA", D(2024, 1, 2), 1.0), ("AAA", D(2024, 1, 2), 2.0)],
                              "ticker string, ex_date date, amount double")
    anchors = Adjustment(b, None, d).dividend_anchors().collect()
    assert len(anchors) == 1 and anchors[0]["n_dividends"] == 2
    assert anchors[0]["factor"] == pytest.approx(1 - 3 / 100)


def test_event_errors_name_the_first_reason(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 2), [10, 10]))
    s = spark.createDataFrame([("AAA", D(2024, 1, 3), 0.0), ("AAA", D(2024, 1, 3), None),
                               ("AAA", D(2024, 1, 4), 2.0), ("AAA", D(2024, 1, 4), 2.0)],
                              "ticker string, ex_date date, ratio double")
    d = spark.createDataFrame([("AAA", D(2024, 1, 1), 1.0), ("AAA", D(2024, 1, 3), 20.0)],
                              "ticker string, ex_date date, amount double")
    errs = {(r["kind"], r["value"]): r["reason"] for r in Adjustment(b, s, d).event_errors().collect()}
    assert errs[("split", 0.0)] == "nonpositive_ratio"
    assert errs[("split", None)] == "null_value"
    assert errs[("split", 2.0)] == "repeated"
    assert errs[("dividend", 1.0)] == "no_prior_bar"
    assert errs[("dividend", 20.0)] == "amount_not_below_close"


def test_log_returns_of_a_zero_close(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 1), [10, 0, 10]))
    run = DailyRun(bars=b)
    out = sorted(run.enriched.select("date", "log_return", "simple_return").collect())
    assert out[0]["log_return"] is None
    assert out[1]["log_return"] == -math.inf and out[1]["simple_return"] == -1.0
    assert out[2]["log_return"] == math.inf and out[2]["simple_return"] == math.inf


def test_realized_vol_needs_a_full_window(spark):
    b = bars(spark, closes(spark, "AAA", D(2024, 1, 1), [1, 2, 8]))
    df = returns.add_realized_vol(returns.add_returns(b), windows=(2,))
    v = [r["realized_vol_2d"] for r in df.orderBy("date").collect()]
    assert v[0] is None and v[1] is None
    assert v[2] == pytest.approx(math.log(2) * math.sqrt(126))


def test_gap_detect_counts_weekdays(spark):
    b = bars(spark, [("AAA", D(2024, 1, 2), 1, 1, 1, 1, 1), ("AAA", D(2024, 1, 9), 1, 1, 1, 1, 1),
                     ("BBB", D(2024, 1, 6), 1, 1, 1, 1, 1), ("BBB", D(2024, 1, 13), 1, 1, 1, 1, 1)])
    out = {r["ticker"]: (r["calendar_days"], r["business_days"]) for r in calendar.gap_detect(b).collect()}
    assert out == {"AAA": (7, 4), "BBB": (7, 3)}


def test_alignment_drops_weekends_and_fill_is_idempotent(spark):
    rows = [("AAA", D(2024, 1, 5), None, 2.0, 1.0, 1.5, None), ("AAA", D(2024, 1, 6), 9, 9, 9, 9, 9),
            ("AAA", D(2024, 1, 10), 3.0, 3.0, 3.0, 3.0, 7.0), ("SAT", D(2024, 1, 6), 1, 1, 1, 1, 1)]
    b = bars(spark, rows)
    aligned = calendar.align_weekdays(b)
    got = sorted((r["ticker"], r["date"], r["present"]) for r in aligned.collect())
    assert [g[1] for g in got] == [D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9), D(2024, 1, 10)]
    filled = fill.forward_fill(aligned)
    again = fill.forward_fill(filled.withColumn("present", F.lit(True)))
    assert sorted(filled.collect()) == sorted(again.collect())
    audit = fill.fill_audit(fill.fill_columns(aligned))
    cells = {(r["date"], r["column_name"]): (r["original_value"], r["new_value"]) for r in audit.collect()}
    assert cells[(D(2024, 1, 5), "open")] == (None, None)
    assert cells[(D(2024, 1, 5), "volume")] == (None, 0.0)
    assert cells[(D(2024, 1, 8), "close")] == (None, 1.5)


def test_zero_mad_scores_zero_and_a_spike_is_flagged(spark):
    flat = closes(spark, "FLAT", D(2024, 1, 1), [10.0] * 40 + [20.0])
    noisy = closes(spark, "SPIK", D(2024, 1, 1), [10 + (i % 3) * 0.1 for i in range(40)] + [30.0])
    run = DailyRun(bars=bars(spark, flat + noisy))
    enriched = run.enriched.withColumn("last_date", F.max("date").over(Window.partitionBy("ticker")))
    last = {r["ticker"]: r for r in enriched.where(F.col("date") == F.col("last_date")).collect()}
    assert last["FLAT"]["modified_z"] == 0.0
    assert last["SPIK"]["is_outlier"]


def test_grades_and_status_boundaries(spark):
    df = spark.createDataFrame([("A", 0.99, 1.0, 1.0), ("B", 0.95, 1.0, 1.0), ("C", 0.9, 1.0, 1.0),
                                ("F", 0.89, 1.0, 1.0), ("N", float("nan"), 1.0, 1.0), ("X", 1.5, 1.2, -1.0)],
                               "ticker string, validity double, completeness double, outlier_score double")
    g = {r["ticker"]: (r["grade"], r["overall"]) for r in score.quality_grade(df).collect()}
    assert g["A"][0] == "A" and g["B"][0] == "B" and g["C"][0] == "C" and g["F"][0] == "F"
    assert g["N"] == ("F", 0.0) and g["X"] == ("F", 0.0)


def test_bars_from_arrays_rejects_unequal_lengths(spark):
    schema = ("batch_id long, ticker string, dates array<string>, opens array<double>, highs array<double>, "
              "lows array<double>, closes array<double>, volumes array<double>")
    rows = [(1, "AAA", ["2024-01-03", "2024-01-02T05:00:00"], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1.0, None], [5.0, 6.0]),
            (2, "BBB", ["2024-01-02"], [1.0, 2.0], [1.0], [1.0], [1.0], [1.0])]
    out, rejected = sources.bars_from_arrays(spark.createDataFrame(rows, schema))
    got = [(r["batch_id"], r["pos"], r["date"], r["close"]) for r in out.orderBy("batch_id", "pos").collect()]
    assert got == [(1, 1, D(2024, 1, 2), None), (1, 2, D(2024, 1, 3), 1.0)]
    assert [r["batch_id"] for r in rejected.collect()] == [2]


def test_period_months_clamp_to_month_end(spark):
    b = bars(spark, [("AAA", D(2024, 2, 29), 1, 1, 1, 1, 1), ("AAA", D(2024, 3, 1), 1, 1, 1, 1, 1)])
    kept = sources.bars_in_period(b, "1mo", D(2024, 3, 31)).collect()
    assert [r["date"] for r in kept] == [D(2024, 3, 1)]


def test_normalize_is_idempotent(spark, sf001):
    from bargrade.sources.tables import Tables
    raw = Tables(spark, sf001).daily_bars
    once = sources.normalize_bars(raw, keep_received_at=True)
    twice = sources.normalize_bars(once.withColumnRenamed("ticker", "symbol")
                                   .withColumn("bar_time", F.col("date").cast("timestamp_ntz")).drop("date"),
                                   keep_received_at=True)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_outlier_events_rank_is_global_and_dense(spark, sf001):
    from bargrade.plans import queries
    ev = queries.outlier_events(spark, sf001).collect()
    ranks = sorted(r["rank"] for r in ev)
    assert ranks == list(range(1, len(ev) + 1))
    ordered = sorted(ev, key=lambda r: r["rank"])
    keys = [(-abs(r["modified_z"]), r["ticker"], r["date"]) for r in ordered]
    assert keys == sorted(keys)
    top = queries.outlier_events(spark, sf001, limit=5).collect()
    assert [(r["rank"], r["ticker"], r["date"]) for r in sorted(top, key=lambda r: r["rank"])] == \
        [(r["rank"], r["ticker"], r["date"]) for r in ordered[:5]]


def _median(xs):
    xs = sorted(xs)
    return (xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2


def test_rolling_score_matches_a_brute_force_loop(spark):
    """The rolling robust score against a plain loop over each trailing window, on
    series with missing values, zeros, infinities and a mostly flat ticker."""
    import random
    from collections import defaultdict

    from bargrade.functions.columns import with_rolling_robust_score

    rng = random.Random(7)
    rows = []
    for k in range(6):
        for d in range(160):
            r, v = rng.random(), rng.gauss(0, 0.01)
            v = None if r < 0.05 else 0.0 if r < 0.08 else math.inf if r < 0.085 else -math.inf if r < 0.09 else v
            if k == 3 and rng.random() < 0.7:
                v = 0.0
            rows.append((f"T{k}", d, v))
    df = spark.createDataFrame(rows, "ticker string, date int, log_return double")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-62, 0)
    got = {(r["ticker"], r["date"]): r["z"] for r in with_rolling_robust_score(df, "log_return", w, 20, "z").collect()}
    series = defaultdict(list)
    for t, d, v in rows:
        series[t].append((d, v))
    for t, s in series.items():
        for i, (d, _) in enumerate(sorted(s)):
            win = [x for _, x in sorted(s)[max(0, i - 62):i + 1] if x is not None]
            expected = 0.0
            if len(win) >= 20:
                m = _median(win)
                mad = _median([abs(x - m) for x in win])
                if mad != 0 and not math.isnan(mad):
                    z = (win[-1] - m) / (1.4826 * mad)
                    expected = 0.0 if math.isnan(z) else z
            assert got[(t, d)] == pytest.approx(expected, rel=1e-9, abs=1e-12), (t, d)
