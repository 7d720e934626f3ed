"""Several vendors' bars, adjustment by asset class and value bars, on stored tables and on rows made up for the tests."""

import datetime as dt

import pytest

from bargrade.operators import assets, ticks, vendors
from bargrade.plans import instruments, queries
from bargrade.schemas import BAR_COLS, QUOTE_TICKS
from compare import assert_same_frames

DAY = dt.date(2024, 1, 2)
BAR = "ticker string, date date, open double, high double, low double, close double, volume double"


def test_consensus_takes_the_median_only_in_a_dispute(spark):
    rows = {"x": [("A", DAY, 10.0, 10.0, 10.0, None, 0.0)], "y": [("A", DAY, 10.04, 11.0, None, None, 5.0)],
            "z": [("A", DAY, 9.96, 12.0, 10.04, None, 7.0), ("B", DAY, 1.0, 1.0, 1.0, 1.0, None)]}
    decided = vendors.decide({name: spark.createDataFrame(r, BAR) for name, r in rows.items()})
    a, b = vendors.consensus_bars(decided).orderBy("ticker").collect()
    assert tuple(a)[2:] == (10.0, 11.0, 10.0, None, 5.0, 3, ["high", "volume"])
    assert tuple(b)[2:] == (1.0, 1.0, 1.0, 1.0, None, 1, [])
    assert {tuple(r)[2:] for r in vendors.disagreements(decided).collect()} == {
        ("high", 10.0, 11.0, 12.0, 11.0), ("volume", 0.0, 5.0, 7.0, 5.0)}


def test_split_shows_in_raw_prices_only(spark):
    days = [DAY + dt.timedelta(i) for i in range(3)]
    raw = [("A", d, p, p, p, p, 1.0) for d, p in zip(days, (100.0, 50.0, 51.0))]
    adjusted = [("A", d, p, p, p, p, 1.0) for d, p in zip(days, (50.0, 50.5, 51.0))]
    splits = spark.createDataFrame([("A", days[1], 2.0), ("A", days[0], 3.0), ("B", days[1], 2.0)],
                                   "ticker string, ex_date date, ratio double")
    found = vendors.split_evidence({"raw": spark.createDataFrame(raw, BAR), "adjusted": spark.createDataFrame(adjusted, BAR)}, splits)
    assert {(r.feed, r.ratio): r.verdict for r in found.collect()} == {
        ("raw", 2.0): "in_prices", ("adjusted", 2.0): "not_in_prices", ("raw", 3.0): "unclear", ("adjusted", 3.0): "unclear"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_each_asset_class_has_its_own_adjustment(spark, scale, request, tmp_path, monkeypatch):
    root = request.getfixturevalue(scale)
    monkeypatch.setattr(queries, "run_folder", lambda _, name: str(tmp_path / name))
    out = queries.cross_asset_job(spark, root).cache()
    same = ["ticker", "date", *BAR_COLS, "log_return", "modified_z", "is_outlier"]
    equities = out.where("asset_class = 'equity'").select(same)
    keys = equities.select("ticker").distinct()
    assert_same_frames(equities, queries.clean_bars(spark, root).join(keys, "ticker", "left_semi").select(same))

    rolled = queries.contract_roll(spark, root).select("ticker", "date", "close").where("close is not null and weekday(date) < 5")
    assert_same_frames(out.join(rolled.select("ticker", "date"), ["ticker", "date"], "left_semi").select("ticker", "date", "close"), rolled)

    interest = queries.accrued_interest(spark, root).where("weekday(date) < 5").select("ticker", "date", "accrued")
    on_bar_days = out.join(interest.select("ticker", "date"), ["ticker", "date"], "left_semi").select("ticker", "date", "accrued")
    assert_same_frames(on_bar_days, interest)
    assert out.where("accrued is not null and asset_class != 'bond'").isEmpty()
    written = {p.name for p in (tmp_path / "cross_asset_job").iterdir()}
    assert written >= {"clean_bars", "scorecard", "event_errors", "roll_errors", "unsupported_bonds"}
    scores = spark.read.parquet(str(tmp_path / "cross_asset_job/scorecard"))
    expected = queries.quality_scorecard(spark, root).join(keys, "ticker", "left_semi")
    assert_same_frames(scores.join(keys, "ticker", "left_semi").select(expected.columns), expected)


def test_rolls_that_change_nothing_are_listed(spark):
    bars = spark.createDataFrame([("ROOTX1!", DAY)], "ticker string, date date")
    rolls = spark.createDataFrame([("ROOTX", DAY, 1.0, 2.0), ("ROOTX", DAY + dt.timedelta(1), 1.0, 2.0),
                                   ("ROOTX", DAY + dt.timedelta(2), 0.0, 2.0), ("OTHER", DAY, 1.0, 2.0)],
                                  "root string, roll_date date, old_price double, new_price double")
    reasons = {(r.root, (r.roll_date - DAY).days): r.reason for r in assets.roll_errors(bars, rolls).collect()}
    assert reasons == {("ROOTX", 0): "no_earlier_bar", ("ROOTX", 2): "unusable_price", ("OTHER", 0): "no_earlier_bar"}


def test_value_bars_skip_numbers_after_a_large_print(spark):
    at = dt.datetime(2024, 1, 2, 15, tzinfo=dt.timezone.utc)
    sizes = [5.0, 5.0, 25.0, 1.0]
    rows = [("A", i, at + dt.timedelta(seconds=40 * i), None, None, 1.0, s, "V", None) for i, s in enumerate(sizes)]
    made = ticks.dollar_bars(spark.createDataFrame(rows + rows[:1], QUOTE_TICKS), bar_value=10)
    assert {r.bar: (r.volume, r.n_prints) for r in made.collect()} == {0: (10.0, 2), 1: (25.0, 1), 3: (1.0, 1)}


def test_last_session_skips_holidays_and_weekends(spark):
    new_year = [("X", dt.date(2024, 1, d)) for d in (1, 2, 3, 4, 5, 8)] + [("Y", dt.date(2023, 5, 1))]
    holidays = spark.createDataFrame(new_year, "exchange string, holiday_date date")
    found = {r.exchange: r.last_session for r in instruments.last_sessions(holidays, dt.date(2024, 1, 8)).collect()}
    assert found == {"X": dt.date(2023, 12, 29), "Y": dt.date(2024, 1, 8)}


def test_bonds_without_regular_coupons_are_listed(spark):
    day = dt.date(2024, 1, 2)
    terms = spark.createDataFrame(
        [("ZERO", day, dt.date(2034, 1, 2), 0.0, 100.0, 0, "30/360"), ("HALF", day, dt.date(2034, 1, 2), 0.04, 100.0, 2, " act/365 "),
         ("NONE", day, dt.date(2034, 1, 2), 0.04, 100.0, None, "30/360")],
        "ticker string, issue_date date, maturity_date date, annual_rate double, face double, frequency int, day_count string")
    later = day + dt.timedelta(days=73)
    bars = spark.createDataFrame([(t, later, 99.0) for t in ("ZERO", "HALF", "NONE")], "ticker string, date date, close double")
    assert [(r.ticker, round(r.accrued, 9)) for r in assets.accrued_interest(bars, terms).collect()] == [("HALF", 0.8)]
    assert {(r.ticker, r.reason) for r in assets.bond_terms(terms)[1].collect()} == {
        ("ZERO", "unsupported_frequency"), ("NONE", "unsupported_frequency")}
