"""A store refreshed batch by batch equals a run over everything."""

import datetime as dt

from pyspark.sql import functions as F

from bargrade.plans.daily import DailyRun
from bargrade.plans.refresh import CleanBarStore
from bargrade.sources.tables import Tables
from compare import assert_same_frames

SAME = ["ticker", "date", "open", "high", "low", "close", "volume", "simple_return", "log_return", "realized_vol_20d",
        "realized_vol_60d", "modified_z", "is_outlier"]


def test_batches_give_what_a_whole_run_gives(spark, odd, tmp_path):
    t = Tables(spark, odd)
    feeds = (t.daily_bars, t.split_events, t.dividend_events)
    # Received or effective before the first cut, between the two, and after: restated and late bars included.
    cuts = [dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 11, 20, tzinfo=dt.timezone.utc)]
    times = ("received_at", "announced_at", "ex_date")

    def between(since, until):
        out = []
        for rows, time in zip(feeds, times):
            if since:
                rows = rows.where(F.col(time) >= F.lit(since.date() if time == "ex_date" else since))
            out.append(rows.where(F.col(time) < F.lit(until.date() if time == "ex_date" else until)) if until else rows)
        return out

    store = CleanBarStore(spark, str(tmp_path / "store"), parts=3)
    store.create(*between(None, cuts[0]))
    store.refresh(*between(cuts[0], cuts[1]))
    last = between(cuts[1], None)
    old = store.read("clean").select("ticker", "date").cache()
    n_old = old.count()
    changes = store.refresh(*last)
    run = DailyRun(*feeds)
    assert_same_frames(store.read("clean").select(SAME), run.clean_bars.select(SAME), "clean")
    assert_same_frames(store.read("scorecard"), run.scorecard, "scorecard")
    kinds = dict(map(tuple, changes.groupBy("change").count().collect()))
    assert kinds["new"] == store.read("clean").count() - n_old

    assert store.refresh(*last).count() == 0
    assert_same_frames(store.read("clean").select(SAME), run.clean_bars.select(SAME), "repeated")


def test_only_the_changed_end_of_a_ticker_is_computed(spark, tmp_path):
    """Made-up bars of two tickers; one gets a bar more, the other one a split."""
    days = [d for d in (dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(400)) if d.weekday() < 5]
    schema = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, volume double, "
              "received_at timestamp")

    def rows(ticker, some):
        return [(ticker, dt.datetime.combine(d, dt.time()), *[100.0 + d.day] * 4, 1.0, dt.datetime(2024, 6, 1)) for d in some]

    splits = spark.createDataFrame([("B", days[-1], 2.0)], "ticker string, ex_date date, ratio double")
    dividends = spark.createDataFrame([("A", days[10], 1.0)], "ticker string, ex_date date, amount double")
    store = CleanBarStore(spark, str(tmp_path / "store"), parts=2)
    store.create(spark.createDataFrame(rows("A", days[:-3]) + rows("B", days), schema), splits.limit(0), dividends)
    new = store._touched(spark.createDataFrame([("A", days[-1])], "ticker string, date date"),
                         splits.select("ticker"), store.read("bars"), store.read("dividends"))
    found = {r.ticker: (r.since, r.context) for r in new.collect()}
    assert found["A"] == (days[-4] + dt.timedelta(days=1), max(d for d in days if len([x for x in days if d <= x <= days[-4]]) >= 63))
    assert found["B"] == (dt.date(1, 1, 1),) * 2
    changes = store.refresh(spark.createDataFrame(rows("A", days[-1:]), schema), splits, dividends.limit(0))
    assert {(r.ticker, r.change): r["count"] for r in changes.groupBy("ticker", "change").count().collect()} == {
        ("A", "new"): 3, ("B", "changed"): len(days) - 1}
