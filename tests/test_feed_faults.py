"""Series that stop and splits nobody recorded, on small made-up feeds."""

import datetime as dt

from bargrade.operators.feed_faults import series_ends, unrecorded_splits

DAY = dt.date(2024, 3, 4)  # a Monday
BAR = "ticker string, date date, open double, high double, low double, close double, volume double"


def weekdays(n):
    days = (DAY + dt.timedelta(i) for i in range(2 * n))
    return [d for d in days if d.weekday() < 5][:n]


def feed(spark, prices):
    """Bars of each ticker on consecutive weekdays; a missing price leaves its day out."""
    rows = [(t, d, p, p, p, p, 1.0) for t, ps in prices.items() for d, p in zip(weekdays(len(ps)), ps) if p is not None]
    return spark.createDataFrame(rows, BAR)


def test_each_reason_for_an_end(spark):
    as_of = DAY + dt.timedelta(40)
    days = weekdays(30)
    own = feed(spark, {"GOES": [1.0] * 28, "GONE": [1.0] * 10, "DUE": [1.0] * 10, "LOST": [1.0] * 10, "ODD": [1.0] * 10,
                       "UNLISTED": [1.0] * 10})
    listed = spark.createDataFrame(
        [(t, "equity", days[1], days[8] if t == "GONE" else None) for t in ("GOES", "GONE", "DUE", "LOST", "ODD", "NEVER")],
        "ticker string, asset_class string, listed_on date, delisted_on date")
    coupons = spark.createDataFrame([("DUE", days[11])], "ticker string, maturity_date date")
    found = {r.ticker: r for r in series_ends(own, [feed(spark, {"LOST": [1.0] * 12}), own], listed, coupons, as_of).collect()}
    assert {t: r.reason for t, r in found.items()} == {
        "GOES": "current", "GONE": "delisted", "DUE": "matured", "LOST": "feed_lost", "ODD": "unexplained",
        "UNLISTED": "unexplained", "NEVER": "no_bars"}
    assert {t: r.n_outside for t, r in found.items()} == {
        "GOES": 1, "GONE": 2, "DUE": 1, "LOST": 1, "ODD": 1, "UNLISTED": 0, "NEVER": 0}
    assert found["LOST"].other_last_bar == days[11] and found["LOST"].last_bar == days[9]


def test_only_lasting_jumps_without_a_valid_split_are_listed(spark):
    halved = [100.0] * 6 + [50.0] * 6
    own = feed(spark, {"MISSED": halved, "KNOWN": halved, "UNUSABLE": halved, "CRASH": [100.0] * 6 + [80.0] * 6,
                       "ONE_DAY": [100.0] * 6 + [50.0] + [100.0] * 5, "REVERSE": [1.0] * 6 + [None, 10.4] + [10.0] * 4})
    others = {"second": feed(spark, {"MISSED": halved, "UNUSABLE": [50.0] * 12}), "third": feed(spark, {"MISSED": halved})}
    day = weekdays(12)[6]
    splits = spark.createDataFrame([("KNOWN", day, 2.0), ("UNUSABLE", day, float("nan")), ("MISSED", DAY, 2.0)],
                                   "ticker string, ex_date date, ratio double")
    found = {r.ticker: r for r in unrecorded_splits(own, others, splits).collect()}
    assert {t: (r.ratio, r.n_confirming, r.unusable_event) for t, r in found.items()} == {
        "MISSED": (2.0, 2, False), "UNUSABLE": (2.0, 0, True), "REVERSE": (0.1, 0, False)}
    assert found["MISSED"].after_date == day and found["MISSED"].level == 2.0
