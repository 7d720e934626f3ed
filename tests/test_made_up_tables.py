"""Queries against their reference SQL on small made-up tables that hold the awkward cases
the shared tables lack: unusable and repeated corporate actions, dividends sharing an
anchor, a zero close, a bond on 30/360 with month-end coupons and one on ACT/365."""

import datetime as dt
import math
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bargrade.plans import queries
from bargrade.sql import oracle_queries
from compare import assert_same_rows

UTC = dt.timezone.utc
D = dt.date
SQL = oracle_queries()


def _weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def _bars():
    # Invented bars: AAA trends with a zero close, BBB is flat, BND is a bond quote.
    rows = []
    recv = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for i, d in enumerate(_weekdays(D(2023, 1, 2), 120)):
        c = 100 + i * 0.5 + (3 if i % 7 == 0 else 0)
        if i == 60:
            c = 0.0
        rows.append((" aaa ", dt.datetime.combine(d, dt.time(5)), c, c + 1, c - 1, c, 1000.0 + i, recv))
        rows.append(("BBB", dt.datetime.combine(d, dt.time()), 50.0, 50.0, 50.0, 50.0, None, recv))
        rows.append(("BND", dt.datetime.combine(d, dt.time()), 99.0, 99.5, 98.5, 99.0, 10.0, recv))
    # A restatement received later and an exact repeat.
    d = dt.datetime(2023, 3, 1)
    rows.append(("AAA", d, 1.0, 1.0, 1.0, 1.0, 1.0, recv + dt.timedelta(days=3)))
    rows.append(rows[0])
    cols = list(zip(*rows))
    return pa.table({
        "symbol": pa.array(cols[0], pa.string()), "bar_time": pa.array(cols[1], pa.timestamp("us")),
        "open": pa.array(cols[2], pa.float64()), "high": pa.array(cols[3], pa.float64()),
        "low": pa.array(cols[4], pa.float64()), "close": pa.array(cols[5], pa.float64()),
        "volume": pa.array(cols[6], pa.float64()), "received_at": pa.array(cols[7], pa.timestamp("us", tz="UTC")),
    })


def _splits():
    at = dt.datetime(2022, 12, 1, tzinfo=UTC)
    rows = [("AAA", D(2023, 3, 15), 2.0), ("AAA", D(2023, 3, 15), 2.0), ("AAA", D(2023, 4, 3), 0.0),
            ("AAA", D(2023, 4, 4), None), ("aaa", D(2023, 5, 1), float("nan")), ("BBB", D(2022, 6, 1), 4.0),
            ("BBB", D(2030, 1, 1), 0.5)]
    cols = list(zip(*rows))
    return pa.table({"ticker": pa.array(cols[0]), "ex_date": pa.array(cols[1], pa.date32()),
                     "ratio": pa.array(cols[2], pa.float64()),
                     "announced_at": pa.array([at] * len(rows), pa.timestamp("us", tz="UTC"))})


def _dividends():
    rows = [("AAA", D(2023, 2, 7), 1.0), ("AAA", D(2023, 2, 7), 0.5), ("AAA", D(2023, 2, 7), 0.5),
            ("AAA", D(2022, 12, 1), 1.0), ("BBB", D(2023, 2, 1), 150.0), ("BBB", D(2023, 3, 1), None),
            ("AAA", D(2023, 3, 31), 0.25)]
    cols = list(zip(*rows))
    return pa.table({"ticker": pa.array(cols[0]), "ex_date": pa.array(cols[1], pa.date32()),
                     "amount": pa.array(cols[2], pa.float64()), "currency": pa.array(["USD"] * len(rows))})


def _coupons():
    rows = [("BND", D(2020, 8, 31), D(2025, 8, 31), 0.05, 100.0, 2, " 30/360 "),
            ("AAA", D(2022, 1, 15), D(2026, 1, 15), 0.04, 100.0, 4, "act/365"),
            ("BBB", D(2022, 1, 15), D(2026, 1, 15), 0.04, 100.0, 1, "ACT/360")]
    cols = list(zip(*rows))
    return pa.table({"ticker": pa.array(cols[0]), "issue_date": pa.array(cols[1], pa.date32()),
                     "maturity_date": pa.array(cols[2], pa.date32()), "annual_rate": pa.array(cols[3]),
                     "face": pa.array(cols[4]), "frequency": pa.array(cols[5], pa.int32()),
                     "day_count": pa.array(cols[6])})


@pytest.fixture(scope="module")
def root():
    d = tempfile.mkdtemp(prefix="made-up-tables-")
    for name, table in (("daily_bars", _bars()), ("split_events", _splits()),
                        ("dividend_events", _dividends()), ("coupon_terms", _coupons())):
        pq.write_table(table, os.path.join(d, f"{name}.parquet"))
    return d


NAMES = ["action_event_errors", "dividend_factors", "split_adjust", "dividend_adjust", "accrued_interest",
         "clean_bars", "quality_scorecard", "fill_audit", "log_returns", "return_histogram", "excess_kurtosis",
         "scorecard_by_period"]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_made_up_tables(spark, root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("daily_bars", "split_events", "dividend_events", "coupon_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    expected = con.execute(SQL[name]).fetchall()
    assert_same_rows(getattr(queries, name)(spark, root).collect(), expected, name)


def test_made_up_tables_hold_the_awkward_cases(spark, root):
    errs = {(r["kind"], r["ex_date"]): r["reason"] for r in queries.action_event_errors(spark, root).collect()}
    assert errs[("split", D(2023, 3, 15))] == "repeated"
    assert errs[("split", D(2023, 4, 3))] == "nonpositive_ratio"
    assert errs[("split", D(2023, 4, 4))] == "null_value" and errs[("split", D(2023, 5, 1))] == "null_value"
    assert errs[("split", D(2022, 6, 1))] == "no_prior_bar"
    assert errs[("dividend", D(2022, 12, 1))] == "no_prior_bar"
    assert errs[("dividend", D(2023, 2, 1))] == "amount_not_below_close"
    acc = {r["date"]: r for r in queries.accrued_interest(spark, root).where("ticker = 'BND'").collect()}
    # 30/360 from the 2023-02-28 coupon to 2023-03-31: stepping back from 2025-08-31 six months
    # at a time clamps to the 28th in February and stays there.
    r = acc[D(2023, 3, 31)]
    assert r["last_coupon"] == D(2023, 2, 28)
    assert math.isclose(r["year_fraction"], (30 + 31 - 28) / 360)
