"""Each query with a reference SQL statement returns the same rows as that SQL run by
DuckDB over the same tables."""

import os

import duckdb
import pytest

from bargrade.plans import queries
from bargrade.sql import oracle_queries
from compare import assert_same_rows

TABLES = ("instruments", "daily_bars", "vendor_bars", "backup_bars", "split_events", "dividend_events",
          "exchange_holidays", "quote_ticks", "fundamental_revisions", "fx_rates", "coupon_terms",
          "contract_rolls", "bar_batches")

SQL = oracle_queries()


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    df = getattr(queries, name)(spark, root)
    expected = duck(root).execute(SQL[name]).fetchall()
    cols = [d[0] for d in duck(root).execute(SQL[name]).description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, name)
