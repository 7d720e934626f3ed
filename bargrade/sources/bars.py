"""Daily bar sources: normalisation, loading, look-back periods, uploads and merges.

Normalised bars have the key ``(ticker, date)``: the symbol trimmed and upper-cased,
the calendar date of ``bar_time`` (a bar stamped 05:00 belongs to its day), NaN read as
NULL, and per key only the latest-received row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import nan_to_null
from bargrade.schemas import BAR_COLS

PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
PERIODS = ("1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")
ROWS_PER_TASK = 1 << 16
LARGE_TASK = 1 << 20  # rows
# Up to so many tasks, rows are dealt out as they are read; for more, a reading task first gathers and sorts all of its own.
MOST_DEALT_DIRECTLY = 200


def ticker_key(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def standardize_rows(raw: DataFrame) -> DataFrame:
    """Row-level clean-up of raw vendor rows; repeated keys are kept."""
    missing = {"symbol", "bar_time", "received_at", *BAR_COLS} - set(raw.columns)
    if missing:
        raise ValueError(f"raw bars lack columns {sorted(missing)}")
    return raw.select(
        ticker_key("symbol").alias("ticker"),
        F.to_date("bar_time").alias("date"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in BAR_COLS],
        "received_at",
    )


def version_order(first: Column | None = None) -> Column:
    """Order of the versions of one key: latest ``received_at`` first (or the greatest
    ``first``); between rows equal in that, the one with more non-null values, then the
    larger values. The choice is deterministic, so reruns and recomputed tasks agree."""
    n_present = sum((F.col(c).isNotNull().cast("int") for c in BAR_COLS), F.lit(0))
    low = F.lit(float("-inf"))
    return F.struct(F.col("received_at") if first is None else first, n_present, *[F.coalesce(F.col(c), low) for c in BAR_COLS])


def by_ticker_day(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows``, about ``n_rows`` of them, ready to be grouped by ticker and date in tasks of bounded size.

    Grouping sorts what one task holds, both where rows are read and where they arrive. More rows than one task
    should sort are therefore dealt out before they are grouped, over as many tasks as their number asks for. Tasks
    grow up to ``LARGE_TASK`` rows before there are more than ``MOST_DEALT_DIRECTLY``.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    tasks = min(n_rows // ROWS_PER_TASK + 1, max(MOST_DEALT_DIRECTLY, n_rows // LARGE_TASK + 1))
    return rows.repartition(tasks, "ticker", "date")


def latest_per_key(rows: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Keep the latest-received version of each ``(ticker, date)``. The rows are counted first."""
    latest = F.max_by(F.struct(*BAR_COLS, "received_at"), version_order()).alias("b")
    out = by_ticker_day(rows, rows.count()).groupBy("ticker", "date").agg(latest)
    cols = [*BAR_COLS, "received_at"] if keep_received_at else list(BAR_COLS)
    return out.select("ticker", "date", *[F.col(f"b.{c}").alias(c) for c in cols])


def normalize_bars(raw: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Normalised daily bars: ``ticker, date, open, high, low, close, volume``.

    Idempotent: applied to its own output (with ``received_at`` kept) it changes nothing.
    """
    return latest_per_key(standardize_rows(raw), keep_received_at)


def requested_tickers(spark, tickers: list[str]) -> DataFrame:
    cleaned = []
    for t in tickers:
        if t is None or not str(t).strip():
            raise ValueError("blank ticker in request")
        cleaned.append(str(t).strip().upper())
    return spark.createDataFrame([(t,) for t in sorted(set(cleaned))], "ticker string")


def load_bars(raw: DataFrame, tickers: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Normalised bars of the requested tickers (all when ``None``), and the requested
    tickers that have no rows (``ticker``), which are reported instead of failing the run."""
    spark = raw.sparkSession
    rows = standardize_rows(raw)
    if tickers is None:
        return latest_per_key(rows), spark.createDataFrame([], "ticker string")
    req = requested_tickers(spark, tickers)
    # The request list is a driver-side literal list, so its size is known and bounded.
    rows = rows.where(F.col("ticker").isin([r for r in _literal(tickers)]))
    missing = req.join(rows.select("ticker"), "ticker", "left_anti")
    return latest_per_key(rows), missing


def _literal(tickers: list[str]) -> list[str]:
    return sorted({str(t).strip().upper() for t in tickers})


def order_bars(bars: DataFrame) -> DataFrame:
    """Normalised bars with ``pos``: rank by date within the ticker, from 1."""
    w = Window.partitionBy("ticker").orderBy("date")
    return bars.select("ticker", "date", F.row_number().over(w).cast("long").alias("pos"), *BAR_COLS)


def period_bounds(period: str, as_of: dt.date) -> tuple[Column | None, Column]:
    """Lower bound predicate pieces of a look-back period ending at ``as_of``."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    hi = F.lit(as_of)
    if period == "max":
        return None, hi
    if period == "ytd":
        return F.col("date") >= F.lit(dt.date(as_of.year, 1, 1)), hi
    return F.col("date") > F.add_months(hi, -PERIOD_MONTHS[period]), hi


def period_filter(period: str, as_of: dt.date) -> Column:
    lo, hi = period_bounds(period, as_of)
    cond = F.col("date") <= hi
    return cond if lo is None else (lo & cond)


def bars_in_period(bars: DataFrame, period: str = "2y", as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Rows of one look-back period ending at ``as_of``, tagged with ``period``."""
    return bars.where(period_filter(period, as_of)).withColumn("period", F.lit(period))


def bars_from_arrays(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode uploads of parallel arrays into bars; reject uploads of unequal lengths.

    Returns ``(bars, rejected)``: bars keyed ``(batch_id, pos)`` with ``pos`` the rank
    by ascending date within the upload, and the ``batch_id`` of rejected uploads.
    """
    arrays = ["dates", "opens", "highs", "lows", "closes", "volumes"]
    sizes = [F.size(a) for a in arrays]
    same = F.coalesce(F.greatest(*sizes) == F.least(*sizes), F.lit(False))
    good = batches.where(same)
    rejected = batches.where(~same).select("batch_id", "ticker", *[s.alias(f"n_{a}") for s, a in zip(sizes, arrays)])
    cols = ["open", "high", "low", "close", "volume"]
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    # Sort each upload's elements by (date, original index) inside the row: no shuffle,
    # and a date repeated within one upload keeps both rows.
    keyed = F.transform(zipped, lambda e, i: F.struct(
        F.to_date(F.substring(e["dates"], 1, 10)).alias("date"), i.alias("i"),
        *[e[a].alias(c) for a, c in zip(arrays[1:], cols)],
    ))
    out = good.select("batch_id", "ticker", F.posexplode(F.sort_array(keyed)).alias("p", "e")).select(
        "batch_id", (F.col("p") + 1).alias("pos"), "ticker", "e.date", *[f"e.{c}" for c in cols]
    )
    return out, rejected


def bars_as_known(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bars exactly as known at instant ``as_of``: later restatements and late rows ignored."""
    return normalize_bars(raw.where(F.col("received_at") <= F.lit(as_of)), keep_received_at=True)


def duplicate_bar_keys(raw: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once, telling exact repeats from restatements.

    Two aggregates, both with map-side combining: versions per key first, then keys.
    """
    rows = standardize_rows(raw)
    versions = rows.groupBy("ticker", "date", *BAR_COLS).agg(
        F.count("*").alias("n"), F.min("received_at").alias("r0"), F.max("received_at").alias("r1")
    )
    return (
        versions.groupBy("ticker", "date")
        .agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.count("*").cast("long").alias("n_versions"),
            F.min("r0").alias("first_received"),
            F.max("r1").alias("last_received"),
        )
        .where(F.col("n_rows") > 1)
        .select("ticker", "date", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("restated"),
                "first_received", "last_received")
    )


def missing_tickers(instruments: DataFrame, raw: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Requested (default: all listed) tickers with no row at all in the raw feed."""
    spark = raw.sparkSession
    if tickers is None:
        req = instruments.select(ticker_key("ticker").alias("ticker")).distinct()
    else:
        req = requested_tickers(spark, tickers)
    seen = raw.select(ticker_key("symbol").alias("ticker")).distinct()
    inst = instruments.select(ticker_key("ticker").alias("ticker"), "asset_class")
    return req.join(seen, "ticker", "left_anti").join(inst, "ticker", "left").select("ticker", "asset_class")
