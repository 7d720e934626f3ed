"""Runs that depend on what an instrument is: its exchange, its listing and its asset class."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.functions.columns import is_weekday
from bargrade.operators import assets
from bargrade.operators.actions import Adjustment
from bargrade.plans.daily import SCORECARD_COLUMNS, DailyRun
from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import normalize_bars, period_filter, requested_tickers, ticker_key

LEAST_QUALITY = 0.90


def last_weekday(day: Column) -> Column:
    """The day itself, or the Friday before a weekend."""
    return F.date_sub(day, F.greatest(F.weekday(day) - 4, F.lit(0)))


def last_sessions(holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """Per exchange with holidays: its last open day up to ``as_of``.

    The days looked at hold more weekdays than the exchange has holidays, so one of them is open.
    """
    closed = holidays.groupBy("exchange").agg(F.collect_set("holiday_date").alias("closed"))
    n_days = ((F.floor(F.size("closed") / 5) + 2) * 7).cast("int")
    days = F.sequence(F.date_sub(F.lit(as_of), n_days), F.lit(as_of))
    is_open = F.filter(days, lambda d: is_weekday(d) & ~F.array_contains("closed", d))
    return closed.select("exchange", F.array_max(is_open).alias("last_session"))


def pretrade_gate(raw: DataFrame, splits: DataFrame, dividends: DataFrame, instruments: DataFrame, holidays: DataFrame,
                  as_of: dt.date, period: str = "2y", tickers: list[str] | None = None) -> DataFrame:
    """Whether each requested ticker's data may be used for trading on ``as_of``, or the first reason against it.

    Quality is scored over the look-back ``period``. Bars after ``as_of`` play no part.
    """
    listed = instruments.select(ticker_key("ticker").alias("ticker"), "exchange", "delisted_on")
    wanted = listed.select("ticker").distinct() if tickers is None else requested_tickers(raw.sparkSession, tickers)
    bars = normalize_bars(raw.where(F.to_date("bar_time") <= F.lit(as_of))).join(wanted, "ticker", "left_semi")
    scores = DailyRun(bars=bars.where(period_filter(period, as_of)), splits=splits, dividends=dividends).scorecard_full
    gate = (wanted.join(listed, "ticker", "left").join(last_sessions(holidays, as_of), "exchange", "left")
            .join(bars.groupBy("ticker").agg(F.max("date").alias("last_bar")), "ticker", "left")
            .join(scores.select("ticker", "overall", "n_aligned", "outlier_dates"), "ticker", "left"))
    # The clean series ends on the last weekday up to the last bar.
    outlier_now = F.when(F.col("n_aligned") > 0, F.array_contains("outlier_dates", last_weekday(F.col("last_bar"))))
    gate = gate.select("ticker", "exchange", "last_bar",
                       F.coalesce("last_session", last_weekday(F.lit(as_of))).alias("expected_bar"),
                       "overall", outlier_now.alias("outlier_now"), "delisted_on")
    verdict = (F.when(F.col("delisted_on") <= F.lit(as_of), "delisted")
               .when(F.col("overall").isNull(), "no_data")
               .when(F.col("last_bar") < F.col("expected_bar"), "stale")
               .when(F.col("overall") < LEAST_QUALITY, "bad_quality")
               .when(F.col("outlier_now"), "outlier").otherwise("pass"))
    return gate.withColumn("verdict", verdict).drop("delisted_on")


def cross_asset_job(spark: SparkSession, raw: DataFrame, instruments: DataFrame, splits: DataFrame, dividends: DataFrame,
                    rolls: DataFrame, terms: DataFrame, out_dir: str) -> DataFrame:
    """Clean and score all instruments in one run, each adjusted as its asset class needs.

    Futures are adjusted at contract rolls, bonds stay as quoted and carry accrued interest, and all others
    are adjusted for splits and dividends. Unlisted tickers count as equities. Written to ``out_dir``:
    ``clean_bars`` (also returned), ``scorecard``, and what could not be applied in ``event_errors``,
    ``roll_errors`` and ``unsupported_bonds``.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    classes = instruments.select(ticker_key("ticker").alias("ticker"), F.lower(F.trim("asset_class")).alias("asset_class"))
    asset_class = F.coalesce("asset_class", F.lit("equity")).alias("asset_class")
    bars = stored(normalize_bars(raw).join(classes, "ticker", "left").select("ticker", "date", *BAR_COLS, asset_class), "_bars")

    rolled = (F.col("asset_class") == "future") & F.col("ticker").endswith(assets.FUTURE_SUFFIX)
    as_quoted = F.col("asset_class").isin("future", "bond") & ~rolled
    actions = Adjustment(bars.where(~F.col("asset_class").isin("future", "bond")), splits, dividends)
    parts = (actions.bars(), assets.contract_roll(bars.where(rolled), rolls), bars.where(as_quoted))
    equities, futures, others = (p.select("ticker", "date", *BAR_COLS) for p in parts)
    run = DailyRun(bars=bars, adjusted=equities.unionByName(futures).unionByName(others))
    series = stored(run.enriched.join(classes, "ticker", "left").withColumn("asset_class", asset_class), "_series")

    stored(run.scorecard_from(series).select(*SCORECARD_COLUMNS), "scorecard")
    stored(actions.event_errors(), "event_errors")
    stored(assets.roll_errors(bars.where(rolled), rolls), "roll_errors")
    stored(assets.bond_terms(terms)[1], "unsupported_bonds")
    accrued = assets.accrued_interest(series.where("asset_class = 'bond'"), terms).select("ticker", "date", "accrued")
    return stored(series.join(accrued, ["ticker", "date"], "left").select(
        "ticker", "asset_class", "date", *BAR_COLS, "accrued", "log_return", "modified_z", "is_outlier"), "clean_bars")
