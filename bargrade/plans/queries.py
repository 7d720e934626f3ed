"""Ready-to-run queries over a folder of the raw feeds.

Each function takes a session and the folder holding the raw tables (``<root>/<table>
.parquet``) and returns a DataFrame. Some run small jobs while the plan is built, to size blocks
or to write side lists. Files go to a fresh folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.functions.columns import nan_to_null
from bargrade.operators import (
    assets, calendar, feed_faults, fill, fundamentals, outliers, profile, reconcile, research, returns, score, stale,
    ticks, vendors)
from bargrade.operators import validate as checks
from bargrade.plans import comparisons, history, instruments, jobs
from bargrade.plans.daily import DEFAULT_RUN_TS, DailyRun
from bargrade.schemas import BAR_COLS
from bargrade.session import run_folder
from bargrade.sources import bars as sources
from bargrade.sources.tables import Tables
from bargrade.streaming.ticks import TickStreamJob

AS_OF = dt.date(2024, 12, 31)


def _run(spark: SparkSession, root: str) -> DailyRun:
    t = Tables(spark, root)
    return DailyRun(t.daily_bars, t.split_events, t.dividend_events, run_ts=DEFAULT_RUN_TS)


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return sources.normalize_bars(Tables(spark, root).daily_bars)


# Loading and normalising -------------------------------------------------------------

def bars_normalize(spark, root):
    return _bars(spark, root)


def _keep(spark: SparkSession, query: str, **tables: DataFrame) -> None:
    """Write what a query reports beside its result to a fresh folder of its own."""
    folder = run_folder(spark, query)
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")


def _feeds(t: Tables, names=("daily_bars", "vendor_bars", "backup_bars")) -> dict[str, DataFrame]:
    """The three vendors' bars in one shape, the most trusted first, under the given names."""
    others = [b.select("ticker", F.col("bar_date").alias("date"), *[nan_to_null(c).alias(c) for c in BAR_COLS])
              for b in (t.vendor_bars, t.backup_bars)]
    return dict(zip(names, (sources.normalize_bars(t.daily_bars), *others)))


def bars_load(spark, root, tickers: list[str] | None = None):
    """Normalised bars of the requested tickers; those without a row are written as ``missing``."""
    loaded, missing = sources.load_bars(Tables(spark, root).daily_bars, tickers)
    _keep(spark, "bars_load", missing=missing)
    return loaded


def bars_ordered(spark, root):
    return sources.order_bars(_bars(spark, root))


def bars_period(spark, root, period: str = "2y", as_of: dt.date = AS_OF):
    return sources.bars_in_period(_bars(spark, root), period, as_of)


def bars_from_arrays(spark, root):
    """Bars of well-formed uploads; the others are written as ``rejected``."""
    out, rejected = sources.bars_from_arrays(Tables(spark, root).bar_batches)
    _keep(spark, "bars_from_arrays", rejected=rejected)
    return out


def bars_as_known(spark, root, as_of: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59, 999999,
                                                                 tzinfo=dt.timezone.utc)):
    return sources.bars_as_known(Tables(spark, root).daily_bars, as_of)


def missing_tickers(spark, root, tickers: list[str] | None = None):
    t = Tables(spark, root)
    return sources.missing_tickers(t.instruments, t.daily_bars, tickers)


def duplicate_bar_keys(spark, root):
    return sources.duplicate_bar_keys(Tables(spark, root).daily_bars)


# Validation --------------------------------------------------------------------------

def violation_flags(spark, root):
    return checks.violation_flags(_bars(spark, root))


def validation_summary(spark, root):
    t = Tables(spark, root)
    listed = t.instruments.select(sources.ticker_key("ticker").alias("ticker"))
    return checks.validation_summary(sources.normalize_bars(t.daily_bars), listed)


# Corporate actions -------------------------------------------------------------------

def split_adjust(spark, root):
    t = Tables(spark, root)
    from bargrade.operators.actions import Adjustment
    return Adjustment(_bars(spark, root), t.split_events, None).split_adjusted()


def dividend_factors(spark, root):
    return _run(spark, root).adjustment.dividend_anchors()


def dividend_adjust(spark, root):
    adj = _run(spark, root).adjustment.bars()
    return adj.select("ticker", "date", "open", "high", "low", "close", "volume", "dividend_factor")


def action_event_errors(spark, root):
    return _run(spark, root).adjustment.event_errors()


# Calendar, fill and audit ------------------------------------------------------------

def calendar_align(spark, root):
    return _run(spark, root).aligned


def forward_fill(spark, root):
    return fill.forward_fill(_run(spark, root).aligned)


def volume_zero_fill(spark, root):
    return fill.volume_zero_fill(_run(spark, root).aligned)


def fill_audit(spark, root):
    return _run(spark, root).fill_audit


def fill_summary(spark, root):
    return fill.fill_summary(_run(spark, root).filled)


def audit_preview(spark, root):
    return fill.audit_preview(_run(spark, root).fill_audit)


def gap_detect(spark, root, threshold: int = 5):
    return calendar.gap_detect(_bars(spark, root), threshold)


def trading_days(spark, root, start: dt.date = dt.date(2015, 1, 2), end: dt.date = AS_OF):
    t = Tables(spark, root)
    return calendar.trading_days(t.exchange_holidays, t.instruments, start, end)


def gap_classify(spark, root):
    t = Tables(spark, root)
    return calendar.gap_classify(_run(spark, root).aligned, t.instruments, t.exchange_holidays)


def off_calendar_bars(spark, root):
    t = Tables(spark, root)
    return calendar.off_calendar_bars(_bars(spark, root), t.instruments, t.exchange_holidays)


def exchange_completeness(spark, root):
    t = Tables(spark, root)
    return calendar.exchange_completeness(_bars(spark, root), t.instruments, t.exchange_holidays)


# Returns, volatility and outliers ----------------------------------------------------

def clean_bars(spark, root):
    return _run(spark, root).clean_bars


def simple_returns(spark, root):
    return _run(spark, root).enriched.select("ticker", "date", "close", "simple_return")


def log_returns(spark, root):
    return _run(spark, root).enriched.select("ticker", "date", "close", "log_return")


def realized_vol(spark, root):
    return _run(spark, root).enriched.select("ticker", "date", *[returns.vol_col(n) for n in (20, 60)])


def rolling_outliers(spark, root):
    return _run(spark, root).enriched.select("ticker", "date", "log_return", "modified_z", "is_outlier")


def return_mad(spark, root):
    return outliers.series_mad(_run(spark, root).clean_bars)


def modified_z(spark, root):
    return outliers.series_modified_z(_run(spark, root).clean_bars)


def outlier_summary(spark, root):
    return outliers.outlier_summary(_run(spark, root).clean_bars)


def outlier_rows(spark, root):
    return outliers.outlier_rows(_run(spark, root).clean_bars)


def outlier_events(spark, root, limit: int | None = None):
    return outliers.outlier_events(_run(spark, root).clean_bars, limit)


# Scores ------------------------------------------------------------------------------

def quality_scorecard(spark, root):
    return _run(spark, root).scorecard


def quality_grade(spark, root):
    return score.quality_grade(_run(spark, root).components)


def health_status(spark, root):
    return score.health_status(_run(spark, root).scorecard)


def quality_alerts(spark, root):
    return score.quality_alerts(_run(spark, root).scorecard)


def score_components(spark, root):
    return score.score_components(_run(spark, root).scorecard)


def grade_counts(spark, root):
    return score.grade_counts(_run(spark, root).scorecard)


def _stored_series(run: DailyRun, query: str) -> DataFrame:
    """The run's daily series, written once for all that is read from it."""
    folder = run_folder(run.bars.sparkSession, query)
    run.enriched.write.parquet(f"{folder}/series")
    return run.bars.sparkSession.read.parquet(f"{folder}/series")


def quality_documents(spark, root):
    """One nested document per ticker: failed checks, gaps, filled days, outlier dates and scores."""
    run = _run(spark, root).with_stored_bars(f"{run_folder(spark, 'quality_documents')}/bars")
    return jobs.report_documents(run, _stored_series(run, "quality_documents"))


def flagged_series(spark, root):
    """The daily series is written once; the rows and the scores beside them are both read from it."""
    run = _run(spark, root)
    series = _stored_series(run, "flagged_series")
    sc = run.scorecard_from(series).select("ticker", "n_outliers", "grade")
    return series.select("ticker", "date", "close", "log_return", "realized_vol_20d", "is_outlier").join(sc, "ticker", "left")


def quality_dashboard(spark, root):
    return jobs.quality_dashboard(_run(spark, root), run_folder(spark, "quality_dashboard"))


def scorecard_by_period(spark, root, as_of: dt.date = AS_OF):
    t = Tables(spark, root)
    return jobs.scorecard_by_period(t.daily_bars, t.split_events, t.dividend_events, as_of)


def score_history(spark, root):
    t = Tables(spark, root)
    return history.score_history(spark, t.daily_bars, t.split_events, t.dividend_events,
                                 run_folder(spark, "score_history"))


# Distribution profiles ---------------------------------------------------------------

def summary_stats(spark, root):
    return profile.summary_stats(_run(spark, root).clean_bars)


def summary_stats_approx(spark, root):
    return profile.summary_stats_approx(_run(spark, root).clean_bars)


def return_histogram(spark, root):
    return profile.return_histogram(_run(spark, root).clean_bars).select(
        "ticker", "bin", "lo_edge", "hi_edge", "count", "density")


def normal_fit(spark, root):
    return profile.normal_fit(_run(spark, root).clean_bars)


def excess_kurtosis(spark, root):
    return profile.excess_kurtosis(_run(spark, root).clean_bars)


def fat_tail_comparison(spark, root, tickers: list[str] | None = None):
    return profile.fat_tail_comparison(_run(spark, root).clean_bars, tickers)


# Sinks and jobs ----------------------------------------------------------------------

def clean_bars_csv_sink(spark, root):
    return jobs.clean_bars_csv_sink(_run(spark, root).clean_bars, run_folder(spark, "clean_bars_csv"))


def fill_audit_csv_sink(spark, root):
    return jobs.fill_audit_csv_sink(_run(spark, root).fill_audit, run_folder(spark, "fill_audit_csv"))


def daily_quality_job(spark, root, run_ts: dt.datetime = DEFAULT_RUN_TS):
    t = Tables(spark, root)
    return jobs.daily_quality_job(spark, t.daily_bars, t.split_events, t.dividend_events,
                                  run_folder(spark, "daily_quality_job"), run_ts)


def stale_close_runs(spark, root, threshold: int = 5):
    """Runs of unchanged closes in each of the three vendor feeds."""
    t = Tables(spark, root)
    return stale.stale_close_runs(_feeds(t), threshold)


def volume_outliers(spark, root):
    """Spikes and collapses of split-adjusted volume."""
    return outliers.volume_outliers(split_adjust(spark, root))


def consensus_bars(spark, root):
    """One bar table agreed between three vendors; fields in dispute are written as ``disagreements``."""
    folder = run_folder(spark, "consensus_bars")
    vendors.decide(_feeds(Tables(spark, root))).write.parquet(f"{folder}/decisions")
    decided = spark.read.parquet(f"{folder}/decisions")
    vendors.disagreements(decided).write.parquet(f"{folder}/disagreements")
    vendors.consensus_bars(decided).write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/bars")


def split_evidence(spark, root):
    t = Tables(spark, root)
    return vendors.split_evidence(_feeds(t), t.split_events)


def series_ends(spark, root, as_of: dt.date = AS_OF):
    """When each instrument's bars stop and why, to tell lost feeds from delisted instruments."""
    t = Tables(spark, root)
    own, *others = _feeds(t).values()
    return feed_faults.series_ends(own, others, t.instruments, t.coupon_terms, as_of)


def unrecorded_splits(spark, root):
    """Price jumps that look like a split without a usable split event."""
    t = Tables(spark, root)
    feeds = _feeds(t)
    return feed_faults.unrecorded_splits(feeds.pop("daily_bars"), feeds, t.split_events)


def cross_vendor_scorecard(spark, root):
    """Scores of the three vendors' bars, named ``a``, ``b`` and ``c`` in order of trust."""
    t = Tables(spark, root)
    return comparisons.cross_vendor_scorecard(_feeds(t, "abc"), t.split_events, t.dividend_events)


def restatement_impact(spark, root):
    t = Tables(spark, root)
    return comparisons.restatement_impact(t.daily_bars, t.split_events, t.dividend_events)


def pretrade_gate(spark, root, tickers: list[str] | None = None, as_of: dt.date = AS_OF, period: str = "2y"):
    t = Tables(spark, root)
    return instruments.pretrade_gate(t.daily_bars, t.split_events, t.dividend_events, t.instruments,
                                     t.exchange_holidays, as_of, period, tickers)


def cross_asset_job(spark, root):
    t = Tables(spark, root)
    return instruments.cross_asset_job(spark, t.daily_bars, t.instruments, t.split_events, t.dividend_events,
                                       t.contract_rolls, t.coupon_terms, run_folder(spark, "cross_asset_job"))


# Research ----------------------------------------------------------------------------

def common_currency_bars(spark, root, target: str = "USD"):
    t = Tables(spark, root)
    last = t.daily_bars.agg(F.to_date(F.max("bar_time"))).first()[0] or AS_OF
    return research.common_currency_bars(_run(spark, root).clean_bars, t.instruments, t.fx_rates, last, target)


def survivorship_bias(spark, root):
    """Only equities are cleaned, as no other ticker counts."""
    t = Tables(spark, root)
    equities = t.instruments.where("asset_class = 'equity'")
    keys = equities.select(sources.ticker_key("ticker").alias("ticker"))
    run = DailyRun(bars=_bars(spark, root).join(keys, "ticker", "left_semi"), splits=t.split_events, dividends=t.dividend_events)
    return research.survivorship_bias(run.clean_bars, equities)


def backtest_panel(spark, root):
    t = Tables(spark, root)
    return research.backtest_panel(t.daily_bars, _run(spark, root).clean_bars, t.fundamental_revisions)


# Other sources and asset classes -----------------------------------------------------

def _decisions(spark, root) -> DataFrame:
    vendor = reconcile.vendor_bars_as_source(Tables(spark, root).vendor_bars)
    return reconcile.decisions(_bars(spark, root), vendor)


def vendor_reconcile(spark, root):
    """Both vendors' bars joined once: every decision, and the bars that follow from them, as stored tables."""
    folder = run_folder(spark, "vendor_reconcile")
    _decisions(spark, root).write.parquet(f"{folder}/decisions")
    decided = spark.read.parquet(f"{folder}/decisions")
    reconcile.reconciled_bars(decided).write.parquet(f"{folder}/bars")
    return reconcile.decision_log(decided)


def reconciled_bars(spark, root):
    folder = run_folder(spark, "reconciled_bars")
    reconcile.reconciled_bars(_decisions(spark, root)).write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/bars")


def point_in_time(spark, root):
    return fundamentals.point_in_time(Tables(spark, root).fundamental_revisions)


def latest_fundamentals(spark, root):
    return fundamentals.latest_fundamentals(Tables(spark, root).fundamental_revisions)


def frequency_check(spark, root):
    return fundamentals.frequency_check(Tables(spark, root).fundamental_revisions)


def contract_roll(spark, root):
    return assets.contract_roll(_bars(spark, root), Tables(spark, root).contract_rolls)


def fx_cross_rates(spark, root):
    """Cross rates from usable quotes; null, conflicting and unusable ones are written as ``unusable``."""
    fx = Tables(spark, root).fx_rates
    _keep(spark, "fx_cross_rates", unusable=assets.fx_quotes(fx)[1])
    return assets.fx_cross_rates(fx)


def accrued_interest(spark, root):
    """Accrued interest of supported bonds; the others are written as ``unsupported``."""
    terms = Tables(spark, root).coupon_terms
    _keep(spark, "accrued_interest", unsupported=assets.bond_terms(terms)[1])
    return assets.accrued_interest(_bars(spark, root), terms)


# Ticks -------------------------------------------------------------------------------

def tick_load(spark, root):
    return ticks.tick_load(Tables(spark, root).quote_ticks)


def tick_validate(spark, root):
    return ticks.tick_validate(Tables(spark, root).quote_ticks)


def intraday_bars(spark, root):
    return ticks.intraday_bars(Tables(spark, root).quote_ticks)


def intraday_scorecard(spark, root):
    return ticks.intraday_scorecard(Tables(spark, root).quote_ticks)


def dollar_bars(spark, root, bar_value: float = 10_000_000):
    return ticks.dollar_bars(Tables(spark, root).quote_ticks, bar_value)


def tick_bar_reconcile(spark, root):
    return ticks.tick_bar_reconcile(Tables(spark, root).quote_ticks, _bars(spark, root))


# Streaming ---------------------------------------------------------------------------

def _tick_stream(spark, root, name: str, **stages: bool) -> TickStreamJob:
    """Run the tick stream over the stored quote table until it is drained, then
    finalise what is pending. ``stages`` says which parts of the job to run."""
    # A file source watches a folder; a one-name glob watches just the stored table.
    source = Tables(spark, root).path("quote_ticks").replace(".parquet", "[.]parquet")
    job = TickStreamJob(spark, source, run_folder(spark, name), **stages)
    job.run_available()
    job.finish()
    return job


def stream_validate(spark, root):
    return _tick_stream(spark, root, "stream_validate", scores=False, bars=False).output("validated")


def stream_outliers(spark, root):
    return _tick_stream(spark, root, "stream_outliers", bars=False).output("outliers").select(
        "seq", "ticker", "event_time", "mid", "ret", "modified_z", "is_outlier")


def _routes(job: TickStreamJob) -> DataFrame:
    parts = [job.output(f"routes/{r}") for r in ("alert", "clean", "late")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_route(spark, root):
    return _routes(_tick_stream(spark, root, "stream_route", bars=False)).select("seq", "ticker", "event_time", "route", "reason")


def tick_stream_job(spark, root):
    return _routes(_tick_stream(spark, root, "tick_stream_job")).select(
        "seq", "ticker", "event_time", "valid", "modified_z", "route", "reason")


def stream_intraday_bars(spark, root):
    return _tick_stream(spark, root, "stream_intraday_bars", scores=False).output("minute_bars")
