"""The daily quality plan: normalise, validate, adjust, align, fill, derive, score.

All stages after the de-duplicating aggregate run on one hash partitioning by ticker:
the union of bars and corporate actions is shuffled once, and every later window
(``lead`` for the calendar, forward fill, returns, volatility and rolling outliers) and
every per-ticker aggregate reuses that partitioning with only in-partition sorts.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargrade.operators import fill, outliers, returns, score, validate
from bargrade.operators.actions import Adjustment
from bargrade.operators.calendar import align_weekdays
from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import normalize_bars

DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

CLEAN_COLUMNS = (
    "ticker", "date", *BAR_COLS, "simple_return", "log_return", "realized_vol_20d",
    "realized_vol_60d", "modified_z", "is_outlier", "run_ts",
)

SCORECARD_COLUMNS = (
    "ticker", "n_rows", "n_violations", "n_filled_rows", "n_outliers",
    "validity", "completeness", "outlier_score", "overall", "grade", "status",
)


class DailyRun:
    """One consistent run of the daily plan over raw bars and corporate actions.

    ``bars`` may be given instead of ``raw`` when the normalised bars already exist
    (for example a look-back period of them), and ``adjusted`` when they were adjusted in
    another way than for splits and dividends. ``n_bars``, about how many bars are given, sets the
    number of tasks; raw bars are counted. Every property is a lazy DataFrame.
    """

    def __init__(self, raw: DataFrame | None = None, splits: DataFrame | None = None,
                 dividends: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 bars: DataFrame | None = None, windows=(20, 60), adjusted: DataFrame | None = None,
                 n_bars: int | None = None):
        if raw is None and bars is None:
            raise ValueError("give raw bars or normalised bars")
        self._raw = raw
        self._bars = bars
        self._adjusted = adjusted
        self.n_bars = n_bars
        self.splits = splits
        self.dividends = dividends
        self.run_ts = run_ts
        self.windows = tuple(windows)

    @cached_property
    def bars(self) -> DataFrame:
        return self._bars if self._bars is not None else normalize_bars(self._raw)

    def with_stored_bars(self, path: str) -> DailyRun:
        """The same run over its normalised bars written to ``path``, for jobs that read them several times."""
        spark = self.bars.sparkSession
        self.bars.write.mode("overwrite").parquet(path)
        bars = spark.read.parquet(path)
        return DailyRun(splits=self.splits, dividends=self.dividends, run_ts=self.run_ts, bars=bars,
                        windows=self.windows, adjusted=self._adjusted, n_bars=bars.count())

    @cached_property
    def adjustment(self) -> Adjustment:
        n_bars = self._raw.count() if self.n_bars is None and self._bars is None else self.n_bars
        return Adjustment(self.bars, self.splits, self.dividends, n_bars)

    @cached_property
    def adjusted(self) -> DataFrame:
        return self._adjusted if self._adjusted is not None else self.adjustment.bars(keep_next_date=True)

    @cached_property
    def aligned(self) -> DataFrame:
        return align_weekdays(self.adjusted)

    @cached_property
    def filled(self) -> DataFrame:
        """Aligned rows with ``orig_<c>`` beside each filled column, and ``present``."""
        return fill.fill_columns(self.aligned)

    @cached_property
    def enriched(self) -> DataFrame:
        df = returns.add_returns(self.filled)
        df = returns.add_realized_vol(df, self.windows)
        return outliers.add_rolling_outliers(df)

    @cached_property
    def clean_bars(self) -> DataFrame:
        vols = [returns.vol_col(n) for n in self.windows]
        return self.enriched.select(
            "ticker", "date", *BAR_COLS, "simple_return", "log_return", *vols,
            "modified_z", "is_outlier", F.lit(self.run_ts).alias("run_ts"))

    @cached_property
    def fill_audit(self) -> DataFrame:
        return fill.fill_audit(self.filled)

    @cached_property
    def validation(self) -> DataFrame:
        return validate.validation_counts(self.bars)

    @staticmethod
    def series_counts_of(series: DataFrame) -> DataFrame:
        """Per ticker with aligned rows: aligned, filled, outlier and return counts."""
        return series.groupBy("ticker").agg(
            F.count("*").cast("long").alias("n_aligned"),
            F.count_if(fill.any_null_before_fill()).cast("long").alias("n_filled_rows"),
            F.sum(fill.values_filled()).cast("long").alias("n_values_filled"),
            F.count_if("is_outlier").cast("long").alias("n_outliers"),
            F.count("log_return").cast("long").alias("n_returns"),
            F.sort_array(F.collect_list(F.when(F.col("is_outlier"), F.col("date")))).alias("outlier_dates"),
        )

    @cached_property
    def series_counts(self) -> DataFrame:
        return self.series_counts_of(self.enriched)

    def components_from(self, series: DataFrame) -> DataFrame:
        """Per ticker of the normalised bars: counts and the three raw components.

        ``series`` is the enriched aligned series (this run's, or the same rows read back
        from a written table).
        """
        j = self.validation.join(self.series_counts_of(series), "ticker", "left")
        n_al = F.coalesce("n_aligned", F.lit(0))
        return j.select(
            "ticker", "n_rows", "n_violations",
            F.coalesce("n_filled_rows", F.lit(0)).cast("long").alias("n_filled_rows"),
            F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
            n_al.cast("long").alias("n_aligned"),
            F.coalesce("n_values_filled", F.lit(0)).cast("long").alias("n_values_filled"),
            F.coalesce("n_returns", F.lit(0)).cast("long").alias("n_returns"),
            F.coalesce("outlier_dates", F.array().cast("array<date>")).alias("outlier_dates"),
            *validate.CHECKS,
            *score.raw_components(F.col("n_rows"), F.col("n_violations"), n_al, F.coalesce("n_filled_rows", F.lit(0)),
                                  F.coalesce("n_returns", F.lit(0)), F.coalesce("n_outliers", F.lit(0))),
        )

    @cached_property
    def components(self) -> DataFrame:
        return self.components_from(self.enriched)

    def scorecard_from(self, series: DataFrame) -> DataFrame:
        graded = score.with_grade(self.components_from(series))
        return graded.withColumn("status", score.status(F.col("overall")))

    @cached_property
    def scorecard_full(self) -> DataFrame:
        return self.scorecard_from(self.enriched)

    @cached_property
    def scorecard(self) -> DataFrame:
        return self.scorecard_full.select(*SCORECARD_COLUMNS)
