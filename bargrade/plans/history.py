"""Quality scores as they stood at past month ends, and how they changed from run to run.

The run of a month sees the bars and corporate actions dated up to its end. A ticker's counts (rows,
failed checks, filled days, outliers) only grow from one run to the next, so all runs come out of one
pass of the daily plan: what each month adds is counted once and summed up to each month end.

One thing can change the past. Dividends are on the share basis after all splits, so a split that comes
after a dividend changes the return on the dividend's day. Such a split starts a new *era* of its ticker,
and each era is scored from the start of the series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bargrade.operators import fill, outliers, returns, score, validate
from bargrade.operators.calendar import align_weekdays
from bargrade.operators.fundamentals import month_ends
from bargrade.plans.daily import DailyRun
from bargrade.plans.jobs import keyed, split_key
from bargrade.sources.bars import normalize_bars, ticker_key

GRADE_RANK = {"A": 0, "B": 1, "C": 2, "F": 3}
COUNTS = ("n_rows", "n_violations", "n_aligned", "n_filled_rows", "n_returns", "n_outliers")
FIRST, LAST = "0001-01-01", "9999-12-31"


def eras(splits: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per ticker with a split after a dividend: ``eras``, the spans ``[since, until)`` of runs that see the same splits."""
    usable = splits.where(F.col("ratio") > 0).select(
        ticker_key("ticker").alias("ticker"), F.col("ex_date").alias("split"), F.lit(None).cast("date").alias("paid"))
    paid = dividends.where("amount IS NOT NULL").select(
        ticker_key("ticker").alias("ticker"), F.lit(None).cast("date").alias("split"), F.col("ex_date").alias("paid"))
    per_ticker = usable.unionByName(paid).groupBy("ticker").agg(
        F.collect_set("split").alias("splits"), F.min("paid").alias("first_paid"))
    later = F.filter("splits", lambda d: d > F.col("first_paid"))
    starts = F.array_sort(F.array_distinct(F.transform(later, lambda d: F.last_day(d))))
    bounds = F.concat(F.array(F.lit(FIRST).cast("date")), starts, F.array(F.lit(LAST).cast("date")))
    spans = F.arrays_zip(F.slice(bounds, F.lit(1), F.size(bounds) - 1).alias("since"),
                         F.slice(bounds, F.lit(2), F.size(bounds) - 1).alias("until"))
    return per_ticker.select("ticker", spans.alias("eras")).where(F.size("eras") > 1)


def _in_eras(rows: DataFrame, ticker: str, date: str, spans: DataFrame, runs: Column) -> DataFrame:
    """The rows under the key (ticker, era), once for each era with a run that sees them."""
    whole = F.array(F.struct(F.lit(FIRST).cast("date").alias("since"), F.lit(LAST).cast("date").alias("until")))
    rows = rows.withColumn("ticker", ticker_key(ticker)).join(spans, "ticker", "left")
    seen = F.filter(F.coalesce("eras", whole), lambda e: F.exists(
        runs, lambda m: (m >= e["since"]) & (m < e["until"]) & (m >= F.col(date))))
    rows = rows.withColumn("era", F.explode(seen)).drop("eras")
    return keyed(rows, F.concat_ws("/", "era.since", "era.until")).drop("era")


def score_runs(raw: DataFrame, splits: DataFrame, dividends: DataFrame, months: list[dt.date]) -> DataFrame:
    """``ticker, run_ts, overall, grade`` of the runs at the given month ends, for each ticker with a bar by then."""
    months = sorted(set(months))
    if not months or any((m + dt.timedelta(days=1)).day != 1 for m in months):
        raise ValueError("runs are named by the last day of their month")
    runs = F.array(*[F.lit(m) for m in months])
    spans = eras(splits, dividends)
    run = DailyRun(bars=_in_eras(normalize_bars(raw), "ticker", "date", spans, runs),
                   splits=_in_eras(splits, "ticker", "ex_date", spans, runs),
                   dividends=_in_eras(dividends, "ticker", "ex_date", spans, runs),
                   n_bars=2 * raw.count())  # eras repeat the bars of some tickers
    series = fill.fill_columns(align_weekdays(run.adjusted, reached=True))
    series = outliers.add_rolling_outliers(returns.add_returns(series))

    checked = validate.violation_flags(run.bars)
    added = checked.select(
        "ticker", F.last_day("date").alias("month"), F.lit(1).alias("n_rows"), F.col("n_failed").alias("n_violations"),
        *[F.lit(0).alias(c) for c in COUNTS[2:]]).unionByName(series.select(
            "ticker", F.last_day("reached").alias("month"), *[F.lit(0).alias(c) for c in COUNTS[:2]],
            F.lit(1).alias("n_aligned"), fill.any_null_before_fill().cast("int").alias("n_filled_rows"),
            F.col("log_return").isNotNull().cast("int").alias("n_returns"),
            F.col("is_outlier").cast("int").alias("n_outliers")))
    added = added.groupBy("ticker", "month").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_month = Window.partitionBy("ticker").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    counts = split_key(added.select("ticker", "month", *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
                                    F.lead("month").over(by_month).alias("next_month")), "era")
    since, until = (F.split("era", "/")[i].cast("date") for i in (0, 1))
    current = F.filter(runs, lambda m: (m >= F.greatest("month", since)) & (m < F.least("next_month", until)))
    at_run = counts.select("ticker", F.explode(current).alias("run"), *COUNTS)
    scored = score.with_grade(at_run.select("ticker", "run", *score.raw_components(*map(F.col, COUNTS))))
    return scored.select("ticker", F.to_timestamp("run").alias("run_ts"), "overall", "grade")


def append_runs(runs: DataFrame, history_path: str) -> None:
    """Append runs to the history table, partitioned by run; a rerun of a run replaces
    that run's partition instead of duplicating its rows."""
    (runs.withColumn("run", F.date_format("run_ts", "yyyy-MM-dd")).repartition("run")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run")
     .parquet(history_path))


def score_changes(history: DataFrame) -> DataFrame:
    """Per ticker and run: the previous run's score, the change, and whether the grade
    got worse."""
    w = Window.partitionBy("ticker").orderBy("run_ts")
    rank = F.create_map(*[x for g, r in GRADE_RANK.items() for x in (F.lit(g), F.lit(r))])
    h = history.select("ticker", "run_ts", "overall", "grade")
    h = h.withColumn("prev_overall", F.lag("overall").over(w)).withColumn("_pg", F.lag("grade").over(w))
    return h.select("ticker", "run_ts", "overall", "grade", "prev_overall",
                    (F.col("overall") - F.col("prev_overall")).alias("delta"),
                    F.coalesce(rank[F.col("grade")] > rank[F.col("_pg")], F.lit(False)).alias("degraded"))


def score_history(spark: SparkSession, raw: DataFrame, splits: DataFrame, dividends: DataFrame,
                  history_path: str, start: dt.date = dt.date(2015, 1, 31),
                  end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Backfill the history with one run per month end from ``start`` to ``end`` and
    report the change of each ticker's score against its previous run."""
    append_runs(score_runs(raw, splits, dividends, month_ends(start, end)), history_path)
    return score_changes(spark.read.parquet(history_path))
