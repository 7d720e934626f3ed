"""Jobs that write outputs: CSV sinks, the nightly quality job and scorecards per look-back
period.

Every job writes to folders given by the caller (or a fresh folder under the shared
``spark.checkpoint.dir``) with overwrite semantics, so a rerun replaces its outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bargrade.operators import fill, outliers, score, validate
from bargrade.operators.calendar import gap_detect
from bargrade.plans.daily import CLEAN_COLUMNS, DEFAULT_RUN_TS, SCORECARD_COLUMNS, DailyRun
from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import PERIODS, normalize_bars, period_filter, ticker_key

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": ""}

CLEAN_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in (*BAR_COLS, "simple_return", "log_return",
                                                   "realized_vol_20d", "realized_vol_60d", "modified_z")]
    + [T.StructField("is_outlier", T.BooleanType()), T.StructField("run_ts", T.TimestampType())])

AUDIT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("column_name", T.StringType()), T.StructField("original_value", T.DoubleType()),
    T.StructField("new_value", T.DoubleType())])


def write_csv_by_ticker(df: DataFrame, path: str, order: list) -> None:
    """CSV with a header, one folder per ticker, rows in ``order`` within each ticker.

    A rerun replaces the whole folder, also where the session overwrites single partitions.

    Rows are hash-partitioned by ticker so each ticker's folder is written by one task
    (a daily series is bounded), then sorted within the partition.
    """
    (df.repartition("ticker").sortWithinPartitions("ticker", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("ticker").options(**CSV_OPTIONS).csv(path))


def read_csv_by_ticker(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    data_fields = [f for f in schema.fields if f.name != "ticker"]
    read_schema = T.StructType(data_fields + [T.StructField("ticker", T.StringType())])
    df = spark.read.schema(read_schema).options(**CSV_OPTIONS).csv(path)
    return df.select(*[f.name for f in schema.fields])


def clean_bars_csv_sink(clean: DataFrame, path: str) -> DataFrame:
    """Write clean bars as CSV per ticker (ascending dates) and return them read back."""
    write_csv_by_ticker(clean, path, ["date"])
    return read_csv_by_ticker(clean.sparkSession, path, CLEAN_SCHEMA)


def fill_audit_csv_sink(audit: DataFrame, path: str) -> DataFrame:
    """Write the fill audit as CSV per ticker (by column position, then date) and
    return it read back."""
    pos = F.array_position(F.array(*[F.lit(c) for c in BAR_COLS]), F.col("column_name"))
    write_csv_by_ticker(audit.withColumn("_pos", pos), path, ["_pos", "date"])
    return read_csv_by_ticker(audit.sparkSession, path, AUDIT_SCHEMA)


def report_documents(run: DailyRun, series: DataFrame, gaps_threshold: int = 5) -> DataFrame:
    """One nested quality document per ticker: validation counts, gaps, fill counts,
    outlier dates, score and run stamp."""
    gaps = gap_detect(run.bars, gaps_threshold).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("gap_start", "gap_end", "calendar_days", "business_days"))).alias("gaps"))
    sc = run.scorecard_from(series)
    doc = sc.join(gaps, "ticker", "left").select(
        "ticker",
        F.struct((F.col("n_violations") == 0).alias("valid"), "n_rows", "n_violations", "validity",
                 F.struct(*validate.CHECKS).alias("checks")).alias("validation"),
        F.coalesce("gaps", F.array().cast("array<struct<gap_start:date,gap_end:date,calendar_days:int,business_days:int>>"))
        .alias("gaps"),
        F.struct("n_values_filled", "n_filled_rows", "completeness").alias("fill"),
        F.struct("n_outliers", "outlier_dates").alias("outliers"),
        F.struct("validity", "completeness", "outlier_score", "overall", "grade", "status").alias("score"),
        F.lit(run.run_ts).alias("run_ts"))
    return doc


def daily_quality_job(spark: SparkSession, raw: DataFrame, splits: DataFrame | None,
                      dividends: DataFrame | None, out_dir: str,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The nightly batch: normalise, validate, adjust, align, fill, derive, score.

    The normalised bars are written once to ``out_dir/_bars``, as checks, gaps and event errors read them too.
    The enriched series (clean values beside the pre-fill values) is written once to
    ``out_dir/_series`` and every output is derived from that table, so the windows run
    once and the lineage of each output is cut at a written table. Outputs, each
    overwritten on a rerun: ``clean_bars`` and ``fill_audit`` (Parquet, one folder per
    ticker), ``reports`` (one JSON document per ticker), ``event_errors`` and
    ``scorecard``. Returns the scorecard read back.
    """
    out_dir = out_dir.rstrip("/")
    run = DailyRun(raw, splits, dividends, run_ts=run_ts).with_stored_bars(f"{out_dir}/_bars")
    (run.enriched.withColumn("run_ts", F.lit(run_ts))
     .write.mode("overwrite").parquet(f"{out_dir}/_series"))
    series = spark.read.parquet(f"{out_dir}/_series")
    clean = series.select(*CLEAN_COLUMNS)
    (clean.repartition("ticker").sortWithinPartitions("ticker", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ticker")
     .parquet(f"{out_dir}/clean_bars"))
    (fill.fill_audit(series).repartition("ticker").sortWithinPartitions("ticker", "column_name", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ticker")
     .parquet(f"{out_dir}/fill_audit"))
    # The folder is named by a copy of the ticker, as a partition column is left out of the documents.
    (report_documents(run, series).withColumn("for_ticker", F.col("ticker")).repartition("ticker")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("for_ticker")
     .option("ignoreNullFields", "false").json(f"{out_dir}/reports"))
    if splits is not None or dividends is not None:
        run.adjustment.event_errors().write.mode("overwrite").parquet(f"{out_dir}/event_errors")
    (run.scorecard_from(series).select(*SCORECARD_COLUMNS, F.lit(run_ts).alias("run_ts"))
     .write.mode("overwrite").parquet(f"{out_dir}/scorecard"))
    return spark.read.parquet(f"{out_dir}/scorecard")


def quality_dashboard(run: DailyRun, out_dir: str) -> DataFrame:
    """Everything a cross-ticker dashboard shows, from one run of the daily plan.

    Written to ``out_dir``: ``scorecard``, ``grade_counts``, ``alerts`` and the ranked ``events``. Returned per
    ticker: its scores, how many tickers share its grade, its alert, and its outlier events by rank.
    """
    spark = run.bars.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    series = stored(run.enriched, "_series")
    scores = stored(run.scorecard_from(series).select(*SCORECARD_COLUMNS), "scorecard")
    stored(score.grade_counts(scores), "grade_counts")
    alerts = stored(score.quality_alerts(scores), "alerts")
    events = stored(outliers.outlier_events(series), "events")
    per_grade = scores.groupBy("grade").agg(F.count("*").alias("n_same_grade"))
    per_ticker = events.groupBy("ticker").agg(
        F.count_if("severe").alias("n_severe"),
        F.sort_array(F.collect_list(F.struct("rank", "date", "log_return", "modified_z", "severe"))).alias("events"))
    return (scores.join(per_grade, "grade").join(alerts.drop("overall"), "ticker", "left").join(per_ticker, "ticker", "left")
            .select(*SCORECARD_COLUMNS, "n_same_grade", "level", "weakest", "weakest_value",
                    F.coalesce("n_severe", F.lit(0)).alias("n_severe"), "events"))


# Separates the ticker from the run or period in a composite series key.
KEY_SEP = "\u001f"


def keyed(df: DataFrame, tag: F.Column) -> DataFrame:
    """Replace ``ticker`` by the composite key; both parts are upper-cased so that the
    events' ticker normalisation leaves the key unchanged."""
    return df.withColumn("ticker", F.concat_ws(KEY_SEP, ticker_key("ticker"), F.upper(tag)))


def for_each(events: DataFrame, tags) -> DataFrame:
    """Every event once per tag, under the composite key."""
    copies = events.withColumn("_tag", F.explode(F.array(*[F.lit(t) for t in tags])))
    return keyed(copies, F.col("_tag")).drop("_tag")


def split_key(df: DataFrame, name: str) -> DataFrame:
    parts = F.split(F.col("ticker"), KEY_SEP)
    return df.withColumn(name, F.lower(parts[1])).withColumn("ticker", parts[0])


def scorecard_by_period(raw: DataFrame, splits: DataFrame, dividends: DataFrame,
                        as_of: dt.date = dt.date(2024, 12, 31), periods=PERIODS) -> DataFrame:
    """The quality scorecard of every ticker over each look-back period ending at
    ``as_of``, all periods in one run.

    Each bar is tagged with every period that keeps it, and the series key becomes
    (ticker, period); corporate actions are copied to every period of their ticker.
    One pass of the daily plan then scores every (ticker, period) series, and warm-up
    starts at each period's first bar.
    """
    bars = normalize_bars(raw)
    tags = F.array_compact(F.array(*[F.when(period_filter(p, as_of), F.lit(p)) for p in periods]))
    pbars = bars.withColumn("_p", F.explode(tags))
    pbars = keyed(pbars, F.col("_p")).drop("_p")
    run = DailyRun(bars=pbars, splits=for_each(splits, periods), dividends=for_each(dividends, periods),
                   n_bars=raw.count() * len(periods))
    sc = split_key(run.scorecard, "period")
    return sc.select("ticker", "period", "n_rows", "overall", "grade", "status")
