"""Weekday calendars: alignment, gaps, exchange trading days and holiday labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import is_weekday, weekdays_between
from bargrade.schemas import BAR_COLS


def with_next_date(bars: DataFrame) -> DataFrame:
    """Add ``next_date``, the ticker's next bar date (NULL on the last bar)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return bars.withColumn("next_date", F.lead("date").over(w))


def align_weekdays(bars: DataFrame, value_cols=BAR_COLS, reached: bool = False) -> DataFrame:
    """Every weekday from each ticker's first to last bar date, with ``present``.

    Each bar emits the days up to the day before the next bar, so the expansion reuses
    the bars' partitioning and needs no per-ticker min/max join. Weekend bars emit no
    row of their own; a ticker with only weekend bars has no rows. Holidays are ordinary
    weekdays here. ``bars`` may already carry ``next_date``. With ``reached``, a column of that
    name has the date of the bar that brought the series to this day: its own, or the next one's.
    """
    if "next_date" not in bars.columns:
        bars = with_next_date(bars)
    end = F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("date"))
    days = bars.select(
        "ticker", F.col("date").alias("bar_date"), "next_date", *value_cols,
        F.explode(F.sequence(F.col("date"), end)).alias("d"),
    ).where(is_weekday("d"))
    present = F.col("d") == F.col("bar_date")
    return days.select(
        "ticker", F.col("d").alias("date"),
        *[F.when(present, F.col(c)).alias(c) for c in value_cols],
        present.alias("present"),
        *([F.when(present, F.col("d")).otherwise(F.col("next_date")).alias("reached")] if reached else []),
    )


def gap_detect(bars: DataFrame, threshold: int = 5) -> DataFrame:
    """Gaps of at least ``threshold`` calendar days between consecutive bar dates.

    ``business_days`` is the inclusive weekday count minus 2, floored at 0; holidays
    count as weekdays.
    """
    if not isinstance(threshold, int) or threshold < 1:
        raise ValueError("threshold must be an integer >= 1")
    w = Window.partitionBy("ticker").orderBy("date")
    prev = bars.select("ticker", "date").distinct().select(
        "ticker", F.lag("date").over(w).alias("gap_start"), F.col("date").alias("gap_end"))
    days = F.datediff("gap_end", "gap_start")
    return prev.where(F.col("gap_start").isNotNull() & (days >= threshold)).select(
        "ticker", "gap_start", "gap_end", days.cast("int").alias("calendar_days"),
        F.greatest(weekdays_between("gap_start", "gap_end") - 2, F.lit(0)).cast("int").alias("business_days"),
    )


def exchanges(holidays: DataFrame, instruments: DataFrame) -> DataFrame:
    return holidays.select("exchange").union(instruments.select("exchange")).where(
        F.col("exchange").isNotNull()).distinct()


def trading_days(holidays: DataFrame, instruments: DataFrame,
                 start: dt.date = dt.date(2015, 1, 2), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Open sessions per exchange: weekdays in ``[start, end]`` minus its holidays.

    Each exchange row generates its weekdays (about 260 a year, sized by the
    parameters); holidays are removed with an anti join.
    """
    days = exchanges(holidays, instruments).select(
        "exchange", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")).where(is_weekday("date"))
    hol = holidays.select("exchange", F.col("holiday_date").alias("date"))
    return days.join(hol, ["exchange", "date"], "left_anti").select("exchange", "date")


def gap_classify(aligned: DataFrame, instruments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Label each aligned weekday without a bar 'holiday' or 'feed_failure'."""
    inst = instruments.select(F.upper(F.trim("ticker")).alias("ticker"), "exchange")
    hol = holidays.select("exchange", F.col("holiday_date").alias("date"), F.lit(True).alias("is_holiday")).distinct()
    missing = aligned.where(~F.col("present")).select("ticker", "date").join(inst, "ticker", "left")
    return missing.join(hol, ["exchange", "date"], "left").select(
        "ticker", "date", "exchange",
        F.when(F.col("is_holiday"), "holiday").otherwise("feed_failure").alias("label"))


def off_calendar_bars(bars: DataFrame, instruments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Bars on a weekend ('weekend') or on a holiday of the ticker's exchange ('holiday')."""
    inst = instruments.select(F.upper(F.trim("ticker")).alias("ticker"), "exchange")
    hol = holidays.select("exchange", F.col("holiday_date").alias("date"), F.lit(True).alias("is_holiday")).distinct()
    b = bars.select("ticker", "date", "close").join(inst, "ticker", "inner").join(hol, ["exchange", "date"], "left")
    reason = F.when(~is_weekday("date"), "weekend").when(F.col("is_holiday"), "holiday")
    return b.select("ticker", "date", "exchange", reason.alias("reason"), "close").where(F.col("reason").isNotNull())


def exchange_completeness(bars: DataFrame, instruments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Completeness of each listed ticker against its exchange's real trading days.

    Expected days are counted arithmetically (weekdays in the span minus the exchange's
    weekday holidays in it), so no calendar is materialised per ticker.
    """
    inst = instruments.select(F.upper(F.trim("ticker")).alias("ticker"), "exchange")
    hol = holidays.select("exchange", F.col("holiday_date").alias("hdate")).distinct().where(is_weekday("hdate"))
    b = bars.select("ticker", "date").join(inst, "ticker", "inner")
    b = b.join(hol.withColumnRenamed("hdate", "date").withColumn("is_holiday", F.lit(True)),
               ["exchange", "date"], "left")
    on_day = is_weekday("date") & F.col("is_holiday").isNull()
    per = b.groupBy("ticker", "exchange").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"),
        F.count_if(on_day).cast("long").alias("n_present"),
        F.count_if(~on_day).cast("long").alias("n_off_calendar"))
    hol_in_span = per.join(hol, "exchange").where(
        (F.col("hdate") >= F.col("lo")) & (F.col("hdate") <= F.col("hi"))
    ).groupBy("ticker").agg(F.count("*").cast("long").alias("n_hol"))
    out = per.join(hol_in_span, "ticker", "left").withColumn(
        "expected", (weekdays_between("lo", "hi") - F.coalesce("n_hol", F.lit(0))).cast("long"))
    return out.select(
        "ticker", "exchange", "expected", "n_present",
        (F.col("expected") - F.col("n_present")).alias("n_missing"), "n_off_calendar",
        F.when(F.col("expected") > 0, F.col("n_present") / F.col("expected")).otherwise(F.lit(1.0)).alias("completeness"))
