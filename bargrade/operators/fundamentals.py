"""Point-in-time fundamentals: values as known on a date, revision histories and
reporting frequency.

Revisions are keyed by ``(ticker, field)``; every window and aggregate here partitions
on that key (or finer), whose size is bounded by the reporting history of one field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_revisions(rev: DataFrame) -> DataFrame:
    """Repeated deliveries (same ``revision_id``, identical rows) counted once."""
    return rev.dropDuplicates(["revision_id"])


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """Last day of every month from ``start``'s month to ``end``'s month."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


DEFAULT_AS_OF = (dt.date(2015, 1, 31), dt.date(2024, 12, 31))


def point_in_time(rev: DataFrame, as_of: list[dt.date] | None = None) -> DataFrame:
    """For each (ticker, field, as_of): the latest reported period known on that date and
    its latest known value (ties of known_at to the larger revision_id).

    A revision is known on ``as_of`` when ``known_at < as_of + 1 day``. The as-of
    dates are merged into each (ticker, field) history as marker rows, and a running
    maximum of ``(period_end, known_at, revision_id)`` in time order answers every
    marker at once: no join of every revision with every date.
    """
    dates = as_of if as_of is not None else month_ends(*DEFAULT_AS_OF)
    r = distinct_revisions(rev)
    best = F.struct("period_end", "known_at", "revision_id", "value")
    revs = r.select("ticker", "field", F.col("known_at").alias("t"), F.lit(0).alias("marker"),
                    F.lit(None).cast("date").alias("as_of"), best.alias("b"))
    keys = r.select("ticker", "field").distinct()
    marks = keys.select(
        "ticker", "field", F.explode(F.array(*[F.lit(d) for d in sorted(set(dates))])).alias("as_of"))
    # Known strictly before midnight UTC after as_of: a marker sorts after revisions at
    # earlier instants and before one at exactly that midnight.
    marks = marks.select("ticker", "field", F.to_utc_timestamp(F.date_add("as_of", 1), "UTC").alias("t"),
                         F.lit(1).alias("marker"), "as_of", F.lit(None).cast(revs.schema["b"].dataType).alias("b"))
    w = Window.partitionBy("ticker", "field").orderBy("t", F.col("marker").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    u = revs.unionByName(marks).withColumn("best", F.max("b").over(w))
    return u.where((F.col("marker") == 1) & F.col("best").isNotNull()).select(
        "ticker", "field", "as_of", F.col("best.period_end").alias("period_end"),
        F.col("best.value").alias("value"), F.col("best.revision_id").alias("revision_id"),
        F.col("best.known_at").alias("known_at"))


def latest_fundamentals(rev: DataFrame) -> DataFrame:
    """Per (ticker, field, period_end): revision count, original and latest value, and
    the relative change between them."""
    r = distinct_revisions(rev)
    order = F.struct("known_at", "revision_id")
    g = r.groupBy("ticker", "field", "period_end").agg(
        F.count_distinct("revision_id").cast("long").alias("n_revisions"),
        F.min_by("value", order).alias("original"), F.max_by("value", order).alias("latest"))
    ok = F.col("original").isNotNull() & F.col("latest").isNotNull() & (F.col("original") != 0)
    return g.withColumn("change", F.when(ok, F.col("latest") / F.col("original") - 1))


def frequency_check(rev: DataFrame, expected_months: int = 3) -> DataFrame:
    """Spacing of consecutive reported periods per (ticker, field), in months, counted
    as early (< expected), on time and late (> expected)."""
    p = rev.select("ticker", "field", "period_end").distinct()
    w = Window.partitionBy("ticker", "field").orderBy("period_end")
    prev = F.lag("period_end").over(w)
    gaps = p.withColumn(
        "gap", 12 * (F.year("period_end") - F.year(prev)) + (F.month("period_end") - F.month(prev)))
    return gaps.groupBy("ticker", "field").agg(
        F.count("*").cast("long").alias("n_periods"),
        F.count_if(F.col("gap") < expected_months).cast("long").alias("n_early"),
        F.count_if(F.col("gap") == expected_months).cast("long").alias("n_on_time"),
        F.count_if(F.col("gap") > expected_months).cast("long").alias("n_late"),
        F.max("gap").cast("int").alias("max_gap_months"))
