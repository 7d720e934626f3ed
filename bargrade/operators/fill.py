"""Forward fill of the aligned weekday series, with a cell-level audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bargrade.schemas import BAR_COLS, PRICE_COLS

_POS = {c: i for i, c in enumerate(BAR_COLS, start=1)}


def past(partition: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def fill_columns(aligned: DataFrame) -> DataFrame:
    """Add ``orig_<c>`` (the aligned value) and the filled value under each column name.

    Prices take the last non-null value at or before the date, without limit (leading
    nulls stay); missing volume becomes 0 and is never carried. Filling twice changes
    nothing.
    """
    w = past()
    out = aligned
    for c in BAR_COLS:
        out = out.withColumnRenamed(c, f"orig_{c}")
    filled = [F.last(f"orig_{c}", ignorenulls=True).over(w).alias(c) for c in PRICE_COLS]
    return out.select("*", *filled, F.coalesce("orig_volume", F.lit(0.0)).alias("volume"))


def forward_fill(aligned: DataFrame) -> DataFrame:
    return fill_columns(aligned).select("ticker", "date", *BAR_COLS)


def volume_zero_fill(aligned: DataFrame) -> DataFrame:
    """Missing volume replaced by 0 on aligned rows, with ``was_null``."""
    return aligned.select("ticker", "date", F.coalesce("volume", F.lit(0.0)).alias("volume"),
                          F.col("volume").isNull().alias("was_null"))


def audit_rows(filled: DataFrame) -> DataFrame:
    """One row per aligned cell whose original and new value are not equal.

    A comparison involving NULL counts as not equal, so a cell that stays NULL is logged
    from NULL to NULL. Input is :func:`fill_columns` output (old and new side by side),
    so no join of two frames is needed.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(_POS[c]).alias("col_pos"),
                 F.col(f"orig_{c}").alias("original_value"), F.col(c).alias("new_value"))
        for c in BAR_COLS
    ])
    exploded = filled.select("ticker", "date", F.inline(cells))
    same = F.coalesce(F.col("original_value") == F.col("new_value"), F.lit(False))
    return exploded.where(~same)


def fill_audit(filled: DataFrame) -> DataFrame:
    return audit_rows(filled).select("ticker", "date", "column_name", "original_value", "new_value")


def any_null_before_fill() -> F.Column:
    return F.greatest(*[F.col(f"orig_{c}").isNull() for c in BAR_COLS])


def values_filled() -> F.Column:
    """Audit rows of one aligned row, counted without exploding."""
    return sum((F.when(F.coalesce(F.col(f"orig_{c}") == F.col(c), F.lit(False)), 0).otherwise(1)
                for c in BAR_COLS), F.lit(0))


def fill_summary(filled: DataFrame) -> DataFrame:
    """Per ticker with aligned rows: counts of filled cells and rows, and completeness."""
    out = filled.groupBy("ticker").agg(
        F.count("*").cast("long").alias("n_aligned"),
        F.sum(values_filled()).cast("long").alias("n_values_filled"),
        F.count_if(any_null_before_fill()).cast("long").alias("n_rows_with_fills"),
    )
    return out.withColumn(
        "completeness", 1 - F.col("n_rows_with_fills") / F.greatest(F.col("n_aligned"), F.lit(1)))


def audit_preview(audit: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` audit rows per ticker by column position, then date (top-k per
    ticker, which Spark plans as a window group limit)."""
    pos = F.create_map(*[x for c in BAR_COLS for x in (F.lit(c), F.lit(_POS[c]))])[F.col("column_name")]
    w = Window.partitionBy("ticker").orderBy(pos, F.col("date"))
    ranked = audit.withColumn("pos", F.row_number().over(w))
    return ranked.where(F.col("pos") <= n).select(
        "ticker", F.col("pos").cast("int"), "date", "column_name", "original_value", "new_value")
