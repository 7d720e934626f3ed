"""Two-vendor reconciliation of daily bars: a per-field decision log and the single
reconciled bar table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargrade.functions.columns import nan_to_null
from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import ticker_key

PRICE_THRESHOLD = 0.005
VOLUME_THRESHOLD = 0.05


def _paired(source1: DataFrame, source2: DataFrame) -> DataFrame:
    s1 = source1.select("ticker", "date", *[F.col(c).alias(f"{c}_1") for c in BAR_COLS], F.lit(True).alias("in1"))
    s2 = source2.select("ticker", "date", *[nan_to_null(F.col(c)).alias(f"{c}_2") for c in BAR_COLS],
                        F.lit(True).alias("in2"))
    return s1.join(s2, ["ticker", "date"], "full")


def vendor_bars_as_source(vendor: DataFrame) -> DataFrame:
    return vendor.select(ticker_key("ticker").alias("ticker"), F.col("bar_date").alias("date"), *BAR_COLS)


def decisions(source1: DataFrame, source2: DataFrame, price_threshold: float = PRICE_THRESHOLD,
              volume_threshold: float = VOLUME_THRESHOLD) -> DataFrame:
    """One row per key present in either source and per field: both values, relative
    difference against source 1, the flag, the chosen value and the decision.

    Source 1 is trusted. Both sources are joined once on the key and the five fields are
    unpacked with ``inline``, so there is one shuffle for the whole log.
    """
    p = _paired(source1, source2)
    cells = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"{c}_1").alias("value_1"), F.col(f"{c}_2").alias("value_2"),
                 F.lit(volume_threshold if c == "volume" else price_threshold).alias("thr"))
        for c in BAR_COLS])
    x = p.select("ticker", "date", "in1", "in2", F.inline(cells))
    v1, v2 = F.col("value_1"), F.col("value_2")
    rel = F.when(v1.isNotNull() & v2.isNotNull() & (v1 != 0), F.abs(v2 - v1) / F.abs(v1))
    x = x.withColumn("rel_diff", rel).withColumn("flagged", F.coalesce(F.col("rel_diff") > F.col("thr"), F.lit(False)))
    decision = (F.when(F.col("flagged"), "source1")
                .when(v1.isNotNull() & v2.isNotNull(), "agree")
                .when(v1.isNotNull(), "only_source1")
                .otherwise("only_source2"))
    return x.select("ticker", "date", "field", "value_1", "value_2", "rel_diff", "flagged",
                    F.coalesce(v1, v2).alias("chosen"), decision.alias("decision"),
                    F.when(F.col("in1") & F.col("in2"), "both").when(F.col("in1"), "source1")
                    .otherwise("source2").alias("sources"))


def reconciled_bars(log: DataFrame) -> DataFrame:
    """One bar per key from the decision log: the chosen value of each field, the number
    of flagged fields, and which sources had the key.

    The log of one key is produced by one row of the joined sources, so after the
    ``inline`` it is still partitioned by the key and this aggregate adds no shuffle
    when built from :func:`decisions` in the same plan.
    """
    return log.groupBy("ticker", "date").agg(
        *[F.max_by("chosen", F.col("field") == c).alias(c) for c in BAR_COLS],
        F.count_if("flagged").cast("int").alias("n_flagged"), F.first("sources").alias("sources"))


def decision_log(log: DataFrame) -> DataFrame:
    return log.drop("sources")
