"""The stored bar table: normalised bars with ``received_at``, partitioned by month,
and merges of newly received rows into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bargrade.schemas import BAR_COLS
from bargrade.sources.bars import latest_per_key, standardize_rows

# Parts a month can be written in; small ones are merged at run time.
PARTS_PER_MONTH = 64

STORED_COLUMNS = ("ticker", "date", *BAR_COLS, "received_at")


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Write normalised bars (with ``received_at``) as the stored table, one folder per
    month, replacing the months present in ``bars``."""
    part = F.pmod(F.hash("ticker"), F.lit(PARTS_PER_MONTH))
    (_month(bars.select(*STORED_COLUMNS)).repartition("month", part)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*STORED_COLUMNS)


def upsert_bars(spark: SparkSession, path: str, batch_raw: DataFrame) -> DataFrame:
    """Merge raw rows into the stored table at ``path`` in place.

    Per (ticker, date) the newest version wins (the same rule as normalisation), new
    keys are inserted and nothing is deleted. Only the months the batch touches are
    read and rewritten (dynamic partition overwrite). The merged months are
    checkpointed to the shared checkpoint folder before the overwrite, so the write
    never reads the files it replaces. Merging the same batch again changes nothing.
    """
    batch = _month(latest_per_key(standardize_rows(batch_raw), keep_received_at=True))
    # A few names of months, as literals so that the scan skips all other folders.
    months = [r.month for r in batch.select("month").distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("month").isin(months))
    both = stored.select(*STORED_COLUMNS).unionByName(batch.select(*STORED_COLUMNS))
    merged = latest_per_key(both, keep_received_at=True).checkpoint(eager=True)
    write_bar_table(merged, path)
    return read_bar_table(spark, path)
