"""Closes that repeat for days, a common sign of a frozen feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stale_close_runs(feeds: dict[str, DataFrame], threshold: int = 5) -> DataFrame:
    """Runs of more than ``threshold`` consecutive weekday bars with exactly the same close.

    ``feeds`` maps a feed's name to its ``ticker, date, close``. Weekend bars and bars without a close
    count as absent, and absent days neither end nor lengthen a run. ``ongoing`` marks a run that
    reaches the ticker's last bar in that feed.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    bars = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("feed"), "ticker", "date", F.nanvl("close", F.lit(None)).alias("close"))
                                          for name, df in feeds.items()))
    series = Window.partitionBy("feed", "ticker")
    in_order = series.orderBy("date")
    bars = bars.where(F.col("close").isNotNull() & (F.weekday("date") < 5))
    changed = F.coalesce((F.col("close") != F.lag("close").over(in_order)).cast("int"), F.lit(0))
    runs = (bars.withColumn("changed", changed).withColumn("last", F.max("date").over(series))
            .withColumn("run", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("feed", "ticker", "run").agg(
                F.min("date").alias("run_start"), F.max("date").alias("run_end"), F.count("*").alias("n_days"),
                F.first("close").alias("close"), F.first("last").alias("last")))
    return runs.where(F.col("n_days") > threshold).select(
        "feed", "ticker", "run_start", "run_end", "n_days", "close", (F.col("run_end") == F.col("last")).alias("ongoing"))
