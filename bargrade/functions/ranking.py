"""Global ranking without gathering all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` across all rows.

    The rows are checkpointed, range-partitioned and sorted on ``order``, then
    checkpointed again to the shared checkpoint folder so partition numbering is
    stable. Each row's rank is its position inside its partition (the low bits of
    ``monotonically_increasing_id``) plus the sizes of all earlier partitions; the per-partition size table has one row
    per partition, so it is small enough to broadcast. ``order`` must be a total order
    for the ranks to be deterministic.
    """
    # Range partitioning samples its input in a separate job; checkpointing the input
    # first means that job, and the sort, read stored rows instead of re-running the
    # plan that produced them.
    keyed = df.withColumn("_rk", F.struct(*[c for c in order])).checkpoint(eager=True)
    sorted_ = keyed.repartitionByRange(F.col("_rk")).sortWithinPartitions("_rk")
    sorted_ = sorted_.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_pid = sorted_.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    sizes = with_pid.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return with_pid.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local")).cast("long")).drop("_rk", "_mid", "_pid", "_local", "_off")
