"""Continuous tick job: de-duplicate, validate, score and route quote ticks as they
arrive, and build one-minute bars, with exactly-once outputs across restarts.

The stream is read with a declared schema; ticks arrive in ``seq`` order. Lateness is
defined per tick: a tick is late when its event time is more than five minutes before
the greatest event time of all ticks with a smaller ``seq``. Spark's watermark advances
per micro-batch, so the results would depend on batch boundaries; instead every
micro-batch is processed with ``foreachBatch`` against state carried in tables:

* the ticks validated so far, to drop repeated deliveries that arrive in a later batch;
* the running maximum event time;
* per ticker, the last finalised usable ticks (rolling context) and those not yet final;
* per (ticker, minute), partial bars of minutes that can still change.

A usable tick is final once no future on-time tick can sort before it in (event time,
seq) order: future on-time ticks have event times at or after ``max - lateness``, so
every pending tick at or before that horizon is final.

**Restarts.** Each micro-batch replaces its own outputs and writes its state beside its
predecessor's, which a repeated batch reads again. A commit is recorded last, and only
committed outputs are read. ``finish()`` writes what is still pending as the closing of
the last micro-batch and leaves the state alone. It can therefore be repeated, and ticks
that arrive afterwards continue as if it had never run: its outputs no longer count then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bargrade.functions.columns import false_if_null, utc_minute, with_rolling_robust_score
from bargrade.operators.returns import log_return
from bargrade.operators.ticks import ROWS_PER_BLOCK, is_print, session_of, with_block
from bargrade.schemas import QUOTE_TICKS

LATENESS = dt.timedelta(minutes=5)
WINDOW, MIN_PERIODS, THRESHOLD = 63, 20, 3.5
MINUTE = 60_000_000  # microseconds
ROWS_PER_SORT = 1 << 18  # ticks that a task puts in order of arrival

TICK = "seq long, ticker string, event_time timestamp"
ROUTED = f"{TICK}, valid boolean, modified_z double, route string, reason string"
ROUTES = ("alert", "clean", "late")
OUTPUTS = {
    "validated": f"{TICK}, crossed boolean, missing_quote boolean, bad_last boolean, bad_size boolean, valid boolean",
    "outliers": f"{TICK}, mid double, ret double, modified_z double, is_outlier boolean",
    **{f"routes/{r}": ROUTED for r in ROUTES},
    "minute_bars": "ticker string, minute timestamp, session string, open double, high double, low double, "
                   "close double, volume double, n_prints long",
}


def read_tick_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(QUOTE_TICKS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def validation_flags(df: DataFrame) -> DataFrame:
    """Structural checks of one tick: crossed, missing quote, bad last price, bad size."""
    crossed = false_if_null(F.col("bid") > F.col("ask"))
    missing = F.col("bid").isNull() | F.col("ask").isNull()
    bad_last = F.col("last").isNull() | F.isnan("last")
    bad_size = F.coalesce(F.col("size") <= 0, F.lit(True))
    return df.withColumns({"crossed": crossed, "missing_quote": missing, "bad_last": bad_last,
                           "bad_size": bad_size}).withColumn(
        "valid", ~(F.col("crossed") | F.col("missing_quote") | F.col("bad_last") | F.col("bad_size")))


def distinct_with_prior_max(df: DataFrame, seed: F.Column, block: int) -> DataFrame:
    """One row for each seq, with ``prior_max``: the greatest event time of all rows with a
    smaller seq (and the ``seed`` carried from earlier batches).

    A running maximum within fixed seq blocks, plus the maxima of earlier blocks from a
    table with one row per block, so no single task sees the whole batch. Repeats lie
    beside each other there, so they need no pass of their own.
    """
    b = with_block(df, block)
    w = Window.partitionBy("_blk").orderBy("seq")
    b = b.withColumns({"_in": F.max("event_time").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                       "_repeat": F.lag("seq").over(w).eqNullSafe(F.col("seq"))}).where(~F.col("_repeat"))
    blocks = with_block(df, block).groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
    blocks = blocks.withColumn("_before", F.max("_bmax").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    b = b.join(blocks.select("_blk", "_before"), "_blk")
    return b.withColumn("prior_max", F.greatest("_in", "_before", seed)).drop("_blk", "_in", "_before", "_repeat")


def in_series_blocks(ticks: DataFrame, rows_per_block: int, carried: int) -> DataFrame:
    """Cut each ticker's ticks, in time order, into blocks that start with copies of the rows before them.

    Adds ``block``, and ``copied`` for the up to ``carried`` leading copies, so that a trailing window
    inside a block sees all it needs and no task holds a whole busy ticker. A tick's position is its rank
    within its minute plus the ticks of the earlier minutes.
    """
    if rows_per_block < carried:
        raise ValueError("a block must hold at least the carried rows")
    ticks = ticks.withColumn("_minute", utc_minute(F.col("event_time")))
    earlier = Window.partitionBy("ticker").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = ticks.groupBy("ticker", "_minute").agg(F.count("*").alias("_n")).select(
        "ticker", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("ticker", "_minute").orderBy("event_time", "seq"))
    ticks = ticks.withColumn("_rank", rank).join(minutes, ["ticker", "_minute"])
    position = F.col("_before") + F.col("_rank") - 1
    block = F.floor(position / rows_per_block)
    own = F.struct(block.alias("block"), F.lit(False).alias("copied"))
    following = F.when(F.pmod(position, F.lit(rows_per_block)) >= rows_per_block - carried,
                       F.struct((block + 1).alias("block"), F.lit(True).alias("copied")))
    return ticks.select("*", F.inline(F.array_compact(F.array(own, following)))).drop("_minute", "_before", "_rank")


class TickStreamJob:
    """Runs the tick stream into ``out_dir`` with its checkpoint and state under it.

    ``scores`` and ``bars`` switch off what is not needed: outliers with routes, and minute bars. Keep
    them as they are over the life of ``out_dir``.
    """

    def __init__(self, spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
                 lateness: dt.timedelta = LATENESS, scores: bool = True, bars: bool = True,
                 rows_per_block: int = ROWS_PER_BLOCK):
        self.spark = spark
        self.source = source
        self.out = out_dir.rstrip("/")
        self.max_files = max_files
        self.lateness = int(lateness.total_seconds() * 1_000_000)
        self.scores, self.bars = scores, bars
        self.rows_per_block = rows_per_block

    # Tables ------------------------------------------------------------------------
    # Micro-batch n writes version 2n of each output, and its closing by finish() version 2n + 1.

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _write(self, df: DataFrame, name: str, version: int) -> None:
        """Replace what this version wrote to an output."""
        (df.withColumn("version", F.lit(version)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self.path(name)))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(f"{OUTPUTS[name]}, version long").parquet(self.path(name))

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """The rows written to a folder of the job that the next batch overwrites, and read back."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def _state(self, name: str, batch: int) -> str:
        """Where a micro-batch keeps a state table: two folders in turn, so that its predecessor's stays."""
        return f"_state/{name}/{batch % 2}"

    def _with_state(self, df: DataFrame, name: str, prior: int) -> DataFrame:
        """The rows together with the state that micro-batch ``prior`` left, if there was one."""
        if prior < 0:
            return df
        return self.spark.read.parquet(self.path(self._state(name, prior))).select(df.columns).unionByName(df)

    def _commit(self, version: int) -> None:
        self.spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(self.path("_commits"))

    def _committed(self) -> DataFrame:
        return self.spark.read.schema("version long").parquet(self.path("_commits"))

    # One micro-batch ---------------------------------------------------------------
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._process(batch_df, batch_id, closing=False)

    def _process(self, arrived: DataFrame, batch: int, closing: bool) -> None:
        version, prior = (2 * batch + 1, batch) if closing else (2 * batch, batch - 1)
        fresh = arrived
        lo, hi, n, newest = arrived.agg(F.min("seq"), F.max("seq"), F.count("*"), F.max(F.unix_micros("event_time"))).first()
        if prior >= 0 and lo is not None:
            seen = self._read("validated").where((F.col("version") < version) & F.col("seq").between(lo, hi))
            fresh = fresh.join(seen.select("seq"), "seq", "left_anti")

        before = None if prior < 0 else self.spark.read.parquet(self.path(self._state("latest", prior))).first()[0]
        latest = max((t for t in (before, newest) if t is not None), default=None)
        horizon = None if closing or latest is None else latest - self.lateness

        width = (hi - lo + 1) * min(self.rows_per_block, ROWS_PER_SORT) // n + 1 if n else 1
        ticks = distinct_with_prior_max(fresh, F.timestamp_micros(F.lit(before).cast("long")), width)
        late = false_if_null(F.unix_micros("event_time") < F.unix_micros("prior_max") - self.lateness)
        ticks = validation_flags(ticks.withColumn("late", late))
        ticks = ticks.withColumn("usable", ~F.col("late") & ~F.col("missing_quote") & ~F.col("crossed"))
        ticks = self._stored(ticks, "_scratch/ticks")
        self._write(ticks.select("seq", "ticker", "event_time", "crossed", "missing_quote", "bad_last",
                                 "bad_size", "valid"), "validated", version)

        states = {"latest": self.spark.range(1).select(F.lit(latest).cast("long").alias("latest"))}
        if self.scores:
            states["rolling"] = self._score(ticks, version, prior, horizon)
        if self.bars:
            states["open_minutes"] = self._bars(ticks, version, prior, horizon)
        if not closing:
            for name, rows in states.items():
                self._stored(rows, self._state(name, batch))
        self._commit(version)

    def _score(self, ticks: DataFrame, version: int, prior: int, horizon: int | None) -> DataFrame:
        """Write rolling robust scores of finalised usable ticks and routes of all ticks; return what to carry on."""
        new = ticks.where("usable").select(
            "ticker", "seq", "event_time", ((F.col("bid") + F.col("ask")) / 2).alias("mid"),
            F.lit(None).cast("double").alias("ret"), F.lit(False).alias("ctx"), "valid")
        pool = self._with_state(new, "rolling", prior)
        is_final = F.lit(True) if horizon is None else F.unix_micros("event_time") <= horizon
        # Pending rows are scored only once final; context rows come first in the order.
        fin = in_series_blocks(pool.where(F.col("ctx") | is_final), self.rows_per_block, WINDOW)
        w = Window.partitionBy("ticker", "block").orderBy("event_time", "seq")
        fin = fin.withColumn("_prev", F.lag("mid").over(w)).withColumn(
            "ret", F.when(F.col("ctx"), F.col("ret")).otherwise(log_return(F.col("mid"), F.col("_prev"))))
        fin = with_rolling_robust_score(fin, "ret", w.rowsBetween(-(WINDOW - 1), 0), MIN_PERIODS, "_z")
        # A tick's own return decides its score; a null return (a ticker's first tick) has 0.
        fin = fin.withColumn("modified_z", F.when(F.col("ret").isNull(), F.lit(0.0)).otherwise(F.col("_z")))
        fin = fin.withColumn("is_outlier", F.abs("modified_z") > THRESHOLD)
        fin = self._stored(fin.where(~F.col("copied")), "_scratch/final")
        emitted = fin.where(~F.col("ctx"))
        self._write(emitted.select("seq", "ticker", "event_time", "mid", "ret", "modified_z", "is_outlier"),
                    "outliers", version)

        # Routes: ticks that are not usable are decided now; usable ones when final.
        now = ticks.where(~F.col("usable")).select(
            "seq", "ticker", "event_time", "valid", "late", F.lit(None).cast("double").alias("modified_z"),
            F.lit(False).alias("is_outlier"))
        later = emitted.select("seq", "ticker", "event_time", "valid", F.lit(False).alias("late"),
                               "modified_z", "is_outlier")
        routed = now.unionByName(later)
        reason = (F.when(F.col("late"), "late").when(~F.col("valid"), "invalid")
                  .when(F.col("is_outlier"), "outlier"))
        routed = routed.withColumn("reason", reason).withColumn(
            "route", F.when(F.col("late"), "late").when(F.col("reason").isNotNull(), "alert").otherwise("clean"))
        routed = routed.select("seq", "ticker", "event_time", "valid", "modified_z", "route", "reason")
        for r in ROUTES:
            self._write(routed.where(F.col("route") == r), f"routes/{r}", version)

        newest = Window.partitionBy("ticker").orderBy(F.col("event_time").desc(), F.col("seq").desc())
        context = fin.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") < WINDOW)
        return context.withColumn("ctx", F.lit(True)).select(pool.columns).unionByName(
            pool.where(~(F.col("ctx") | is_final)))

    def _bars(self, ticks: DataFrame, version: int, prior: int, horizon: int | None) -> DataFrame:
        """Merge partial minute bars with open minutes and write those that closed; return the others."""
        order = F.struct("event_time", "seq")
        p = ticks.where(~F.col("late") & is_print())
        part = p.groupBy("ticker", utc_minute(F.col("event_time")).alias("minute")).agg(
            F.min(order).alias("k0"), F.min_by("last", order).alias("open"),
            F.max(order).alias("k1"), F.max_by("last", order).alias("close"),
            F.max("last").alias("high"), F.min("last").alias("low"), F.sum("size").alias("volume"),
            F.count("*").cast("long").alias("n_prints"))
        merged = self._with_state(part, "open_minutes", prior).groupBy("ticker", "minute").agg(
            F.min("k0").alias("k0"), F.min_by("open", "k0").alias("open"), F.max("k1").alias("k1"),
            F.max_by("close", "k1").alias("close"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.sum("volume").alias("volume"), F.sum("n_prints").cast("long").alias("n_prints"))
        closed = F.lit(True) if horizon is None else F.unix_micros("minute") + MINUTE <= horizon
        merged = self._stored(merged.withColumn("_closed", closed), "_scratch/minutes")
        self._write(merged.where("_closed").select(
            "ticker", "minute", session_of(F.col("minute")).alias("session"), "open", "high", "low", "close",
            "volume", "n_prints"), "minute_bars", version)
        return merged.where(~F.col("_closed")).drop("_closed")

    # Driving the stream ------------------------------------------------------------
    def run_available(self) -> None:
        """Process everything available now, then stop (restartable from the checkpoint)."""
        q = (read_tick_stream(self.spark, self.source, self.max_files).writeStream
             .foreachBatch(self.process).option("checkpointLocation", self.path("_checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def finish(self) -> None:
        """The input is complete: finalise every pending tick and open minute.

        May be repeated, also after a stop halfway. Call it again after further input.
        """
        self._commit(-2)  # stands for no micro-batch, so that there is always a commit to read
        last = self._committed().where("version % 2 = 0").agg(F.max("version")).first()[0]
        self._process(self.spark.createDataFrame([], QUOTE_TICKS), last // 2, closing=True)

    def output(self, name: str) -> DataFrame:
        """An output's committed rows; those of ``finish()`` count until another micro-batch follows."""
        last = self._committed().agg(F.max("version")).first()[0]
        version = F.col("version")
        return self._read(name).where((version == last) | ((version < last) & (version % 2 == 0))).drop("version")
