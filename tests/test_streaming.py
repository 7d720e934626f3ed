"""The tick stream gives the same final outputs whatever the batch boundaries, and
after a stop and restart from its checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bargrade.operators import ticks
from bargrade.sources.tables import Tables
from bargrade.schemas import QUOTE_TICKS
from bargrade.streaming.ticks import OUTPUTS, TickStreamJob
from compare import assert_same_frames


def _split_into_files(spark, root, folder, n):
    """The stored ticks written as ``n`` files in arrival (seq) order."""
    q = Tables(spark, root).quote_ticks
    cuts = q.approxQuantile("seq", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(n):
        part = q
        if bounds[i] is not None:
            part = part.where(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("seq") <= bounds[i + 1])
        p = os.path.join(folder, f"part{i}")
        part.orderBy("seq").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))


def test_batches_and_restart_do_not_change_results(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_into_files(spark, root, os.path.join(work, "parts"), 4)

    src = os.path.join(work, "src")
    os.makedirs(src)
    for i, p in enumerate(parts[:2]):
        os.link(_files(p)[0], os.path.join(src, f"t{i}.parquet"))
    staged = TickStreamJob(spark, src, os.path.join(work, "staged"), max_files=1, rows_per_block=100)
    staged.run_available()
    staged.finish()
    for i, p in enumerate(parts[2:], start=2):
        os.link(_files(p)[0], os.path.join(src, f"t{i}.parquet"))
    staged.run_available()
    staged.finish()

    whole = TickStreamJob(spark, src, os.path.join(work, "whole"))
    whole.run_available()
    whole.finish()

    for name in OUTPUTS:
        a, b = staged.output(name), whole.output(name)
        assert_same_frames(a, b, name)

    q = Tables(spark, root).quote_ticks
    v = staged.output("validated")
    assert v.count() == q.select("seq").distinct().count() == v.select("seq").distinct().count()
    routed = sum(staged.output(f"routes/{r}").count() for r in ("alert", "clean", "late"))
    assert routed == v.count()
    # Without late prints the streamed minute bars are the batch minute bars.
    late = staged.output("routes/late").select("seq")
    on_time = ticks.distinct_ticks(q).join(late, "seq", "left_anti")
    batch_bars = ticks.intraday_bars(on_time)
    sb = staged.output("minute_bars")
    assert_same_frames(sb, batch_bars.select(*sb.columns), "minute_bars")


class Stopped(Exception):
    """Stands for a lost process in the test below."""


def test_quiet_batches_stops_and_repeats_change_nothing(spark, tmp_path):
    """Made-up ticks every 20 seconds, one batch without any, a stop at each write of finish(), more ticks after it."""
    start = dt.datetime(2024, 1, 2, 15, tzinfo=dt.timezone.utc)
    rows = [("AAA", i, start + dt.timedelta(seconds=20 * i), 10 + i % 5 / 10, 10.2 + i % 5 / 10, 10.1, 5.0, "V", None) for i in range(60)]

    def table(some):
        return spark.createDataFrame(some, QUOTE_TICKS)

    def rows_of(job):
        return {name: sorted(map(str, job.output(name).collect())) for name in OUTPUTS}

    whole = TickStreamJob(spark, "", str(tmp_path / "whole"))
    whole.process(table(rows), 0)
    whole.finish()

    job = TickStreamJob(spark, "", str(tmp_path / "disturbed"))
    for batch, some in enumerate((rows[:30], [], rows[25:40])):
        job.process(table(some), batch)
    write = job._write
    for stop_at in range(len(OUTPUTS)):
        done = []

        def stopping(df, name, version):
            if len(done) == stop_at:
                raise Stopped
            done.append(name)
            write(df, name, version)

        job._write = stopping
        with pytest.raises(Stopped):
            job.finish()
    job._write = write
    job.finish()
    job.finish()
    assert job.output("validated").count() == 40
    job.process(table(rows[40:]), 3)
    job.process(table(rows[40:]), 3)  # a batch repeated after a restart
    job.finish()
    assert rows_of(job) == rows_of(whole)


def test_quotes_of_zero_do_not_stop_the_stream(spark, tmp_path):
    """Made-up quotes: an empty book sends bid and ask as 0 twice in a row."""
    start = dt.datetime(2024, 1, 2, 15, tzinfo=dt.timezone.utc)
    quotes = [10.0, 0.0, 0.0, 10.0]
    rows = [("AAA", i, start + dt.timedelta(seconds=i), q, q, 10.0, 5.0, "V", None) for i, q in enumerate(quotes)]
    job = TickStreamJob(spark, "", str(tmp_path / "job"), bars=False)
    job.process(spark.createDataFrame(rows, QUOTE_TICKS), 0)
    job.finish()
    found = [(r.ret, r.modified_z) for r in job.output("outliers").orderBy("seq").collect()]
    assert found == [(None, 0.0), (float("-inf"), 0.0), (None, 0.0), (float("inf"), 0.0)]
    assert job.output("routes/clean").count() == 4
