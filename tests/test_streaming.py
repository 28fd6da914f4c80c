"""Streams replayed from files in several micro-batches, with late rows and a
restart from the checkpoint, against batch results."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from orchard.streaming.runner import run_available, run_keyed_totals
from orchard.streaming.windows import session_counts


def _write(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "user string, ts timestamp, n int")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return (spark.readStream.schema("user string, ts timestamp, n int").option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "*")))


def test_running_totals_survive_restart(spark):
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="state-")
    t = datetime.datetime(2026, 3, 1, 12)
    # Made-up click rows; the second file carries a late row for the first hour.
    _write(spark, src, "f1", [("a", t, 1), ("b", t, 2)])
    _write(spark, src, "f2", [("a", t + datetime.timedelta(hours=2), 3), ("a", t, 4)])
    agg = _stream(spark, src).groupBy("user").agg(F.sum("n").alias("total"))
    first = {r.user: r.total for r in run_keyed_totals(agg, ["user"], state).collect()}
    assert first == {"a": 8, "b": 2}
    _write(spark, src, "f3", [("b", t, 5)])
    again = {r.user: r.total for r in run_keyed_totals(agg, ["user"], state).collect()}
    assert again == {"a": 8, "b": 7}


def test_sessions_close_by_watermark(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    t = datetime.datetime(2026, 3, 1, 12)
    s = datetime.timedelta(seconds=1)
    _write(spark, src, "f1", [("a", t, 1), ("a", t + 5 * s, 1), ("b", t, 1)])
    _write(spark, src, "f2", [("a", t + 30 * s, 1), ("a", t + 8 * s, 1)])
    _write(spark, src, "f3", [("c", t + 600 * s, 1)])
    sessions = session_counts(_stream(spark, src), "user", "ts", "10 seconds", delay="1 minute")
    run_available(sessions, os.path.join(out, "cp"), "append", sink_path=os.path.join(out, "rows"))
    got = sorted((r.user, r.events, (r.last - r.first).seconds) for r in
                 spark.read.parquet(os.path.join(out, "rows")).collect())
    assert got == [("a", 1, 0), ("a", 3, 8), ("b", 1, 0)]
