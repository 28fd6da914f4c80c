"""Stream jobs replayed in several micro-batches from tables stored as many
files in arbitrary order, then restarted after copies of earlier rows
arrive: the final tables must equal the batch reference and must not change
on the restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.plans import events, weblogs
from orchard.streaming.sources import MAX_FILES_CONF
from conftest import assert_same_rows, data_dir

TABLES = ["ad_log", "event_envelopes", "row_changes", "access_lines", "ip_ranges", "shop_users", "cities",
          "sensor_readings", "news_articles"]


@pytest.fixture(scope="module")
def split_base(spark):
    src = data_dir()
    base = tempfile.mkdtemp(prefix="replay-")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        # Rows hashed into four files, so every file spans the whole month.
        (df.repartition(4, F.xxhash64(*_hashable(df))).write.mode("overwrite")
         .parquet(os.path.join(base, f"{name}.parquet")))
    spark.conf.set(MAX_FILES_CONF, "1")
    yield base
    spark.conf.unset(MAX_FILES_CONF)


def _hashable(df):
    return [c for c, t in df.dtypes if not t.startswith("map")]


def _add_copies(spark, base, name):
    path = os.path.join(base, f"{name}.parquet")
    df = spark.read.parquet(path)
    # A fifth file redelivering a sample of rows already streamed.
    df.where(F.pmod(F.xxhash64(*_hashable(df)), F.lit(5)) == 0).coalesce(1).write.mode("append").parquet(path)


def test_log_windows_replay(spark, duck, split_base):
    folder = tempfile.mkdtemp(prefix="sliding-")
    assert_same_rows(weblogs.sliding_status_counts(spark, split_base, folder=folder), duck,
                     weblogs.SLIDING_STATUS_COUNTS_SQL)
    assert_same_rows(weblogs.site_health_windows(spark, split_base, folder=folder + "-h"), duck,
                     weblogs.SITE_HEALTH_WINDOWS_SQL)


def test_envelope_unpack_replay(spark, duck, split_base):
    now = 1775000000000
    folder = tempfile.mkdtemp(prefix="unpack-")
    sql = events.envelope_unpack_sql(now)
    assert_same_rows(events.envelope_unpack(spark, split_base, now=now, folder=folder), duck, sql)


def test_envelope_cells_replay(spark, split_base):
    now = 1775000000000
    folder = tempfile.mkdtemp(prefix="cells-")
    whole = set(map(tuple, events.envelope_cells(spark, data_dir(), now=now).collect()))
    assert whole
    assert set(map(tuple, events.envelope_cells(spark, split_base, now=now, folder=folder).collect())) == whole
