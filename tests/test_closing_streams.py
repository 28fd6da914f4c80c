"""Streams whose results must not depend on how their input is cut into batches:
windows that close, and a model that learns day by day."""

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from orchard.plans import events, forecasts
from orchard.streaming.closing import ClosingWindows
from orchard.streaming.sources import MAX_FILES_CONF


def in_parts(spark, folder, table, order, cuts):
    """A stored table as files in order, each one micro-batch; yields as they land."""
    rows = spark.read.parquet(os.path.join(data_dir(), f"{table}.parquet"))
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        for low, high in zip([None, *cuts], [*cuts, None]):
            part = rows.where((F.lit(low).isNull() | (F.col(order) >= low)) & (F.lit(high).isNull() | (F.col(order) < high)))
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
            yield
    finally:
        spark.conf.unset(MAX_FILES_CONF)


def test_windows_close_alike_however_the_stream_is_cut(spark, duck, base, tmp_path):
    assert_same_rows(events.closed_event_windows(spark, base), duck, events.CLOSED_EVENT_WINDOWS_SQL)
    cuts = ["2026-03-05 10:00:00", "2026-03-12", "2026-03-12 00:01:00", "2026-03-25"]
    for n, _ in enumerate(in_parts(spark, str(tmp_path), "event_envelopes", "received_at", cuts)):
        if n in (1, 4):  # several files at first, then a restart over the rest
            rows = events.closed_event_windows(spark, str(tmp_path), folder=str(tmp_path / "run"))
    assert_same_rows(rows, duck, events.CLOSED_EVENT_WINDOWS_SQL)


def plain_windows(rows, delay):
    counts, late = Counter(), Counter()
    for arrived, at, name in rows:
        if at is None:
            continue
        mark = max((a for r, a, _ in rows if r < arrived and a is not None), default=None)
        start = at // 60_000 * 60_000
        (late if mark is not None and start + 60_000 <= mark - delay else counts)[start, name] += 1
    return counts, late


@pytest.mark.parametrize("seed, delay", [(1, 60_000), (2, 0), (3, 90_500)])
def test_each_window_is_published_once_and_late_events_stay_apart(spark, tmp_path, seed, delay):
    rng, rows = random.Random(seed), []
    for i in range(150):
        at = i * 20_000 - rng.choice([0, 0, 0, 50_000, 400_000])
        rows.append((datetime.datetime(2026, 3, 1) + datetime.timedelta(seconds=i // 3), None if i % 31 == 0 else at, rng.choice(["a", "b", None])))
    windows = ClosingWindows(spark, str(tmp_path), ["name"], delay)
    cuts = sorted(rng.sample(range(1, 150), 4))
    for batch, (low, high) in enumerate(zip([0, *cuts], [*cuts, 150])):
        part = spark.createDataFrame(rows[low:high], "arrived timestamp, at long, name string")
        windows.take(part, batch)
        if batch % 2:
            windows.take(part, batch)  # a repeated batch changes nothing
    counts, late = plain_windows(rows, delay)
    closed = [((r.window, r.name), r.on_time) for r in windows.published().collect()]
    still_open = {(r.window, r.name): r.on_time for r in windows.still_open().collect()}
    assert len(closed) == len(dict(closed)) > 10 and len(still_open) < 12
    assert dict(closed) | still_open == dict(counts) and not set(dict(closed)) & set(still_open)
    assert Counter((r.window, r.name) for r in windows.late_events().collect()) == late and late


def test_sessions_are_foretold_by_the_days_before(spark, base, tmp_path):
    rows = forecasts.session_purchase_stream(spark, base).toPandas()
    assert rows.session_id.is_unique and rows.probability.between(0, 1).all()
    first = rows.day == rows.day.min()
    assert (rows[first].probability == 0.5).all()
    later = rows[~first]
    right = ((later.probability > 0.5) == later.bought).mean()
    assert right > max(later.bought.mean(), 1 - later.bought.mean()) + 0.05
    truth = spark.read.parquet(f"{base}/visit_actions.parquet").groupBy("session_id").agg(
        F.to_date(F.min("date")).alias("day"), F.max(F.col("pay_product_ids").isNotNull()).alias("bought"))
    assert {(r.session_id, r.day, r.bought) for r in truth.collect()} == set(
        rows[["session_id", "day", "bought"]].itertuples(index=False, name=None))
    # Day by day, with a restart, every session gets the forecast it had.
    for n, _ in enumerate(in_parts(spark, str(tmp_path), "visit_actions", "date", ["2026-03-04", "2026-03-05", "2026-03-20"])):
        if n in (0, 3):
            again = forecasts.session_purchase_stream(spark, str(tmp_path), folder=str(tmp_path / "run")).toPandas()
    both = rows.merge(again, on="session_id", suffixes=("", "_again"))
    assert len(both) == len(rows) == len(again)
    assert ((both.probability - both.probability_again).abs() < 0.02).all()
