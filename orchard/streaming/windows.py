"""Event-time windowed aggregates for streams (they run on tables too).

Each takes a watermark delay: state for windows older than the watermark
is dropped and rows arriving after it are ignored, which bounds state on an
endless stream. Counts use update mode into a keyed table, or append mode
when only closed windows should be emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_counts(stream: DataFrame, ts: str, size: str, keys: Sequence[str] = (),
                    delay: str = "10 minutes") -> DataFrame:
    """Rows per fixed window of `size` (and keys)."""
    return (stream.withWatermark(ts, delay)
            .groupBy(F.window(ts, size).alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "rows"))


def sliding_counts(stream: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str] = (),
                   delay: str = "10 minutes") -> DataFrame:
    """Rows per overlapping window of `size` starting every `slide`."""
    return (stream.withWatermark(ts, delay)
            .groupBy(F.window(ts, size, slide).alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "rows"))


def session_counts(stream: DataFrame, key: str, ts: str, gap: str, delay: str = "10 minutes") -> DataFrame:
    """Per key, sessions that close after `gap` without events: first and
    last event time and the number of events."""
    return (stream.withWatermark(ts, delay)
            .groupBy(key, F.session_window(ts, gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("events"), F.min(ts).alias("first"), F.max(ts).alias("last"))
            .select(key, "first", "last", "events"))
