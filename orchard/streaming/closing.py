"""Counts per event-time window, published once, when a window closes.

A window closes as soon as an event has arrived that is `delay` later than the
window's end. What arrives for it afterwards is late: it goes to an output of its
own and the published count stays. Whether an event is late follows from arrival
times alone, so the results don't depend on how a stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.streaming.keyed_table import list_versions


class ClosingWindows:
    """Open windows, published counts and late events under one folder.

    Every batch writes folders named by its id, from those of the batch before it.
    So a repeated batch writes the same again, a restart goes on from the last
    finished batch, and closed windows are forgotten. Events are rows of ``arrived``
    (timestamp), ``at`` (event time in milliseconds) and the keys; batches come in
    order of arrival.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], delay_ms: int, size_ms: int = 60_000) -> None:
        self.spark, self.folder, self.keys = spark, folder, list(keys)
        self.delay, self.size = delay_ms, size_ms

    def _path(self, what: str, batch_id: int) -> str:
        return f"{self.folder}/{what}/v={batch_id:012d}"

    def _last(self, before: int | None = None) -> int | None:
        return max((v for v in list_versions(self.spark, f"{self.folder}/marks") if before is None or v < before), default=None)

    def _start(self, at: Column) -> Column:
        return (F.floor(at / self.size) * self.size).cast("long")

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Count a batch of events, publish what closes and set late ones apart."""
        before = self._last(batch_id)
        events = events.where(F.col("at").isNotNull()).withColumn("ends", self._start(F.col("at")) + self.size).persist()
        try:
            self._take(events, batch_id, before)
        finally:
            events.unpersist()

    def _take(self, events: DataFrame, batch_id: int, before: int | None) -> None:
        # The latest event time, over all arrivals and over those before the last one.
        marks = [] if before is None else [tuple(self.spark.read.parquet(self._path("marks", before)).first())]
        arrived = events.agg(F.max("arrived")).first()[0] or (marks[0][0] if marks else None)
        newest = events.agg(F.max("at"), F.max(F.when(F.col("arrived") < F.lit(arrived), F.col("at")))).first()
        earlier = [m[1] if m[0] < arrived else m[2] for m in marks]
        latest, earlier = (max((x for x in found if x is not None), default=None)
                           for found in ([newest[0], *[m[1] for m in marks]], [newest[1], *earlier]))
        # When each window closed: at the first arrival that reaches beyond its end.
        reach = lambda at: self._start(F.col(at) - self.delay)
        known = self.spark.createDataFrame([row for m in marks for row in ((m[1], m[0]), (m[2], None))], "at long, arrived timestamp")
        known = known.where("at is not null").select(reach("at").alias("ends"), F.coalesce(
            "arrived", F.timestamp_seconds(F.lit(-62_000_000_000))).alias("closed"))
        reached = events.groupBy(reach("at").alias("ends")).agg(F.min("arrived").alias("closed")).unionByName(known)
        wanted = events.select("ends").distinct().withColumn("closed", F.lit(None).cast("timestamp"))
        # A row or two for each window in the batch, however many events it has.
        closing = reached.unionByName(wanted).withColumn("closed", F.min("closed").over(Window.orderBy(F.desc("ends")))).distinct()
        late = F.coalesce(F.col("arrived") > F.col("closed"), F.lit(False))
        dealt = events.join(closing, "ends", "left").withColumn("late", late)
        (dealt.where("late").select("arrived", "at", (F.col("ends") - self.size).alias("window"), *self.keys)
         .write.mode("overwrite").parquet(self._path("late", batch_id)))
        counts = dealt.where("not late").groupBy((F.col("ends") - self.size).alias("window"), *self.keys).agg(F.count(F.lit(1)).alias("on_time"))
        if before is not None:
            counts = (counts.unionByName(self.spark.read.parquet(self._path("open", before)))
                      .groupBy("window", *self.keys).agg(F.sum("on_time").alias("on_time")))
        counts.write.mode("overwrite").parquet(self._path("counts", batch_id))
        counts = self.spark.read.parquet(self._path("counts", batch_id))
        # More events may come with the last arrival time; they still count by the mark before it.
        shut = F.lit(False) if earlier is None else F.col("window") + self.size <= earlier - self.delay
        counts.where(shut).write.mode("overwrite").parquet(self._path("published", batch_id))
        counts.where(~shut).write.mode("overwrite").parquet(self._path("open", batch_id))
        self.spark.createDataFrame([] if arrived is None else [(arrived, latest, earlier)], "arrived timestamp, latest long, earlier long") \
            .coalesce(1).write.mode("overwrite").parquet(self._path("marks", batch_id))

    def _all(self, what: str) -> DataFrame | None:
        done = self._last()
        paths = [self._path(what, v) for v in list_versions(self.spark, f"{self.folder}/{what}") if done is not None and v <= done]
        return self.spark.read.parquet(*paths) if paths else None

    def published(self) -> DataFrame | None:
        """window, keys, on_time of every closed window."""
        return self._all("published")

    def still_open(self) -> DataFrame | None:
        """The same for windows that may still grow."""
        done = self._last()
        return None if done is None else self.spark.read.parquet(self._path("open", done))

    def late_events(self) -> DataFrame | None:
        """arrived, at, window, keys of events whose window had closed."""
        return self._all("late")
