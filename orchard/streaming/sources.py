"""Stream sources over stored tables.

A stored table is read as a file stream with its schema declared up front,
so no inference runs per batch. New files landing in the table's folder
become new micro-batches; the checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.session import use_utc
from orchard.sources.tables import table_path, table_schema, with_utc_timestamps


def _stream_glob(path: str) -> str:
    # A glob lets the file source accept both a single file and a folder.
    return path[:-1] + "[" + path[-1] + "]"


MAX_FILES_CONF = "orchard.stream.maxFilesPerTrigger"


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream with its declared schema. The batch
    size defaults to the session setting `orchard.stream.maxFilesPerTrigger`
    (unset: everything available in one micro-batch)."""
    use_utc(spark)
    path = table_path(base, name)
    max_files_per_trigger = max_files_per_trigger or spark.conf.get(MAX_FILES_CONF, None)
    reader = spark.readStream.schema(table_schema(spark, base, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_utc_timestamps(reader.parquet(_stream_glob(path)))


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """A stream over any folder of files in `fmt` with a declared schema."""
    return (spark.readStream.format(fmt).schema(schema).options(**(options or {}))
            .load(path))


def drop_copies(stream: DataFrame, keys, event_time: str | None = None, delay: str | None = None) -> DataFrame:
    """Drop repeated deliveries of the same key.

    Without a delay the de-duplication is exact over the whole stream: its
    state keeps every key seen (use the RocksDB state store for large
    streams). With an event-time column and a delay the state is bounded by
    the watermark, and rows arriving later than the delay are dropped."""
    if delay is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))
