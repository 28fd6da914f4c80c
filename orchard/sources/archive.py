"""An archive of change records whose fields differ from record to record.

Records lie in gzipped files of JSON lines, in order of ``seq``, one folder for each
stretch of it. The source reads every file in a task of its own through the shared
file system, and opens only files whose stretch meets the range asked for; records
outside the range are dropped while reading.
"""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

#: Sequence numbers in one folder of the archive.
STRETCH = 250_000
BATCH = 10_000
_SCHEMA = "seq bigint, db_name string, table_name string, op_type string, data map<string,string>"


def write_archive(changes: DataFrame, folder: str, stretch: int = STRETCH) -> None:
    """Add change records (seq, db_name, table_name, op_type, data) to an archive.
    Text comes back unchanged; a field that is NULL, empty or absent stays so."""
    record = F.to_json(F.struct("seq", "db_name", "table_name", "op_type", "data"), {"ignoreNullFields": "false"})
    first = (F.floor(F.col("seq") / stretch) * stretch).alias("first")
    rows = changes.select("seq", first, (first + stretch - 1).alias("last"), record.alias("value"))
    (rows.repartitionByRange("seq").sortWithinPartitions("seq").drop("seq")
     .write.mode("append").partitionBy("first", "last").option("compression", "gzip").text(folder))


def read_archive(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The records of an archive with first <= seq <= last."""
    spark.dataSource.register(ChangeArchive)
    reader = spark.read.format("change_archive").option("path", folder)
    for name, bound in (("first", first), ("last", last)):
        if bound is not None:
            reader = reader.option(name, str(bound))
    return reader.load()


class ArchiveFile(InputPartition):
    def __init__(self, path: str) -> None:
        super().__init__(path)


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.first, self.last = int(options.get("first", -1 << 63)), int(options.get("last", (1 << 63) - 1))

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.folder)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.path.endswith(".txt.gz") and self._meets(f.path)]

    def _meets(self, path: str) -> bool:
        stretch = dict(part.split("=") for part in path.split("/") if part.startswith(("first=", "last=")))
        return int(stretch["first"]) <= self.last and int(stretch["last"]) >= self.first

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(partition.value, compression=None) as raw, gzip.open(raw, "rt", encoding="utf-8", newline="\n") as lines:
            held = []
            for line in lines:
                record = json.loads(line)
                if self.first <= record["seq"] <= self.last:
                    held.append(record)
                if len(held) == BATCH:
                    yield self._batch(held)
                    held = []
            if held:
                yield self._batch(held)

    @staticmethod
    def _batch(records: list[dict]) -> pa.RecordBatch:
        text = lambda c: pa.array([r[c] for r in records], pa.string())
        data = pa.array([None if r["data"] is None else list(r["data"].items()) for r in records], pa.map_(pa.string(), pa.string()))
        return pa.RecordBatch.from_arrays([pa.array([r["seq"] for r in records], pa.int64()), text("db_name"), text("table_name"),
                                           text("op_type"), data], ["seq", "db_name", "table_name", "op_type", "data"])


class ChangeArchive(DataSource):
    @classmethod
    def name(cls) -> str:
        return "change_archive"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options)
