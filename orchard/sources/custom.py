"""A partitioned Python data source for ragged external records.

Records arrive as text lines of `name=value` pairs in any order, with
fields missing or extra. The source declares a fixed schema, reads each
input file as its own partition on the executors, and accepts simple
pushed-down comparisons so rows the query filters out are dropped while
reading (Spark re-checks every filter it was not told is handled).

Register with `spark.dataSource.register(RaggedRecordSource)` and read
with `spark.read.format("ragged_records").option("path", folder)`.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, InputPartition,
                                    LessThan)
from pyspark.sql.types import StructType


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class RaggedRecordReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.folder = options["path"]
        self.schema = schema
        self.filters = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, GreaterThan, LessThan)) and len(f.attribute) == 1 \
                    and f.attribute[0] in self.schema.names:
                self.filters.append(f)
            else:
                yield f

    def partitions(self):
        return [_FilePartition(p) for p in sorted(glob.glob(os.path.join(self.folder, "*.txt")))]

    def _keep(self, row: dict) -> bool:
        for f in self.filters:
            v = row.get(f.attribute[0])
            if v is None:
                return False
            if isinstance(f, EqualTo) and not v == f.value:
                return False
            if isinstance(f, GreaterThan) and not v > f.value:
                return False
            if isinstance(f, LessThan) and not v < f.value:
                return False
        return True

    def read(self, partition):
        casts = {f.name: f.dataType.simpleString() for f in self.schema.fields}
        convert = {"bigint": int, "int": int, "double": float, "string": str}
        with open(partition.path, encoding="utf-8") as handle:
            for line in handle:
                line = line.strip()
                if not line:
                    continue
                row = {}
                for part in line.split(";"):
                    if "=" not in part:
                        continue
                    key, value = part.split("=", 1)
                    key = key.strip()
                    if key in casts:
                        try:
                            row[key] = convert.get(casts[key], str)(value.strip())
                        except ValueError:
                            row[key] = None
                if self._keep(row):
                    yield tuple(row.get(name) for name in self.schema.names)


class RaggedRecordSource(DataSource):
    @classmethod
    def name(cls):
        return "ragged_records"

    def schema(self):
        return self.options.get("schema", "id bigint, name string, score double")

    def reader(self, schema: StructType):
        return RaggedRecordReader(self.options, schema)
