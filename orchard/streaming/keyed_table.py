"""A keyed result table on plain files with replay-safe upserts.

Each micro-batch writes the rows it changes into its own folder named by batch
id, and readers take the newest row of each key. Every sixteenth batch writes
the whole table, so a read never goes through more than sixteen folders.
Replaying a batch rewrites the same folder from the same inputs, so it changes
nothing, and no folder being read is ever overwritten. With a transactional
table format the same upsert would be one MERGE.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete writes stored under `path`."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


#: One of so many batches writes the whole table.
WHOLE_EVERY = 16


class KeyedTable:
    """Latest row per key, stored as one Parquet folder per batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The table, or as it was before a batch, or only the rows whose keys
        occur in `only`; None if nothing was ever written."""
        versions = [v for v in list_versions(self.spark, self.path) if before is None or v < before]
        if not versions:
            return None
        whole = max((v for v in versions if _is_whole(v)), default=0)
        versions = [v for v in versions if v >= whole]
        rows = self.spark.read.parquet(*map(self._version_path, versions))
        columns = rows.columns
        if len(versions) > 1:
            rows = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", r"/v=(\d+)/", 1))
        if only is not None:
            wanted = only.select(*self.keys).distinct()
            rows = rows.join(wanted, null_safe_on(rows, wanted, self.keys), "left_semi")
        if len(versions) == 1:
            return rows
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "_version").alias("_row"))
        return newest.select("_row.*")

    def _write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the changed rows, with all others if it is the batch's turn."""
        previous = self.read(before=batch_id) if _is_whole(batch_id) else None
        if previous is not None:
            kept = previous.join(changed, null_safe_on(previous, changed, self.keys), "left_anti")
            changed = kept.unionByName(changed)
        changed.write.mode("overwrite").parquet(self._version_path(batch_id))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Rows of `batch`, one per key, replace stored rows with equal keys
        (NULL keys compare equal); other stored rows stay."""
        self._write(batch, batch_id)

    def combine(self, batch: DataFrame, batch_id: int, aggregates: Sequence) -> None:
        """Merge the batch into the stored rows with associative aggregates
        (sum, min, max of structs...) grouped by the keys. Columns keep the
        types that they have in the batch."""
        previous = self.read(before=batch_id, only=batch)
        merged = batch if previous is None else previous.unionByName(batch)
        merged = merged.groupBy(*self.keys).agg(*aggregates)
        self._write(merged.select(*[F.col(name).cast(kind) for name, kind in batch.dtypes]), batch_id)

    def accumulate(self, batch: DataFrame, batch_id: int, measures: Sequence[str]) -> None:
        """Add the batch's measures to the stored totals of the same keys."""
        self.combine(batch, batch_id, [F.sum(m).alias(m) for m in measures])


def _is_whole(version: int) -> bool:
    return version % WHOLE_EVERY == WHOLE_EVERY - 1
