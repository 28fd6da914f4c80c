"""Nearest neighbours of sparse vectors by Euclidean distance, approximately.

Random projections split the vectors into buckets at their medians, level by level:
a bucket widens exactly where vectors are sparse, so that it always holds enough
others, and no bucket outgrows a task however many vectors there are. Within a
bucket all distances are exact. Several independent splits are searched, since
close vectors may fall on both sides of one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.sequences import dense_ids, rank_within_groups, top_k_per_group
from orchard.session import run_folder

#: Vectors that one task splits further; and those compared with each other. Large
#: buckets need few splits, and vectors are copied to the tasks once per split.
CELL, BUCKET = 16384, 16384
#: Values of a bucket's vectors over all its axes; with many axes buckets are smaller.
VALUES = 1 << 22
#: Most parts of a cell when it is split across tasks.
PARTS = 16
#: Independent splits across tasks, and of a cell into buckets where it needs them.
SPLITS, TREES = 6, 3


def nearest_neighbours(entries: DataFrame, k: int, point: str, axis: str, value: str) -> DataFrame:
    """The k nearest other points of every point: ``point``, rank from 1,
    neighbour, distance; all others if there are fewer.

    ``entries`` hold one row per point and axis with a value; absent axes are 0.
    Distances are exact, ties go to the smaller neighbour; which neighbours are
    found is approximate. Equal vectors are searched once, so any number of points
    may share one.
    """
    spark = entries.sparkSession
    folder = run_folder(spark, "neighbours")
    entries.where(F.col(value) != 0).select(point, axis, value).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    # Numbered axes keep the vectors small wherever they are sent.
    axes = dense_ids(entries.select(axis).distinct(), axis, "_axis")
    (entries.join(axes, axis).groupBy(point)
     .agg(F.sort_array(F.collect_list(F.struct(F.col("_axis").cast("int").alias("axis"), F.col(value).cast("double").alias("value"))))
          .alias("_entries"))
     .select(point, F.col("_entries.axis").alias("axes"), F.col("_entries.value").alias("values"))
     .withColumn("hash", F.md5(F.to_json(F.struct("axes", "values")))).write.parquet(f"{folder}/vectors"))
    points = spark.read.parquet(f"{folder}/vectors")
    # Of points that share a vector, the smallest k + 1 are enough for anyone; the
    # first one stands for all.
    (top_k_per_group(points.select(point, "hash"), ["hash"], [F.col(point)], k + 1).groupBy("hash")
     .agg(F.sort_array(F.collect_list(point)).alias("members"))
     .withColumn("key", F.col("members")[0]).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    vectors = points.select(F.col(point).alias("key"), "axes", "values")
    pairs = _bucket_pairs(distinct.select("key"), vectors, distinct.count(), k).distinct()
    closest = top_k_per_group(pairs, ["key"], [F.col("distance"), F.col("other")], k)
    members = distinct.select(F.col("key").alias("other"), "members")
    found = closest.join(members, "other").groupBy("key").agg(F.collect_list(F.struct("distance", "members")).alias("found"))
    own = F.array(F.struct(F.lit(0.0).alias("distance"), F.col("members")))
    near = (distinct.join(found, "key", "left").select("hash", F.flatten(F.transform(
        F.concat(own, F.coalesce("found", F.array().cast(found.schema["found"].dataType))),
        lambda f: F.transform(f["members"], lambda m: F.struct(f["distance"].alias("distance"), m.alias("neighbour"))))).alias("near")))
    others = F.slice(F.sort_array(F.filter("near", lambda n: n["neighbour"] != F.col(point))), 1, k)
    return (points.select(point, "hash").join(near, "hash").select(point, F.posexplode(others).alias("rank", "n"))
            .select(point, (F.col("rank") + 1).cast("int").alias("rank"), "n.neighbour", "n.distance"))


def _projection(split: int, level: int) -> Column:
    """A vector's place along a random direction. The bits set in a hash of an
    axis are close to normally distributed."""
    return F.aggregate(F.zip_with("axes", "values", lambda axis, value: value * (
        F.bit_count(F.xxhash64(axis, F.lit(split), F.lit(level))) - 32) / 4.0), F.lit(0.0), lambda total, x: total + x)


def _bucket_pairs(searched: DataFrame, vectors: DataFrame, n: int, k: int) -> DataFrame:
    """(key, other, distance) for the closest vectors of each bucket; `searched` has the n keys. Cells are
    worked out from keys and projections alone; vectors join them once at the end."""
    cells = None
    for split in range(SPLITS):
        placed, largest, level = searched.select("key", F.lit(split).cast("long").alias("cell")), n, 0
        while largest > CELL:
            parts = min(PARTS, -(-largest // CELL))
            along = vectors.select("key", _projection(split, level).alias("_along"))
            ranked = rank_within_groups(placed.join(along, "key"), ["cell"],
                                        [F.col("_along"), F.col("key")])
            sizes = ranked.groupBy("cell").agg(F.count("*").alias("_size"))
            placed = (ranked.join(sizes, "cell").withColumn(
                "cell", (F.col("cell") * PARTS + F.floor((F.col("rank") - 1) * parts / F.col("_size")) + SPLITS).cast("long"))
                .select("key", "cell"))
            largest, level = -(-largest // parts), level + 1
        placed = placed.withColumn("split", F.lit(split))
        cells = placed if cells is None else cells.unionByName(placed)

    def search(cell: pa.Table) -> pa.Table:
        return _closest(cell.combine_chunks(), k)

    kind = searched.schema["key"].dataType.simpleString()
    return (cells.join(vectors, "key").groupBy("split", "cell")
            .applyInArrow(search, f"key {kind}, other {kind}, distance double"))


def _closest(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by("key")
    axes, values = cell["axes"].combine_chunks(), cell["values"].combine_chunks()
    sizes = axes.value_lengths().to_numpy(zero_copy_only=False)
    names, axis = np.unique(axes.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    value = values.flatten().to_numpy(zero_copy_only=False)
    owner, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    rng = np.random.default_rng(cell["split"][0].as_py())
    most_rows = max(min(BUCKET, max(256, VALUES // max(1, len(names)))), 2 * k + 2)
    buckets = [np.arange(len(sizes)) for _ in range(TREES if len(sizes) > most_rows else 1)]
    who, other, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    while buckets:
        rows = buckets.pop()
        if len(rows) > most_rows:
            along = np.bincount(owner, value * rng.normal(size=len(names))[axis], len(sizes))[rows]
            halves = np.argpartition(along, len(rows) // 2)
            buckets += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
            continue
        rows.sort()
        at = np.concatenate([np.zeros(0, np.int64), *(np.arange(first[r], first[r] + sizes[r]) for r in rows)])
        used, column = np.unique(axis[at], return_inverse=True)
        dense = np.zeros((len(rows), len(used)))
        dense[np.repeat(np.arange(len(rows)), sizes[rows]), column] = value[at]
        narrow = dense.astype(np.float32)
        length = (narrow ** 2).sum(axis=1)
        # One more than k, so that equal distances at the end are seen by all splits;
        # of equal distances the smaller keys, which come first.
        most = min(k + 1, len(rows) - 1)
        for begin in range(0, len(rows), 512):
            part = np.arange(begin, min(begin + 512, len(rows)))
            apart = length - 2 * narrow[part] @ narrow.T
            each = np.arange(len(part))
            apart[each, part] = np.inf
            for _ in range(most):
                best = apart.argmin(axis=1)
                apart[each, best] = np.inf
                who.append(rows[part])
                other.append(rows[best])
                distance.append(np.sqrt(((dense[part] - dense[best]) ** 2).sum(axis=1)))
    keys = cell["key"].combine_chunks()
    return pa.table([keys.take(pa.array(np.concatenate(who))), keys.take(pa.array(np.concatenate(other))),
                     pa.array(np.concatenate(distance))], ["key", "other", "distance"])
