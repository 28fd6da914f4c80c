"""Skew measurement and rebalancing of heavy keys.

A key holding a large share of rows makes one task do that share of the work
in any keyed shuffle. These operators count rows per key (a map-side
combined aggregate), decide a bucket count per key, and spread each heavy key
over its buckets with a deterministic salt so reruns write the same layout.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_plan(df: DataFrame, key: str, target_rows: int = 200000) -> DataFrame:
    """Rows per key, whether the key is heavy (> target_rows) and how many
    buckets it needs: rows div target_rows + 1 for heavy keys, else 1."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    heavy = F.col("rows") > target_rows
    return counts.select(
        key, "rows", heavy.alias("heavy"),
        F.when(heavy, F.floor(F.col("rows") / target_rows) + 1).otherwise(1).cast("bigint").alias("buckets"))


def skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per key within each current partition, to see how a layout
    spreads a key over tasks."""
    return (df.groupBy(F.spark_partition_id().alias("partition"), key)
            .agg(F.count(F.lit(1)).alias("rows")))


def rebalance_skewed(df: DataFrame, key: str, plan: DataFrame) -> DataFrame:
    """Lay the rows out so each heavy key is split over its planned buckets
    and light keys share partitions by key. The row multiset is unchanged.

    Only heavy keys travel to the executors as a broadcast table; their
    number is at most rows / target_rows, a bound set by the plan itself.
    """
    heavy = plan.where("heavy").select(key, "buckets")
    cols = df.columns
    salted = (df.join(F.broadcast(heavy), key, "left")
              .withColumn("_salt", F.when(F.col("buckets").isNotNull(),
                                          F.pmod(F.xxhash64(*cols), F.col("buckets")))
                          .otherwise(F.lit(0))))
    # A stated number of partitions is not merged again by adaptive execution.
    pieces = plan.agg(F.sum(F.when(F.col("heavy"), F.col("buckets"))).alias("heavy"),
                      F.sum(F.when(~F.col("heavy"), F.col("rows"))).alias("light"),
                      F.max(F.when(F.col("heavy"), F.col("rows") / F.col("buckets"))).alias("rows")).first()
    pooled = math.ceil((pieces["light"] or 0) / pieces["rows"]) if pieces["rows"] else 0
    if not pieces["heavy"]:
        return df
    return salted.repartition(pieces["heavy"] + pooled, key, "_salt").select(*cols)
