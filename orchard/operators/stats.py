"""Exact order statistics and distribution summaries that scale with skew.

`exact_ranks` numbers each value's position within its group after one
range-partitioned global sort, so no group, however large, is sorted by a
single task: each task sorts only its slice of the value range, and per-slice
counts (one small row per slice and group) give every slice its offset.
`value_positions` does the same for distinct values and their counts, so that a
value shared by most rows costs no more than any other. Quantiles, interquartile
fences and Kolmogorov–Smirnov statistics are plain aggregates over it.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from orchard.operators.sequences import range_partitioned


def exact_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows of (group..., value, rank, n): rank is the 1-based position of
    the row in ascending value order within its group; n the group size.
    NULL values are left out."""
    group = list(group)
    rows = df.select(*group, value).where(F.col(value).isNotNull())
    ordered = range_partitioned(rows, [*group, value])
    w_local = Window.partitionBy("_pid", *group).orderBy(value)
    local = ordered.withColumn("_local", F.row_number().over(w_local))
    sizes = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    w_before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", *group,
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("n"))
    return (local.join(offsets, ["_pid", *group])
            .select(*group, value, (F.col("_off") + F.col("_local")).alias("rank"), "n"))


def value_positions(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Each group's distinct values with the rows that hold them (`held`), the
    rows with smaller values (`before`) and the group's rows (`n`). Values are
    counted before they are sorted, so a value that most rows share is one row
    here. NULL values are left out."""
    group = list(group)
    held = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("held"))
    placed = cumulative_before(held, group, value, "held", "before")
    return placed.join(placed.groupBy(*group).agg(F.sum("held").alias("n")), group)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Quantiles by linear interpolation between the order statistics at
    position p × (n − 1) (0-based), one column per entry of `probs`."""
    group = list(group)

    def held_at(position):
        inside = (F.col("before") <= position) & (position < F.col("before") + F.col("held"))
        return F.max(F.when(inside, F.col(value)))

    ends, quantiles = [], []
    for i, (name, p) in enumerate(probs.items()):
        at = (F.col("n") - 1) * float(p)
        ends += [held_at(F.floor(at)).alias(f"_lo{i}"), held_at(F.ceil(at)).alias(f"_hi{i}")]
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        quantiles.append((lo + (hi - lo) * (at - F.floor(at))).alias(name))
    return value_positions(df, group, value).groupBy(*group, "n").agg(*ends).select(*group, *quantiles)


def normal_cdf(x, mean, sd):
    """Normal distribution function through the error function, evaluated
    in Arrow batches (Spark has no built-in erf)."""
    # Defined here so it travels to the Python workers by value.
    def cdf_batch(z: pd.Series) -> pd.Series:
        erf = np.frompyfunc(math.erf, 1, 1)
        return pd.Series(0.5 * (1.0 + erf(z.to_numpy(dtype="float64") / math.sqrt(2.0)).astype("float64")))

    return pandas_udf(cdf_batch, "double")((x - mean) / sd)


def ks_p_value(stat, n):
    """Asymptotic Kolmogorov p-value of a one-sample statistic, with
    Stephens' small-sample correction of the scaling."""
    root_n = F.sqrt(n.cast("double"))
    lam = (root_n + 0.12 + F.lit(0.11) / root_n) * stat
    terms = [((-1) ** (k - 1)) * F.exp(F.lit(-2.0 * k * k) * lam * lam) for k in range(1, 101)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), total * 2))


def cumulative_before(df: DataFrame, group: Sequence[str], order: str, weight: str,
                      out: str = "before") -> DataFrame:
    """For each row, the sum of `weight` over the rows of its group with a
    smaller `order` value (rows must be unique per (group, order)); one
    range-partitioned sort plus per-partition offsets, like `exact_ranks`."""
    group = list(group)
    ordered = range_partitioned(df, [*group, order])
    w_local = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_local", F.coalesce(F.sum(weight).over(w_local), F.lit(0)))
    sizes = local.groupBy("_pid", *group).agg(F.sum(weight).alias("_n"))
    w_before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group, F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group])
            .withColumn(out, F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off"))


def average_ranks(df: DataFrame, group: Sequence[str], value: str, out: str = "avg_rank") -> DataFrame:
    """Rank of each row's `value` within its group, ties given the average
    of the positions they share (1-based); NULL values are left out."""
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = cumulative_before(counts, group, value, "_c", "_before")
    ranks = cum.select(*group, value, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranks, [*group, value])
