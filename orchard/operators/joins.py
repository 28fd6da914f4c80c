"""Join operators Spark has no single primitive for.

`range_lookup` finds, for each value, the row of a table of non-overlapping
inclusive ranges that holds it. A plain `between` join plans a nested loop
(every row against every range). Here each range is listed under every
fixed-width bucket it touches, so the join is an equi-join on the bucket
followed by the `between` check, and each value meets only the ranges of
its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.sequences import running_max


def range_lookup(df: DataFrame, value: Column | str, ranges: DataFrame, start: str, end: str,
                 keep: Sequence[str], bucket_bits: int = 16, broadcast: bool = True) -> DataFrame:
    """Left-join `df` to the range holding `value` (start <= value <= end).

    `keep` names the range columns to attach; they are NULL when no range
    holds the value. Ranges must not overlap. `broadcast` is for range
    tables of fixed, known size (an address plan, a price list).
    """
    v = F.col(value) if isinstance(value, str) else value
    shift = 1 << bucket_bits
    r = (ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
         .select(F.col(start).alias("_lo"), F.col(end).alias("_hi"), *keep)
         .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / shift).cast("bigint"),
                                                     F.floor(F.col("_hi") / shift).cast("bigint")))))
    if broadcast:
        r = F.broadcast(r)
    left = df.withColumn("_v", v).withColumn("_bucket", F.floor(F.col("_v") / shift).cast("bigint"))
    cond = ((left["_bucket"] == r["_bucket"]) & (left["_v"] >= r["_lo"]) & (left["_v"] <= r["_hi"]))
    joined = left.join(r, cond, "left")
    return joined.select(*[left[c] for c in df.columns], *[r[c] for c in keep])


def ceiling_lookup(df: DataFrame, value: str, bounds: DataFrame, bound: str, label: str) -> DataFrame:
    """Label each value by the first boundary at or above it: boundaries
    become ranges (previous bound, bound] and are looked up as ranges."""
    from pyspark.sql import Window
    w = Window.orderBy(bound)
    ranges = bounds.select(F.coalesce(F.lag(bound).over(w) + 1, F.lit(-(1 << 62))).alias("_s"),
                           F.col(bound).alias("_e"), label)
    return range_lookup(df, value, ranges, "_s", "_e", [label], bucket_bits=62)


def latest_before(df: DataFrame, history: DataFrame, key: str, order: str, keep: Sequence[str], slice_col: Column) -> DataFrame:
    """Left-join each row of `df` to the last row of `history` with the same `key`
    and a strictly lower `order`.

    Adds the `history` columns `order` and `keep` as the struct `latest`, NULL
    where nothing came before. Rows of both tables are laid out in one sequence per key,
    cut by `slice_col` (a coarse sub-key of `order`), so a key's rows are read
    once, in pieces, and never multiplied by its history."""
    state = F.struct(order, *keep)
    known = history.where(F.col(key).isNotNull()).select(key, order, F.lit(1).alias("_side"), state.alias("_state"))
    asked = df.select(key, order, F.lit(0).alias("_side"), F.struct(*df.columns).alias("_row"))
    both = asked.unionByName(known, allowMissingColumns=True)
    # A row comes before the history of its own moment.
    found = running_max(both, [key], [order, "_side"], F.col("_state"), slice_col, out="latest")
    return found.where(F.col("_side") == 0).select("_row.*", "latest")
