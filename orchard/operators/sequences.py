"""Ordered-sequence operators: successors, ranks, runs and running windows.

Ordered work inside a group needs the whole group in one task, which breaks
down when one group (a crawler's session, a chatty device) holds a large share
of all rows. `next_value` therefore orders rows within (group, slice) pieces,
where the slice is a coarse, order-compatible sub-key such as the hour, and
stitches the pieces together through a small per-slice summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint_root


def next_value(df: DataFrame, group: Sequence[str], order: Sequence[str],
               value: str, slice_col: Column | None = None,
               out: str = "next_value") -> DataFrame:
    """Add the `value` of the following row within each group.

    Rows are ordered by `order`. `slice_col`, when given, must never decrease
    along that order within a group (for instance the hour of a time column);
    it bounds the rows any one task must sort. The last row of a group gets
    NULL.
    """
    group = list(group)
    order_cols = [F.col(c) for c in order]
    if slice_col is None:
        w = Window.partitionBy(*group).orderBy(*order_cols)
        return df.withColumn(out, F.lead(value).over(w))

    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    local = (sliced
             .withColumn(out, F.lead(value).over(w))
             .withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull()))
    # One row per slice: its first value, then the next slice's first value.
    heads = (sliced.groupBy(*group, "_slice")
             .agg(F.min_by(value, F.struct(*order_cols)).alias("_head")))
    ws = Window.partitionBy(*group).orderBy("_slice")
    heads = heads.select(*group, "_slice", F.lead("_head").over(ws).alias("_next_head"))
    joined = local.join(heads, [*group, "_slice"], "left")
    return (joined
            .withColumn(out, F.when(F.col("_is_last"), F.col("_next_head"))
                        .otherwise(F.col(out)))
            .drop("_slice", "_is_last", "_next_head"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group by a total `order`, numbered 1..k.

    `row_number() <= k` lets Spark apply a partial group limit before the
    shuffle, so a hot group ships at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Global top k with ranks 1..k; Spark plans this as TakeOrderedAndProject
    (each task keeps k rows), then numbers the k survivors."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def moving_average(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   value: str, n: int, out: str = "ma") -> DataFrame:
    """Mean of `value` over the current row and up to n - 1 rows before it."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def range_partitioned(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows with `_pid`, the number of their range of the order.

    Range bounds come from a sample and differ from run to run, so the rows are
    written with their range once, and every later step reads the same ranges."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_no") -> DataFrame:
    """Number all rows 1..n by a total `order` without funnelling them
    through one task: range-partition by the order, number rows within each
    partition, and offset each partition by the sizes of those before it (one
    small row per partition)."""
    with_pid = range_partitioned(df, order)
    w_local = Window.partitionBy("_pid").orderBy(*order)
    local = with_pid.withColumn("_local", F.row_number().over(w_local))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def dense_ids(df: DataFrame, col: str, out: str = "sid") -> DataFrame:
    """Consecutive ids 1..n in ascending order of `col`, unique in `df`."""
    return global_row_number(df, [F.col(col).asc()], out)


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       out: str = "rank") -> DataFrame:
    """Full 1..n numbering inside each group by a total `order`, without
    sorting any group in a single task: one global range-partitioned
    numbering, counted from each group's first position."""
    group = list(group)
    numbered = global_row_number(df, [*[F.col(g).asc() for g in group], *order], "_pos")
    firsts = numbered.groupBy(*group).agg(F.min("_pos").alias("_first"))
    return (numbered.join(firsts, group)
            .withColumn(out, F.col("_pos") - F.col("_first") + 1).drop("_pos", "_first"))


# Sliced forms of per-key ordered windows. Each cuts a key's rows into
# (key, slice) pieces, where the slice is a coarse sub-key that never
# decreases along the order (the day or hour of a time column), runs the
# window inside each piece, and repairs the piece edges from one small
# summary row per piece. No task ever has to sort all rows of a hot key.

def _slices(df: DataFrame, slice_col: Column) -> DataFrame:
    return df.withColumn("_slice", slice_col)


def prev_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
               slice_col: Column, out: str = "prev_value") -> DataFrame:
    """The `value` of the preceding row within each group (NULL for the
    first row), ordered by `order`."""
    group = list(group)
    order_cols = [F.col(c) for c in order]
    sliced = _slices(df, slice_col)
    w = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    local = (sliced.withColumn(out, F.lag(value).over(w))
             .withColumn("_is_first", F.lag(F.lit(True)).over(w).isNull()))
    tails = (sliced.groupBy(*group, "_slice")
             .agg(F.max_by(value, F.struct(*order_cols)).alias("_tail")))
    ws = Window.partitionBy(*group).orderBy("_slice")
    tails = tails.select(*group, "_slice", F.lag("_tail").over(ws).alias("_prev_tail"))
    return (local.join(tails, [*group, "_slice"], "left")
            .withColumn(out, F.when(F.col("_is_first"), F.col("_prev_tail")).otherwise(F.col(out)))
            .drop("_slice", "_is_first", "_prev_tail"))


def running_max(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column,
                slice_col: Column, out: str = "running_max") -> DataFrame:
    """Maximum of `value` (NULLs ignored) over each row and all rows before
    it in its group."""
    group = list(group)
    sliced = _slices(df, slice_col).withColumn("_v", value)
    w = (Window.partitionBy(*group, "_slice").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, 0))
    local = sliced.withColumn("_local", F.max("_v").over(w))
    per_slice = sliced.groupBy(*group, "_slice").agg(F.max("_v").alias("_m"))
    ws = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(*group, "_slice", F.max("_m").over(ws).alias("_before"))
    return (local.join(per_slice, [*group, "_slice"], "left")
            .withColumn(out, F.greatest("_local", "_before"))
            .drop("_slice", "_v", "_local", "_before"))


def moving_average_sliced(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                          n: int, slice_col: Column, out: str = "ma") -> DataFrame:
    """Mean of `value` over each row and up to n - 1 rows before it in its
    group. Each piece passes its last n - 1 values (a bounded array) to the
    pieces after it."""
    group = list(group)
    order_cols = [F.col(c) for c in order]
    sliced = _slices(df, slice_col)
    w = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    local = (sliced.withColumn("_pos", F.row_number().over(w))
             .withColumn("_sum", F.sum(F.col(value).cast("double")).over(w.rowsBetween(1 - n, 0)))
             .withColumn("_cnt", F.count(F.lit(1)).over(w.rowsBetween(1 - n, 0))))
    w_desc = Window.partitionBy(*group, "_slice").orderBy(*[c.desc() for c in order_cols])
    tails = (sliced.withColumn("_back", F.row_number().over(w_desc)).where(F.col("_back") < n)
             .groupBy(*group, "_slice")
             .agg(F.reverse(F.transform(F.sort_array(F.collect_list(F.struct("_back", F.col(value).cast("double")
                                                                             .alias("v")))),
                                        lambda x: x["v"])).alias("_tail")))
    ws = Window.partitionBy(*group).orderBy("_slice").rowsBetween(1 - n, -1)
    carry = tails.select(*group, "_slice", F.flatten(F.collect_list("_tail").over(ws)).alias("_carry"))
    joined = local.join(carry, [*group, "_slice"], "left")
    need = F.greatest(F.lit(0), F.lit(n) - F.col("_pos"))
    extra = F.when(need > 0, F.slice(F.coalesce("_carry", F.array().cast("array<double>")),
                                     -F.least(need, F.greatest(F.lit(1), F.size(F.coalesce(
                                         "_carry", F.array().cast("array<double>"))))),
                                     F.least(need, F.size(F.coalesce("_carry", F.array().cast("array<double>"))))))
    extra = F.coalesce(F.when(F.size(F.coalesce("_carry", F.array().cast("array<double>"))) > 0, extra),
                       F.array().cast("array<double>"))
    extra_sum = F.aggregate(extra, F.lit(0.0), lambda a, x: a + x)
    return (joined.withColumn(out, (F.col("_sum") + extra_sum) / (F.col("_cnt") + F.size(extra)))
            .drop("_slice", "_pos", "_sum", "_cnt", "_carry"))


def consecutive_runs(df: DataFrame, key: str, ts: str, step_seconds: int = 60,
                     slice_col: Column | None = None) -> DataFrame:
    """Runs of distinct times exactly `step_seconds` apart per key: key,
    run_first, run_last, readings. A time opens a run unless it follows the
    previous one by exactly one step; it belongs to the latest opening at or
    before it. Sliced by day unless another slice is given."""
    times = df.select(key, ts).where(F.col(ts).isNotNull()).distinct()
    slice_col = slice_col if slice_col is not None else F.to_date(ts)
    with_prev = prev_value(times, [key], [ts], ts, slice_col, out="_prev")
    opens = F.when(F.col("_prev").isNull()
                   | (F.unix_seconds(F.col(ts)) - F.unix_seconds("_prev") != step_seconds), F.col(ts))
    return (running_max(with_prev, [key], [ts], opens, slice_col, out="run_first")
            .groupBy(key, "run_first")
            .agg(F.max(ts).alias("run_last"), F.count(F.lit(1)).alias("readings")))


def sessions(df: DataFrame, key: str, ts: str, gap, slice_col: Column, out: str = "session_start") -> DataFrame:
    """Tag each row with the start of its session: ordered by `ts` per key,
    a row opens a session when the step from the previous row is at least
    `gap` (same units as `ts`)."""
    with_prev = prev_value(df, [key], [ts], ts, slice_col, out="_prev")
    opens = F.when(F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") >= gap), F.col(ts))
    return running_max(with_prev, [key], [ts], opens, slice_col, out=out).drop("_prev")
