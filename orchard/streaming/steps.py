"""Configured transformation chains for batch or streaming DataFrames.

A job described as data — sources joined left to right, then ordered steps
— becomes one lazy plan. The steps are stateless except `watermark` and
`count`, so the same chain runs on a table or a stream. An unknown step
raises instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table
from orchard.streaming.runner import run_keyed_totals
from orchard.streaming.sources import table_stream


def join_sources(sources: Sequence[DataFrame], keys: Sequence[Sequence[str]], how: str = "inner") -> DataFrame:
    """sources[0] joined to sources[1] on keys[0], the result to sources[2]
    on keys[1], and so on."""
    if len(keys) != len(sources) - 1:
        raise ValueError("need one key list per join")
    return reduce(lambda acc, pair: acc.join(pair[0], list(pair[1]), how), zip(sources[1:], keys), sources[0])


#: Steps and the arguments that each must have.
STEPS = {"add": ["name", "expr"], "remove": ["columns"], "date": [], "watermark": ["column", "delay"],
         "filter": ["expr"], "select": ["columns"], "count": ["keys"]}


def check_steps(steps: Sequence[dict]) -> None:
    """Raise ValueError for an unknown step or a missing argument."""
    for step in steps:
        if step.get("op") not in STEPS:
            raise ValueError(f"unknown step {step.get('op')!r}")
        if missing := [a for a in STEPS[step["op"]] if a not in step]:
            raise ValueError(f"step {step['op']!r} needs {', '.join(missing)}")


def apply_steps(df: DataFrame, steps: Sequence[dict]) -> DataFrame:
    """Apply steps in order. Each step is a dict with `op` and arguments:
    add(name, expr), remove(columns), date(name) — the batch's processing
    time, stamped per micro-batch on streams —, watermark(column, delay),
    filter(expr), select(columns: names or SQL expressions), count(keys, name,
    window) — with a window (column, size, slide, start) also per window_start."""
    check_steps(steps)
    for step in steps:
        op = step["op"]
        if op == "add":
            df = df.withColumn(step["name"], F.expr(step["expr"]))
        elif op == "remove":
            df = df.drop(*step["columns"])
        elif op == "date":
            df = df.withColumn(step.get("name", "processed_at"), F.current_timestamp())
        elif op == "watermark":
            df = df.withWatermark(step["column"], step["delay"])
        elif op == "filter":
            df = df.where(F.expr(step["expr"]))
        elif op == "select":
            df = df.selectExpr(*step["columns"])
        else:
            df = _count(df, step)
    return df


def _count(df: DataFrame, step: dict) -> DataFrame:
    keys, name = list(step["keys"]), step.get("name", "count")
    rows = F.count(F.lit(1)).alias(name)
    if "window" not in step:
        return df.groupBy(*keys).agg(rows)
    w = step["window"]
    window = F.window(w["column"], w["size"], w.get("slide"), w.get("start"))
    return (df.groupBy(window.alias("_window"), *keys).agg(rows)
            .select(F.col("_window.start").alias("window_start"), *keys, name))


def run_configured(spark: SparkSession, base: str, job: dict, folder: str) -> DataFrame:
    """Run a stream job described by data alone, into a keyed table, and return
    the table. `job` names `sources` (the first is read as a stream, the others as
    tables), the join `keys` of each further source, and `steps`, the last of which
    counts. Wrong steps fail before anything is read or written."""
    check_steps(job["steps"])
    if not job["steps"] or job["steps"][-1]["op"] != "count":
        raise ValueError("the last step must be a count")
    first, *others = job["sources"]
    sources = [table_stream(spark, base, first), *(read_table(spark, base, name) for name in others)]
    counts = apply_steps(join_sources(sources, job.get("keys", [])), job["steps"])
    last = job["steps"][-1]
    keys = (["window_start"] if "window" in last else []) + list(last["keys"])
    return run_keyed_totals(counts, keys, folder)
