"""How good forecasts are: curves over every threshold, and scores for sets of
labels. All are plain aggregates, so they hold for any number of forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.sequences import range_partitioned


def threshold_curve(forecasts: DataFrame, score: str, hit: str) -> DataFrame:
    """One row for each score that occurs: with everything flagged from this score
    up, ``flagged`` and ``hits``; ``own_flagged`` and ``own_hits`` at the very score;
    and ``all_hits`` and ``all_misses`` of all forecasts. ``hit`` is boolean.

    Equal scores are added up first. The rest is one range-partitioned pass: sums
    within each range of scores, plus the totals of the ranges above it."""
    own = forecasts.groupBy(score).agg(F.count(F.lit(1)).alias("own_flagged"), F.count_if(hit).alias("own_hits"))
    ordered = range_partitioned(own, [F.desc(score)])
    sums = lambda w: [F.coalesce(F.sum(c).over(w), F.lit(0)) for c in ("own_flagged", "own_hits")]
    flagged, hits = sums(Window.partitionBy("_pid").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0))
    ranges = ordered.groupBy("_pid").agg(F.sum("own_flagged").alias("own_flagged"), F.sum("own_hits").alias("own_hits"))
    # One row for each range from here on.
    above, hits_above = sums(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    everyone, all_hits = sums(Window.partitionBy())
    ranges = ranges.select("_pid", above.alias("_above"), hits_above.alias("_hits_above"), all_hits.alias("all_hits"),
                           (everyone - all_hits).alias("all_misses"))
    return (ordered.withColumn("_flagged", flagged).withColumn("_hits", hits).join(ranges, "_pid")
            .select(score, (F.col("_flagged") + F.col("_above")).alias("flagged"), (F.col("_hits") + F.col("_hits_above")).alias("hits"),
                    "own_flagged", "own_hits", "all_hits", "all_misses"))


def curve_area(curve: DataFrame) -> DataFrame:
    """One row with ``area``: the chance that a random hit scores higher than a
    random miss, equal scores counting half. NULL without hits or misses."""
    misses = F.col("own_flagged") - F.col("own_hits")
    won = F.sum(misses * (F.col("hits") - F.col("own_hits") / 2.0))
    return curve.agg((won / F.nullif(F.max("all_hits") * F.max("all_misses"), F.lit(0))).alias("area"))


def label_set_scores(forecasts: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Scores of forecast label sets against actual ones, as rows of metric, label
    and value. Both columns are arrays without repeats; rows where either is empty
    don't count. Means over rows have plain names, figures from the sums over all
    rows begin with micro_, and those of single labels with label_."""
    rows = forecasts.select(F.col(predicted).alias("p"), F.col(actual).alias("a")).where((F.size("p") > 0) & (F.size("a") > 0))
    size = lambda c: F.size(c).cast("double")
    h, p, a = size(F.array_intersect("p", "a")), size("p"), size("a")
    labels = (rows.select(F.explode(F.array_union("p", "a")).alias("label"), "p", "a")
              .select("label", F.expr("array_contains(p, label)").cast("int").alias("p"), F.expr("array_contains(a, label)").cast("int").alias("a"))
              .groupBy("label").agg(F.sum("p").alias("p"), F.sum("a").alias("a"), F.sum(F.col("p") * F.col("a")).alias("h")))
    kinds = labels.agg(F.count_if(F.col("a") > 0).cast("double")).scalar()
    total = {c: F.sum(v) for c, v in (("h", h), ("p", p), ("a", a))}
    overall = rows.agg(F.count(F.lit(1)).alias("n"), *[v.alias(m) for m, v in {
        "precision": F.avg(h / p), "recall": F.avg(h / a), "f1": F.avg(2 * h / (p + a)), "accuracy": F.avg(h / (p + a - h)),
        "subset_accuracy": F.avg(((h == p) & (h == a)).cast("double")),
        **_micro("micro", total["h"], total["p"], total["a"]),
        "hamming_loss": (total["p"] + total["a"] - 2 * total["h"]) / (F.count(F.lit(1)) * kinds)}.items()]).where("n > 0").drop("n")
    return (_rows_of(overall, F.lit(None).cast(labels.schema["label"].dataType))
            .unionByName(_rows_of(labels.select("label", *[v.alias(m) for m, v in _micro("label", "h", "p", "a").items()]), F.col("label"))))


def _micro(name: str, h: Column | str, p: Column | str, a: Column | str) -> dict[str, Column]:
    h, p, a = (F.col(c) if isinstance(c, str) else c for c in (h, p, a))
    share = lambda x, of: x.cast("double") / F.nullif(of.cast("double"), F.lit(0.0))
    return {f"{name}_precision": share(h, p), f"{name}_recall": share(h, a), f"{name}_f1": share(2 * h, p + a)}


def _rows_of(wide: DataFrame, label: Column) -> DataFrame:
    metrics = [c for c in wide.columns if c != "label"]
    return wide.select(label.alias("label"), F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))) \
        .select("metric", "label", "value")
