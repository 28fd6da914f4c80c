"""Forecasts of what shoppers will do, and how good they are."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.evaluation import curve_area, label_set_scores, threshold_curve
from orchard.session import run_folder
from orchard.sources.tables import read_table
from orchard.streaming.keyed_table import list_versions
from orchard.streaming.runner import run_available
from orchard.streaming.sources import table_stream

CUT = "2026-03-16 00:00:00"


def _paid() -> Column:
    return F.col("pay_product_ids").isNotNull()


def buyer_forecast_curve(spark: SparkSession, base: str, cut: str = CUT, folder: str | None = None) -> DataFrame:
    """How well a shopper's number of actions before ``cut`` foretells a payment
    after it: precision, recall and false alarms when everyone from a score up is
    taken for a buyer. The area under the curve is written to ``folder``/area."""
    folder = folder or run_folder(spark, "buyer_forecast_curve")
    before = F.col("action_time") < cut
    shoppers = (read_table(spark, base, "visit_actions").groupBy("user_id")
                .agg(F.count_if(before).alias("score"), F.count_if(~before & _paid()).alias("payments"))
                .where("score > 0").withColumn("buyer", F.col("payments") > 0))
    threshold_curve(shoppers, "score", "buyer").write.mode("overwrite").parquet(f"{folder}/curve")
    curve = spark.read.parquet(f"{folder}/curve")
    curve_area(curve).write.mode("overwrite").parquet(f"{folder}/area")
    share = lambda x, of: F.col(x) / F.nullif(F.col(of), F.lit(0))
    return curve.withColumn("alarms", F.col("flagged") - F.col("hits")).select(
        "score", "flagged", "hits", share("hits", "flagged").alias("precision"), share("hits", "all_hits").alias("recall"),
        share("alarms", "all_misses").alias("false_alarms"))


BUYER_FORECAST_CURVE_SQL = f"""
WITH u AS (SELECT user_id, count(*) FILTER (action_time < '{CUT}') AS score,
             coalesce(bool_or(pay_product_ids IS NOT NULL AND action_time >= '{CUT}'), false) AS buyer
           FROM visit_actions GROUP BY 1 HAVING score > 0),
s AS (SELECT score, count(*) AS n, count(*) FILTER (buyer) AS b FROM u GROUP BY 1),
c AS (SELECT score, sum(n) OVER w AS flagged, sum(b) OVER w AS hits, sum(n) OVER () AS everyone, sum(b) OVER () AS buyers
      FROM s WINDOW w AS (ORDER BY score DESC))
SELECT score, CAST(flagged AS BIGINT) AS flagged, CAST(hits AS BIGINT) AS hits, hits / flagged AS precision,
  hits / nullif(buyers, 0) AS recall, (flagged - hits) / nullif(everyone - buyers, 0) AS false_alarms FROM c
"""


def category_forecast_scores(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """How well the categories that shoppers click before ``cut`` foretell those
    they pay for later."""
    before = F.col("action_time") < cut
    paid = F.transform(F.split("pay_category_ids", ","), lambda c: F.trim(c).try_cast("long"))
    labels = F.when(before, F.array(F.when(F.col("click_category_id") != -1, F.col("click_category_id")))).otherwise(paid)
    # One row per shopper, side and category before they are gathered.
    seen = (read_table(spark, base, "visit_actions").select("user_id", before.alias("clicked"), F.explode(labels).alias("category"))
            .where("category is not null").distinct())
    sets = seen.groupBy("user_id").agg(F.collect_list(F.when(F.col("clicked"), F.col("category"))).alias("clicked"),
                                       F.collect_list(F.when(~F.col("clicked"), F.col("category"))).alias("paid"))
    return label_set_scores(sets, "clicked", "paid").select("metric", F.col("label").alias("category_id"), "value")


def _pairs(*metrics: str) -> str:
    return ", ".join(f"{{'metric': '{m}', 'value': CAST({m} AS DOUBLE)}}" for m in metrics)


CATEGORY_FORECAST_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, click_category_id AS c FROM visit_actions WHERE action_time < '{CUT}' AND click_category_id <> -1),
a AS (SELECT DISTINCT user_id, TRY_CAST(trim(x) AS BIGINT) AS c
      FROM (SELECT user_id, unnest(string_split(pay_category_ids, ',')) AS x FROM visit_actions WHERE action_time >= '{CUT}')
      WHERE TRY_CAST(trim(x) AS BIGINT) IS NOT NULL),
both_sides AS (SELECT user_id FROM p INTERSECT SELECT user_id FROM a),
e AS (SELECT coalesce(p.user_id, a.user_id) AS user_id, coalesce(p.c, a.c) AS c, (p.c IS NOT NULL)::INT AS p, (a.c IS NOT NULL)::INT AS a
      FROM p FULL JOIN a ON p.user_id = a.user_id AND p.c = a.c),
f AS (SELECT * FROM e WHERE user_id IN (SELECT user_id FROM both_sides)),
u AS (SELECT user_id, sum(p) AS p, sum(a) AS a, sum(p * a) AS h FROM f GROUP BY 1),
m AS (SELECT count(*) AS n, avg(h / p) AS precision, avg(h / a) AS recall, avg(2 * h / (p + a)) AS f1, avg(h / (p + a - h)) AS accuracy,
        avg((h = p AND h = a)::INT) AS subset_accuracy, sum(h) / sum(p) AS micro_precision, sum(h) / sum(a) AS micro_recall,
        2 * sum(h) / (sum(p) + sum(a)) AS micro_f1,
        (sum(p) + sum(a) - 2 * sum(h)) / (count(*) * (SELECT count(DISTINCT c) FROM f WHERE a = 1)) AS hamming_loss FROM u),
l AS (SELECT c, sum(p * a) / nullif(sum(p), 0) AS label_precision, sum(p * a) / nullif(sum(a), 0) AS label_recall,
        2 * sum(p * a) / (sum(p) + sum(a)) AS label_f1 FROM f GROUP BY 1)
SELECT CAST(NULL AS BIGINT) AS category_id, unnest([{_pairs("precision", "recall", "f1", "accuracy", "subset_accuracy",
  "micro_precision", "micro_recall", "micro_f1", "hamming_loss")}], recursive := true) FROM m WHERE n > 0
UNION ALL SELECT c, unnest([{_pairs("label_precision", "label_recall", "label_f1")}], recursive := true) FROM l
"""

#: What is known of a session besides its payments.
SESSION_COUNTS = ("searches", "clicks", "orders")


def _session_parts(actions: DataFrame) -> DataFrame:
    """One row per session, as far as these actions tell. Parts of a session add up."""
    other = ~_paid()
    time = F.unix_timestamp(F.when(other, F.col("action_time")), "yyyy-MM-dd HH:mm:ss")
    return actions.groupBy("session_id").agg(
        F.min(F.to_date("date")).alias("day"), F.max(_paid()).alias("bought"),
        F.count_if(other & F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(other & (F.col("click_product_id") != -1)).alias("clicks"),
        F.count_if(other & F.col("order_product_ids").isNotNull()).alias("orders"),
        F.min(time).alias("first"), F.max(time).alias("last"))


def _features() -> list[Column]:
    total = sum(F.col(c) for c in SESSION_COUNTS)
    minutes = F.coalesce(F.col("last") - F.col("first"), F.lit(0)) / 60.0
    return [F.lit(1.0), F.log1p(total), *[F.log1p(F.col(c)) for c in SESSION_COUNTS], F.log1p(minutes) / 4]


class OnlineLogistic:
    """A logistic model that each new set of rows moves by Newton steps. The
    curvature of all earlier rows holds it in place, so old rows are not needed."""

    def __init__(self, weights: Sequence[float], precision: Sequence[float]) -> None:
        self.weights = np.array(weights, float)
        self.precision = np.array(precision, float).reshape(len(self.weights), -1)

    @classmethod
    def fresh(cls, size: int) -> OnlineLogistic:
        return cls([0.0] * size, np.eye(size).ravel())

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + F.exp(-sum(x * float(w) for x, w in zip(features, self.weights))))

    def learn(self, rows: DataFrame, features: Sequence[Column], label: str, steps: int = 2) -> None:
        start, before, d = self.weights.copy(), self.precision, len(self.weights)
        for _ in range(steps):
            p = self.probability(features)
            slopes = [F.sum((F.col(label).cast("double") - p) * x) for x in features]
            curves = [F.sum(p * (1 - p) * features[i] * features[j]) for i in range(d) for j in range(i, d)]
            sums = np.array([v or 0.0 for v in rows.agg(*slopes, *curves).first()])
            curve = np.zeros((d, d))
            curve[np.triu_indices(d)] = sums[d:]
            curve += np.triu(curve, 1).T
            self.precision = before + curve
            self.weights = self.weights + np.linalg.solve(self.precision, sums[:d] - before @ (self.weights - start))


def session_purchase_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The chance that a session includes a payment, foretold from its other
    actions by a model that learns from each day once the day is over.

    Each micro-batch adds its actions to the sessions still open. Days before the
    newest one are then closed in order: their sessions are scored by the model of
    the days before, and the model learns from them. Open sessions, forecasts and
    the model are stored for each batch, so a restart goes on from there, and a
    repeated batch writes the same again. What arrives for a session already scored
    changes nothing. At the end of the input the newest day is scored too, but not
    learned yet."""
    folder = folder or run_folder(spark, "session_purchase_stream")
    at = lambda what, batch_id: f"{folder}/{what}/v={batch_id:012d}"
    features = _features()
    scored = "session_id string, day date, bought boolean, probability double"

    def model_of(batch_id: int | None) -> OnlineLogistic:
        if batch_id is None:
            return OnlineLogistic.fresh(len(features))
        return OnlineLogistic(*spark.read.parquet(at("model", batch_id)).select("weights", "precision").first())

    def last_before(batch_id: int | None) -> int | None:
        return max((v for v in list_versions(spark, f"{folder}/model") if batch_id is None or v < batch_id), default=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = last_before(batch_id)
        parts = _session_parts(batch)
        if before is not None:
            done = _versions(spark, f"{folder}/forecasts", scored, batch_id)
            parts = parts.join(done.select("session_id"), "session_id", "left_anti").unionByName(spark.read.parquet(at("open", before)))
            parts = parts.groupBy("session_id").agg(
                F.min("day").alias("day"), F.max("bought").alias("bought"), *[F.sum(c).alias(c) for c in SESSION_COUNTS],
                F.min("first").alias("first"), F.max("last").alias("last"))
        parts.write.mode("overwrite").parquet(at("sessions", batch_id))
        sessions, model = spark.read.parquet(at("sessions", batch_id)), model_of(before)
        days = [r["day"] for r in sessions.select("day").distinct().orderBy("day").collect()]
        chance = F.lit(None).cast("double")
        for day in days[:-1]:
            own = sessions.where(F.col("day") == day)
            chance = F.when(F.col("day") == day, model.probability(features)).otherwise(chance)
            model.learn(own, features, "bought")
        newest = F.lit(days[-1] if days else None).cast("date")
        (sessions.where(F.col("day") < newest).select("session_id", "day", "bought", chance.alias("probability"))
         .write.mode("overwrite").parquet(at("forecasts", batch_id)))
        sessions.where(F.col("day") >= newest).write.mode("overwrite").parquet(at("open", batch_id))
        # Written last: a batch without a model has not been finished.
        spark.createDataFrame([(model.weights.tolist(), model.precision.ravel().tolist())], "weights array<double>, precision array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(at("model", batch_id))

    run_available(table_stream(spark, base, "visit_actions"), f"{folder}/checkpoint", "append", handle)
    last = last_before(None)
    if last is None:
        return spark.createDataFrame([], scored)
    newest = spark.read.parquet(at("open", last)).select(
        "session_id", "day", "bought", model_of(last).probability(features).alias("probability"))
    return _versions(spark, f"{folder}/forecasts", scored, last + 1).unionByName(newest)


def _versions(spark: SparkSession, folder: str, schema: str, before: int) -> DataFrame:
    """All rows that batches before this one wrote."""
    return spark.read.schema(schema).parquet(*[f"{folder}/v={v:012d}" for v in list_versions(spark, folder) if v < before])
