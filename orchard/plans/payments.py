"""Live payment figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import run_folder
from orchard.sources.tables import read_table
from orchard.streaming.runner import run_keyed_totals
from orchard.streaming.sources import drop_copies, table_stream

#: The keys and measures of each level.
LEVELS = {
    "day": (["day"], ["attempts", "successes", "latency_ms", "amount"]),
    "hour": (["day", "hour"], ["attempts", "successes"]),
    "minute": (["day", "hour", "minute"], ["successes", "amount"]),
    "province": (["day", "province"], ["successes"]),
}
COLUMNS = {"day": "date", "hour": "int", "minute": "int", "province": "string", "attempts": "bigint",
           "successes": "bigint", "latency_ms": "bigint", "amount": "decimal(18,2)"}


def payment_kpis(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Attempts, successes, latency and money per day, hour, minute and province.
    Each level is a stream with a result table and a checkpoint of its own, so a
    restart resumes it without counting a payment twice."""
    folder = folder or run_folder(spark, "payment_kpis")
    paid = F.col("success") == 1
    measures = {
        "attempts": F.count(F.lit(1)), "successes": F.count_if(paid),
        "latency_ms": F.coalesce(F.sum(F.when(paid, F.col("latency_ms"))), F.lit(0)),
        "amount": F.coalesce(F.sum(F.when(paid, F.col("amount").cast("decimal(18,2)"))), F.lit(0)).cast("decimal(18,2)"),
    }
    tables = []
    for level, (keys, names) in LEVELS.items():
        payments = drop_copies(table_stream(spark, base, "payments"), ["payment_id"], "created_at", None)
        payments = payments.withColumns({"day": F.to_date("created_at"), "hour": F.hour("created_at"), "minute": F.minute("created_at")})
        totals = payments.groupBy(*keys).agg(*[measures[m].alias(m) for m in names])
        table = run_keyed_totals(totals, keys, f"{folder}/{level}")
        tables.append(table.select(F.lit(level).alias("level"), *[
            (F.col(c) if c in keys + names else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()]))
    return reduce(DataFrame.unionByName, tables)


_LEVEL_SQL = """
SELECT '{0}' AS level, CAST(created_at AS DATE) AS day, {1} AS hour, {2} AS minute, {3} AS province, {4} AS attempts,
  count(*) FILTER (success = 1) AS successes, {5} AS latency_ms, {6} AS amount FROM p GROUP BY ALL"""
_AMOUNT = "CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (success = 1), 0) AS DECIMAL(18,2))"
_HOUR, _MINUTE = "CAST(hour(created_at) AS INTEGER)", "CAST(minute(created_at) AS INTEGER)"
PAYMENT_KPIS_SQL = "WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments)" + " UNION ALL ".join([
    _LEVEL_SQL.format("day", "NULL", "NULL", "NULL", "count(*)",
                      "CAST(coalesce(sum(latency_ms) FILTER (success = 1), 0) AS BIGINT)", _AMOUNT),
    _LEVEL_SQL.format("hour", _HOUR, "NULL", "NULL", "count(*)", "NULL", "NULL"),
    _LEVEL_SQL.format("minute", _HOUR, _MINUTE, "NULL", "NULL", "NULL", _AMOUNT),
    _LEVEL_SQL.format("province", "NULL", "NULL", "province", "NULL", "NULL", "NULL")])


#: Accuracy of a day's latency summary: shares of payments err by about 0.0004.
SUMMARY_SIZE = 16_000


def payment_latency_bands(spark: SparkSession, base: str, n: int = 3, folder: str | None = None) -> DataFrame:
    """Equally filled latency bands of past payments, and how the payments of the
    last day fall into them.

    Each day leaves a small summary behind. New bounds come from the summaries
    alone, and labelling needs only the stored bounds, so neither reads old
    payments again. A band holds latencies from ``from_ms`` to below ``below_ms``."""
    folder = folder or run_folder(spark, "payment_latency_bands")
    paid = (read_table(spark, base, "payments").where(F.col("latency_ms").isNotNull()).dropDuplicates(["payment_id"])
            .select(F.to_date("created_at").alias("day"), F.col("latency_ms").cast("long").alias("latency_ms")))
    (paid.groupBy("day").agg(F.kll_sketch_agg_bigint("latency_ms", SUMMARY_SIZE).alias("summary"))
     .write.mode("overwrite").parquet(f"{folder}/summaries"))
    summaries = spark.read.parquet(f"{folder}/summaries")
    last = summaries.agg(F.max("day")).scalar()
    write_bands(summaries.where(F.col("day") < last), n, f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    counts = (paid.withColumn("band", band_of(F.col("latency_ms"), bands)).groupBy("band")
              .agg(F.count_if(F.col("day") < last).alias("past_payments"), F.count_if(F.col("day") == last).alias("new_payments")))
    return (bands.join(counts, "band", "left").fillna(0, subset=["past_payments", "new_payments"])
            .select("band", "from_ms", "below_ms", "past_payments", "new_payments"))


def write_bands(summaries: DataFrame, n: int, folder: str) -> None:
    """Store n equally filled bands of all summarised values: band, from_ms,
    below_ms. Without summaries there are no bands."""
    whole = summaries.agg(F.kll_merge_agg_bigint("summary").alias("summary"), F.count("summary").alias("days")).where("days > 0")
    bounds = [F.kll_sketch_get_quantile_bigint("summary", F.lit(i / n)) for i in range(1, n)]
    edges = [F.lit(None).cast("long"), *bounds, F.lit(None).cast("long")]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), edges[i].alias("from_ms"), edges[i + 1].alias("below_ms")) for i in range(n)])
    whole.select(F.inline(bands)).coalesce(1).write.mode("overwrite").parquet(folder)


def band_of(value: Column, bands: DataFrame) -> Column:
    """The stored band that a value falls into: as many as there are lower bounds
    at or below it."""
    bounds = sorted(r["from_ms"] for r in bands.select("from_ms").where("from_ms is not null").collect())
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= value))
