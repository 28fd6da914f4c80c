"""Pump telemetry jobs over `sensor_readings`: ingestion with alerts, daily
statistics, runs and moving averages, outlier rules, correlation, density,
normality tests, principal components and online models.

Reading times come from text ('M/d/yy' dates in 20yy, 'H:mm' times) and are
parsed in the JVM. Whole-table statistics reduce to a handful of numbers
(six measures), so only those small results ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.sequences import consecutive_runs, moving_average_sliced
from orchard.operators.stats import average_ranks, exact_quantiles, ks_p_value, normal_cdf, value_positions
from orchard.session import run_folder
from orchard.sources.tables import read_table
from orchard.streaming.runner import run_available
from orchard.streaming.sources import drop_copies, table_stream

# Pump measures, in report order.
MEASURES = ["hz", "disp", "flo", "sedppm", "psi", "chlppm"]
# Exact by default (every reading seen is remembered); a delay bounds the state.
LATE_DELAY = None
# Pressure values at which the density is reported.
KDE_POINTS = (0.0, 2.5, 5.0, 10.0, 20.0, 40.0, 80.0, 120.0, 160.0)


def reading_time(date_col: str = "date", time_col: str = "time"):
    return F.try_to_timestamp(F.concat_ws(" ", date_col, time_col), F.lit("M/d/yy H:mm"))


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def _row_key():
    return F.concat(F.col("resid"), F.lit("_"), F.col("date"), F.lit(" "), F.col("time"))


# ---------------------------------------------------------------- ingest

def store_readings(spark: SparkSession, base: str, folder: str, below: float = 5.0,
                   delay: str | None = LATE_DELAY) -> None:
    """Stream readings into the cell store `folder`/cells, one cell per measure
    under the device-and-time row key, and those with psi under `below` into
    `folder`/alerts in the same micro-batch. Identical repeated rows are one
    reading; different readings of one device and minute are versions of the
    same cells. A later run goes on where the last one ended."""
    stream = drop_copies(table_stream(spark, base, "sensor_readings").withColumn("reading_time", reading_time()),
                         ["resid", "date", "time", *MEASURES], "reading_time", delay).withColumn("row_key", _row_key())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cells = batch.select("row_key", F.xxhash64(*MEASURES, *[F.col(m).isNull() for m in MEASURES]).alias("version"),
                             F.explode(F.map_from_arrays(
                                 F.array(*[F.lit(m) for m in MEASURES]),
                                 F.array(*[F.col(m).cast("string") for m in MEASURES]))).alias("qualifier", "value"))
        cells.withColumn("family", F.lit("data")).write.mode("overwrite").parquet(
            f"{folder}/cells/batch={batch_id}")
        (batch.where(F.col("psi") < below).select("row_key", "resid", "reading_time", "psi")
         .write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}"))
        batch.unpersist()

    run_available(stream, f"{folder}/checkpoint", "append", handle)


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of a cell store: resid, date, time and the measures."""
    cells = spark.read.schema("row_key string, version long, qualifier string, value string").parquet(f"{folder}/cells")
    readings = cells.groupBy("row_key", "version").agg(*[
        F.max(F.when(F.col("qualifier") == m, F.col("value"))).cast("double").alias(m) for m in MEASURES])
    parts = [F.regexp_extract("row_key", r"^(?s)(.*)_([^_ ]*) ([^_ ]*)$", i).alias(c)
             for i, c in enumerate(("resid", "date", "time"), 1)]
    return readings.select(*parts, *MEASURES)


def sensor_ingest_alerts(spark: SparkSession, base: str, below: float = 5.0, delay: str | None = LATE_DELAY,
                         folder: str | None = None) -> DataFrame:
    """Store every reading as cells and return the low-pressure alerts."""
    folder = folder or run_folder(spark, "sensor_ingest_alerts")
    store_readings(spark, base, folder, below, delay)
    return spark.read.schema("row_key string, resid string, reading_time timestamp, psi double").parquet(
        f"{folder}/alerts").select("row_key", "resid", "reading_time", "psi")


SENSOR_INGEST_ALERTS_SQL = """
SELECT resid || '_' || date || ' ' || time AS row_key, resid,
       strptime(date || ' ' || time, '%-m/%-d/%y %-H:%M') AS reading_time, psi
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE psi < 5.0
"""


def sensor_daily_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Max, min and mean of each measure per device and day, from the readings
    in the cell store and written to a second keyed table (resid, day)."""
    folder = folder or run_folder(spark, "sensor_daily_stats")
    store_readings(spark, base, folder)
    aggs = []
    for m in MEASURES:
        aggs += [F.max(m).alias(f"{m}_max"), F.min(m).alias(f"{m}_min"), F.avg(m).alias(f"{m}_avg")]
    stats = stored_readings(spark, folder).groupBy("resid", F.to_date(reading_time()).alias("day")).agg(*aggs)
    stats.write.mode("overwrite").parquet(f"{folder}/daily")
    return spark.read.parquet(f"{folder}/daily")


SENSOR_DAILY_STATS_SQL = "SELECT resid, CAST(strptime(date, '%-m/%-d/%y') AS DATE) AS day, " + ", ".join(
    f"max({m}) AS {m}_max, min({m}) AS {m}_min, avg({m}) AS {m}_avg" for m in MEASURES) + \
    " FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY ALL"


def sensor_consecutive_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each device's runs of readings exactly one minute apart."""
    times = _readings(spark, base).select("resid", reading_time().alias("t"))
    # Sliced by day, so one chatty device is never sorted by a single task.
    runs = consecutive_runs(times, "resid", "t", 60, F.to_date("t"))
    start = F.col("run_first") - F.expr("INTERVAL 60 SECONDS")
    return runs.select("resid", start.alias("run_start"), F.col("run_last").alias("run_end"), "readings",
                       ((F.unix_seconds("run_last") - F.unix_seconds(start)) / 60).cast("bigint")
                       .alias("duration_minutes"))


SENSOR_CONSECUTIVE_RUNS_SQL = """
WITH t AS (SELECT DISTINCT resid, strptime(date || ' ' || time, '%-m/%-d/%y %-H:%M') AS t FROM sensor_readings),
b AS (SELECT *, CASE WHEN epoch(t) - epoch(lag(t) OVER (PARTITION BY resid ORDER BY t)) = 60 THEN 0 ELSE 1 END AS brk FROM t),
r AS (SELECT *, sum(brk) OVER (PARTITION BY resid ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT resid, min(t) - INTERVAL 60 SECOND AS run_start, max(t) AS run_end, count(*) AS readings,
       CAST((epoch(max(t)) - epoch(min(t)) + 60) / 60 AS BIGINT) AS duration_minutes
FROM r GROUP BY resid, run
"""


def sensor_moving_average(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Mean psi over each device's current and n - 1 previous readings."""
    readings = (_readings(spark, base).distinct().where(F.col("psi").isNotNull())
                .select("resid", reading_time().alias("reading_time"), "psi"))
    return moving_average_sliced(readings, ["resid"], ["reading_time", "psi"], "psi", n,
                                 F.to_date("reading_time")).select("resid", "reading_time", "psi", "ma")


SENSOR_MOVING_AVERAGE_SQL = """
SELECT resid, t AS reading_time, psi,
       avg(psi) OVER (PARTITION BY resid ORDER BY t, psi ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma
FROM (SELECT DISTINCT *, strptime(date || ' ' || time, '%-m/%-d/%y %-H:%M') AS t FROM sensor_readings WHERE psi IS NOT NULL)
"""


def _long(readings: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()) -> DataFrame:
    return (readings.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        .alias("m")).select(*keep, "m.*").where(F.col("value").isNotNull()))


def sensor_iqr_outliers(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Per measure: exact quartiles, Tukey fences and the readings outside."""
    values = _long(_readings(spark, base))
    quart = exact_quantiles(values, ["measure"], "value", {"q1": 0.25, "q3": 0.75})
    fences = quart.select("measure", "q1", "q3",
                          (F.col("q1") - (F.col("q3") - F.col("q1")) * k).alias("lower"),
                          (F.col("q3") + (F.col("q3") - F.col("q1")) * k).alias("upper"))
    # Six rows, one per measure: a bounded broadcast.
    counted = (values.join(F.broadcast(fences), "measure")
               .groupBy("measure", "q1", "q3", "lower", "upper")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                    .alias("outliers")))
    return counted.select("measure", "n", "q1", "q3", "lower", "upper", "outliers")


SENSOR_IQR_OUTLIERS_SQL = """
WITH l AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS measure, {m} AS value FROM sensor_readings WHERE {m} IS NOT NULL"
                                     for m in MEASURES) + """),
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT measure, count(*) AS n, q1, q3, lower, upper, count(*) FILTER (value < lower OR value > upper) AS outliers
FROM l JOIN f USING (measure) GROUP BY measure, q1, q3, lower, upper
"""


def sensor_sigma_filter(spark: SparkSession, base: str, k: float = 3.0) -> DataFrame:
    """Readings whose psi lies within k population deviations of the mean."""
    readings = _readings(spark, base).where(F.col("psi").isNotNull())
    stats = readings.agg(F.avg("psi").alias("mean"), F.stddev_pop("psi").alias("sd"))
    mean, sd = stats.select("mean").scalar(), stats.select("sd").scalar()
    return readings.where(F.abs(F.col("psi") - mean) < sd * k).select("resid", "date", "time", "psi")


SENSOR_SIGMA_FILTER_SQL = """
WITH s AS (SELECT avg(psi) AS m, stddev_pop(psi) AS sd FROM sensor_readings)
SELECT resid, date, time, psi FROM sensor_readings, s WHERE psi IS NOT NULL AND abs(psi - m) < 3 * sd
"""


def _complete(spark: SparkSession, base: str) -> DataFrame:
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return _readings(spark, base).where(cond).select(*MEASURES)


def sensor_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) correlations of the six
    measures, with sample and population covariances, as 36 (x, y) rows.

    Ranks come from one range-partitioned sort of the distinct values per
    measure; every correlation and covariance is then one aggregation pass."""
    rows = _complete(spark, base).withColumn("_rid", F.monotonically_increasing_id())
    ranked = average_ranks(_long(rows, MEASURES, keep=["_rid"]), ["measure"], "value")
    # Back to one row per reading, carrying each measure's value and rank.
    wide = ranked.groupBy("_rid").pivot("measure", MEASURES).agg(
        F.first("value").alias("v"), F.first("avg_rank").alias("r"))
    pairs = [(x, y) for i, x in enumerate(MEASURES) for y in MEASURES[i:]]
    aggs = []
    for x, y in pairs:
        aggs += [F.corr(f"{x}_v", f"{y}_v").alias(f"p|{x}|{y}"), F.corr(f"{x}_r", f"{y}_r").alias(f"s|{x}|{y}"),
                 F.covar_samp(f"{x}_v", f"{y}_v").alias(f"cs|{x}|{y}"),
                 F.covar_pop(f"{x}_v", f"{y}_v").alias(f"cp|{x}|{y}")]
    stats_row = wide.agg(*aggs)

    def entry(x, y):
        a, b = (x, y) if MEASURES.index(x) <= MEASURES.index(y) else (y, x)
        return F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(f"`p|{a}|{b}`").alias("pearson"), F.col(f"`s|{a}|{b}`").alias("spearman"),
                        F.col(f"`cs|{a}|{b}`").alias("covar_samp"), F.col(f"`cp|{a}|{b}`").alias("covar_pop"))

    return (stats_row.select(F.explode(F.array(*[entry(x, y) for x in MEASURES for y in MEASURES])).alias("r"))
            .select("r.*"))


def _spearman_sql() -> str:
    cols = ", ".join(
        f"rank() OVER (ORDER BY {m}) + (count(*) OVER (PARTITION BY {m}) - 1) / 2.0 AS r_{m}" for m in MEASURES)
    full = " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
    pairs = " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, corr({x}, {y}) AS pearson, corr(r_{x}, r_{y}) AS spearman, "
        f"covar_samp({x}, {y}) AS covar_samp, covar_pop({x}, {y}) AS covar_pop FROM rk"
        for x in MEASURES for y in MEASURES)
    return f"WITH c AS (SELECT * FROM sensor_readings WHERE {full}), rk AS (SELECT *, {cols} FROM c) {pairs}"


SENSOR_CORRELATION_SQL = _spearman_sql()


def sensor_kernel_density(spark: SparkSession, base: str, points: Sequence[float] = KDE_POINTS,
                          bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of psi at fixed points, in one pass."""
    psi = _readings(spark, base).where(F.col("psi").isNotNull()).select("psi")
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    aggs = [F.avg(F.exp(-((F.lit(float(x)) - F.col("psi")) ** 2) / (2 * bandwidth ** 2)) * norm).alias(f"d{i}")
            for i, x in enumerate(points)]
    wide = psi.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(float(x)).alias("x"), F.col(f"d{i}").alias("density")) for i, x in enumerate(points)]))
        .alias("p")).select("p.*")


SENSOR_KERNEL_DENSITY_SQL = " UNION ALL ".join(
    f"SELECT {float(x)} AS x, avg(exp(-(({float(x)} - psi) ^ 2) / 18.0)) / (3.0 * sqrt(2 * pi())) AS density "
    f"FROM sensor_readings WHERE psi IS NOT NULL" for x in KDE_POINTS)


def sensor_ks_test(spark: SparkSession, base: str) -> DataFrame:
    """One-sample Kolmogorov–Smirnov statistic of each measure against a
    normal law with the measure's own mean and sample deviation."""
    values = _long(_readings(spark, base))
    moments = values.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    placed = value_positions(values, ["measure"], "value").join(F.broadcast(moments), "measure")
    cdf = normal_cdf(F.col("value"), F.col("mean"), F.col("sd"))
    gaps = placed.select("measure", "n", "mean", "sd", F.greatest(
        (F.col("before") + F.col("held")) / F.col("n") - cdf, cdf - F.col("before") / F.col("n")).alias("d"))
    stat = gaps.groupBy("measure", "n", "mean", "sd").agg(F.max("d").alias("statistic"))
    return stat.select("measure", "n", "mean", "sd", "statistic",
                       ks_p_value(F.col("statistic"), F.col("n")).alias("p_value"))


def sensor_principal_components(spark: SparkSession, base: str) -> DataFrame:
    """Explained variance of the principal components of the standardised
    measures (eigenvalues of their correlation matrix)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler

    rows = _complete(spark, base)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MEASURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True),
        PCA(k=len(MEASURES), inputCol="z", outputCol="pc")]).fit(rows)
    explained = [float(v) for v in model.stages[-1].explainedVariance.toArray()]
    out, running = [], 0.0
    for i, e in enumerate(explained, start=1):
        running += e
        out.append((i, e * len(MEASURES), e, running))
    return spark.createDataFrame(out, "component int, eigenvalue double, explained double, cumulative double")


def principal_loadings(spark: SparkSession, base: str):
    """Loadings (6 x 6, columns are components), fixed up to sign."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
    rows = _complete(spark, base)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MEASURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True),
        PCA(k=len(MEASURES), inputCol="z", outputCol="pc")]).fit(rows)
    return model.stages[-1].pc.toArray()


# ---------------------------------------------------------------- online models

def _centres_path(folder: str, batch_id: int) -> str:
    return f"{folder}/centres/v={batch_id:012d}"


def sensor_stream_kmeans(spark: SparkSession, base: str, k: int = 4, decay: float = 0.9,
                         seed: int = 7, folder: str | None = None) -> DataFrame:
    """Online k-means over the reading stream. Each micro-batch assigns its
    readings to the nearest centre (k centres are broadcast), sums them per
    centre, and moves each centre to the weighted mean of its decayed past
    weight and the new points (as in MLlib's streaming k-means)."""
    from orchard.streaming.keyed_table import list_versions

    folder = folder or run_folder(spark, "sensor_stream_kmeans")
    feats = MEASURES

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = [v for v in list_versions(spark, f"{folder}/centres") if v < batch_id]
        points = batch.select(*feats).persist()
        if done:
            centres = spark.read.parquet(_centres_path(folder, done[-1]))
        else:
            # Initial centres: the k distinct points with the smallest seeded hash.
            seeds = points.distinct().orderBy(F.xxhash64(*feats, F.lit(seed))).limit(k).collect()
            centres = spark.createDataFrame(
                [(i + 1, *[float(r[f]) for f in feats], 0.0) for i, r in enumerate(seeds)],
                "cluster int, " + ", ".join(f"{f} double" for f in feats) + ", weight double")
        nearest = _nearest(points, centres, feats)
        sums = nearest.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"),
                                              *[F.sum(f).alias(f"s_{f}") for f in feats])
        merged = centres.join(sums, "cluster", "left").fillna(0, subset=["m", *[f"s_{f}" for f in feats]])
        w_old = F.col("weight") * decay
        total = w_old + F.col("m")
        moved = merged.select("cluster", *[F.when(total > 0, (F.col(f) * w_old + F.col(f"s_{f}")) / total)
                                           .otherwise(F.col(f)).alias(f) for f in feats],
                              total.alias("weight"))
        moved.write.mode("overwrite").parquet(_centres_path(folder, batch_id))
        points.unpersist()

    cond = F.lit(True)
    for f in feats:
        cond = cond & F.col(f).isNotNull()
    stream = table_stream(spark, base, "sensor_readings").where(cond)
    run_available(stream, f"{folder}/checkpoint", "append", handle)
    versions = list_versions(spark, f"{folder}/centres")
    return spark.read.parquet(_centres_path(folder, versions[-1])).orderBy("cluster")


def _nearest(points: DataFrame, centres: DataFrame, feats) -> DataFrame:
    """Nearest centre per point. The centres are k rows, so each point is
    compared with all of them through a broadcast array, not a join."""
    arr = F.array(*[F.struct(F.lit(r["cluster"]).alias("cluster"),
                             *[F.lit(float(r[f])).alias(f"c_{f}") for f in feats])
                    for r in centres.collect()])
    with_c = points.withColumn("_c", arr)
    scored = with_c.select(*feats, F.transform("_c", lambda c: F.struct(
        sum(((F.col(f) - c[f"c_{f}"]) ** 2 for f in feats), F.lit(0.0)).alias("d"),
        c["cluster"].alias("cluster"))).alias("_s"))
    return scored.select(*feats, F.array_min("_s")["cluster"].alias("cluster"))


def stream_linear_model(spark: SparkSession, base: str, target: str = "psi", ridge: float = 1e-9,
                        folder: str | None = None) -> DataFrame:
    """Online least squares of `target` on the other measures. Each
    micro-batch adds its sufficient statistics (X'X, X'y, n) to the stored
    totals, and the coefficients are re-solved from those small matrices,
    so the model after any batch equals the batch fit on all rows so far."""
    import numpy as np

    from orchard.streaming.keyed_table import KeyedTable

    feats = [m for m in MEASURES if m != target]
    terms = ["intercept", *feats]
    folder = folder or run_folder(spark, "stream_linear_model")
    totals = KeyedTable(spark, f"{folder}/totals", ["i", "j"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cols = [F.lit(1.0), *[F.col(f) for f in feats], F.col(target)]
        names = [*terms, "y"]
        aggs = [F.sum(cols[a] * cols[b]).alias(f"{a}_{b}")
                for a in range(len(cols)) for b in range(a, len(cols))]
        row = batch.agg(*aggs).first()
        cells = [(names[a], names[b], float(row[f"{a}_{b}"] or 0.0))
                 for a in range(len(cols)) for b in range(a, len(cols))]
        delta = spark.createDataFrame(cells, "i string, j string, v double")
        totals.accumulate(delta, batch_id, ["v"])
        got = {(r.i, r.j): r.v for r in totals.read().collect()}
        p = len(terms)
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for a in range(p):
            for b in range(a, p):
                xtx[a, b] = xtx[b, a] = got[(names[a], names[b])]
            xty[a] = got[(names[a], "y")]
        coef = np.linalg.solve(xtx + ridge * np.eye(p), xty)
        n = int(got[("intercept", "intercept")])
        spark.createDataFrame([(batch_id, t, float(c), n) for t, c in zip(terms, coef)], _MODEL_SCHEMA) \
            .write.mode("overwrite").parquet(f"{folder}/models/batch={batch_id}")

    cond = F.lit(True)
    for f in MEASURES:
        cond = cond & F.col(f).isNotNull()
    run_available(table_stream(spark, base, "sensor_readings").where(cond),
                  f"{folder}/checkpoint", "append", handle)
    return (spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/models")
            .select("batch_id", "term", "coefficient", "rows"))


_MODEL_SCHEMA = "batch_id long, term string, coefficient double, rows bigint"


def sensor_forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Each device's distinct readings in time order with the last known
    pressure carried over readings that have none (NULL before the first)."""
    from orchard.operators.relational import forward_fill

    readings = (_readings(spark, base).distinct()
                .select("resid", reading_time().alias("reading_time"), "psi")
                .where(F.col("reading_time").isNotNull()))
    # Ordered by time, then pressure, so equal times have a fixed order.
    filled = forward_fill(readings, ["resid"], ["reading_time", "psi"], "psi", F.to_date("reading_time"),
                          out="psi_filled")
    return filled.select("resid", "reading_time", "psi", "psi_filled")


SENSOR_FORWARD_FILL_SQL = """
SELECT resid, t AS reading_time, psi,
       last_value(psi IGNORE NULLS) OVER (PARTITION BY resid ORDER BY t, psi NULLS FIRST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS psi_filled
FROM (SELECT DISTINCT resid, strptime(date || ' ' || time, '%-m/%-d/%y %-H:%M') AS t, psi,
             hz, disp, flo, sedppm, chlppm, date, time FROM sensor_readings)
"""


def _median(values: Column) -> Column:
    """Median of a sorted array."""
    n = F.size(values)
    return (F.get(values, ((n - 1) / 2).cast("int")) + F.get(values, (n / 2).cast("int"))) / 2


def _centre(values: Column) -> Column:
    """Median of a sorted array and median distance to it, as `level` and `spread`."""
    # Each transform of a one-element array works out its element once.
    once = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    return once(_median(values), lambda level: F.struct(level.alias("level"), once(
        F.sort_array(F.transform(values, lambda x: F.abs(x - level))), _median).alias("spread")))


def sensor_spikes(spark: SparkSession, base: str, minutes: int = 60, k: float = 3.0) -> DataFrame:
    """Pressures more than k robust deviations from the median of the device's
    last `minutes`, the reading and others of its minute included.

    The deviation is 1.4826 times the median distance to that median, which
    equals the standard deviation for normal readings. Readings without a valid
    time are left out. A device is cut into days; the last readings of a day also
    go to the next one, where they only serve as history."""
    time, back = F.col("reading_time"), F.expr(f"INTERVAL {int(minutes)} MINUTES")
    readings = (_readings(spark, base).where(F.col("psi").isNotNull()).distinct()
                .select("resid", reading_time().alias("reading_time"), "psi").where(time.isNotNull())
                .withColumn("day", F.explode(F.array_distinct(F.array(F.to_date(time), F.to_date(time + back))))))
    recent = (Window.partitionBy("resid", "day").orderBy(F.unix_seconds(time))
              .rangeBetween(-60 * int(minutes), Window.currentRow))
    judged = (readings.withColumn("near", F.collect_list("psi").over(recent)).where(F.col("day") == F.to_date(time))
              .select("resid", "reading_time", "psi", F.inline(F.transform(F.array(F.sort_array("near")), _centre))))
    return judged.where(F.abs(F.col("psi") - F.col("level")) > F.col("spread") * (k * 1.4826))


SENSOR_SPIKES_SQL = """
WITH r AS (SELECT resid, strptime(date || ' ' || time, '%-m/%-d/%y %-H:%M') AS reading_time, psi
           FROM (SELECT DISTINCT * FROM sensor_readings WHERE psi IS NOT NULL)),
m AS (SELECT *, median(psi) OVER w AS level, mad(psi) OVER w AS spread FROM r
      WINDOW w AS (PARTITION BY resid ORDER BY reading_time RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW))
SELECT * FROM m WHERE abs(psi - level) > CAST(3 * 1.4826 AS DOUBLE) * spread
"""
