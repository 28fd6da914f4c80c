"""Network traffic on a map."""

from __future__ import annotations

from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import run_folder
from orchard.sources.tables import read_table

#: Half the width of the web map projection, in metres.
HALF_WORLD = 20037508.34


def port_traffic_map(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each port's traffic with the port's coordinates, in degrees and on the web
    map; flows of ports without a usable location drop out. The located flows
    are written to a result table."""
    output = output or run_folder(spark, "port_traffic_map")
    part = lambda i: F.split_part("port", F.lit("/"), F.lit(i))
    key = F.replace(F.concat("device", F.lit("|0"), part(2), F.lit("|0"), part(3)), F.lit(" "), F.lit(""))
    time = lambda i: F.try_to_timestamp(F.split_part("period", F.lit(" - "), F.lit(i)), F.lit("yyyy/MM/dd HH:mm"))
    flows = read_table(spark, base, "port_flows").distinct().select(
        key.alias("port_key"), time(1).alias("first_time"), time(2).alias("last_time"),
        "in_peak_mbps", "in_mean_mbps", "out_peak_mbps", "out_mean_mbps")
    pair = F.split("location", ":")
    places = read_table(spark, base, "port_locations").where(F.size(pair) == 2).select(
        "port_key", F.get(pair, 0).try_cast("double").alias("lon"), F.get(pair, 1).try_cast("double").alias("lat"))
    places = places.where("lon is not null and lat is not null")
    (flows.join(places, "port_key")
     .withColumn("x", F.col("lon") * HALF_WORLD / 180)
     .withColumn("y", F.log(F.tan((F.col("lat") + 90) * F.pi() / 360)) * HALF_WORLD / F.pi())
     .write.mode("overwrite").parquet(output))
    return spark.read.parquet(output)


PORT_TRAFFIC_MAP_SQL = """
WITH f AS (SELECT DISTINCT * FROM port_flows),
k AS (SELECT *, replace(device || '|0' || split_part(port, '/', 2) || '|0' || split_part(port, '/', 3), ' ', '') AS port_key FROM f),
l AS (SELECT port_key, TRY_CAST(split_part(location, ':', 1) AS DOUBLE) AS lon, TRY_CAST(split_part(location, ':', 2) AS DOUBLE) AS lat
      FROM port_locations)
SELECT port_key, strptime(split_part(period, ' - ', 1), '%Y/%m/%d %H:%M') AS first_time,
  strptime(split_part(period, ' - ', 2), '%Y/%m/%d %H:%M') AS last_time, in_peak_mbps, in_mean_mbps, out_peak_mbps, out_mean_mbps,
  lon, lat, lon * 20037508.34 / 180 AS x, ln(tan((90 + lat) * pi() / 360)) * 20037508.34 / pi() AS y
FROM k JOIN l USING (port_key) WHERE lon IS NOT NULL AND lat IS NOT NULL
"""


def device_traffic_rhythm(spark: SparkSession, base: str, strongest: int = 3) -> DataFrame:
    """The strongest recurring rhythms in each device's hourly traffic.

    A device's hours form a series, with its mean where an hour has no flows, and
    the cosine transform weighs every rhythm in it. ``period_hours`` is the length
    of rhythm ``k``. Devices whose traffic never changes have none."""
    start = F.try_to_timestamp(F.split_part("period", F.lit(" - "), F.lit(1)), F.lit("yyyy/MM/dd HH:mm"))
    flows = (read_table(spark, base, "port_flows").dropDuplicates(["device", "port", "period"])
             .where(F.col("in_mean_mbps").isNotNull())
             .select(F.replace("device", F.lit(" "), F.lit("")).alias("device"),
                     F.floor(F.unix_seconds(start) / 3600).alias("hour"), "in_mean_mbps").where("hour is not null"))
    hourly = flows.groupBy("device", "hour").agg(F.avg("in_mean_mbps").alias("x"))
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "device string, rank int, k int, period_hours double, weight double")
    n = span["last"] - span["first"] + 1
    devices = hourly.groupBy("device").agg(F.avg("x").alias("mean"), (F.max("x") - F.min("x")).alias("spread"))
    grid = (devices.where(F.col("spread") > F.abs("mean") * 1e-9)
            .withColumn("hour", F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"])))))
    series = (grid.join(hourly, ["device", "hour"], "left").groupBy("device")
              .agg(F.sort_array(F.collect_list(F.struct("hour", F.coalesce("x", "mean").alias("x"))))["x"].alias("series")))
    waves = DCT(inputCol="in", outputCol="out").transform(series.select("device", array_to_vector("series").alias("in")))
    each = F.transform(vector_to_array("out"), lambda w, k: F.struct(
        (-F.abs(F.round(w, 6))).alias("order"), k.alias("k"), F.round(w, 6).alias("weight")))
    best = F.slice(F.sort_array(F.filter(each, lambda w: w["k"] > 0)), 1, strongest)
    return waves.select("device", F.posexplode(best).alias("rank", "w")).select(
        "device", (F.col("rank") + 1).cast("int").alias("rank"), "w.k", (F.lit(2.0 * n) / F.col("w.k")).alias("period_hours"), "w.weight")
