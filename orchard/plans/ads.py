"""Advertising reports over `ad_log`: delivery measures, user tags, rollups,
profiles, and the live click-stream jobs.

`ad_log` may deliver a row more than once; rows sharing a `log_id` are copies,
so every job counts one row per `log_id`. Batch jobs drop copies with one
keyed shuffle; stream jobs drop them with watermark-bounded state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import epoch_ms_day
from orchard.operators.neighbours import nearest_neighbours
from orchard.operators.sequences import top_k_per_group
from orchard.operators.stats import exact_quantiles
from orchard.session import run_folder
from orchard.sources.files import load_into_table
from orchard.sources.tables import read_table
from orchard.streaming.keyed_table import KeyedTable
from orchard.streaming.runner import run_available, run_keyed_totals
from orchard.streaming.sources import drop_copies, table_stream

UNKNOWN = "未知"  # placeholder for an unknown app name or device user
# Exact by default: de-duplication keeps every log_id seen. Set a delay
# (e.g. "3 days") to bound state; rows later than it are then dropped.
LATE_DELAY = None


def _log(spark: SparkSession, base: str, only: Column | None = None) -> DataFrame:
    """Distinct log rows. Copies are identical, so `only` filters before they
    are dropped and reaches the scan."""
    log = read_table(spark, base, "ad_log")
    return (log if only is None else log.where(only)).dropDuplicates(["log_id"])


def _is(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == 1)
    return cond


def delivery_measures() -> list:
    """The nine delivery measures as aggregate expressions."""
    request = F.col("requestmode") == 1
    win = _is("iseffective", "isbilling", "iswin")
    return [
        F.count_if(request & (F.col("processnode") >= 1)).alias("raw_requests"),
        F.count_if(request & (F.col("processnode") >= 2)).alias("valid_requests"),
        F.count_if(request & (F.col("processnode") == 3)).alias("ad_requests"),
        F.count_if(_is("iseffective", "isbilling", "isbid") & (F.col("adorderid") != 0)).alias("bids"),
        F.count_if(win).alias("wins"),
        F.count_if(_is("iseffective") & (F.col("requestmode") == 2)).alias("impressions"),
        F.count_if(_is("iseffective") & (F.col("requestmode") == 3)).alias("clicks"),
        F.sum(F.when(win, F.col("winprice") / 1000.0).otherwise(0.0)).alias("cost"),
        F.sum(F.when(win, F.col("adpayment") / 1000.0).otherwise(0.0)).alias("payment"),
    ]


_MEASURES_SQL = """
  count(*) FILTER (requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  count(*) FILTER (iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
  count(*) FILTER (iseffective = 1 AND requestmode = 2) AS impressions,
  count(*) FILTER (iseffective = 1 AND requestmode = 3) AS clicks,
  coalesce(sum(winprice / 1000.0) FILTER (iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS cost,
  coalesce(sum(adpayment / 1000.0) FILTER (iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0) AS payment
"""
_DEDUP_SQL = "WITH log AS (SELECT DISTINCT ON (log_id) * FROM ad_log)\n"


def ad_delivery_report(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Nine delivery measures per province and city, loaded into a catalog
    table. An existing table is emptied first and keeps its definition; without
    a name, a new table is made for this run. `orchard.sources.jdbc.write_jdbc(...,
    truncate=True)` does the same for a table of a database server."""
    report = _log(spark, base).groupBy("provincename", "cityname").agg(*delivery_measures())
    folder = run_folder(spark, "ad_delivery_report")
    table = table or "ad_delivery_" + folder[-12:]
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (provincename STRING, cityname STRING, raw_requests BIGINT,
        valid_requests BIGINT, ad_requests BIGINT, bids BIGINT, wins BIGINT, impressions BIGINT, clicks BIGINT,
        cost DOUBLE, payment DOUBLE) USING parquet LOCATION '{folder}'""")
    load_into_table(report, table, overwrite=True, dynamic=False)
    return spark.table(table)


AD_DELIVERY_REPORT_SQL = _DEDUP_SQL + f"SELECT provincename, cityname, {_MEASURES_SQL} FROM log GROUP BY ALL"


def ad_app_report(spark: SparkSession, base: str) -> DataFrame:
    """The delivery measures per app; blank app names are filled from a
    dictionary of each app id's smallest non-blank name, else '未知'."""
    log = _log(spark, base)
    name = F.trim("appname")
    blank = F.col("appname").isNull() | (name == "")
    dictionary = (log.where(~blank).groupBy("appid").agg(F.min(name).alias("dict_name")))
    named = (log.join(dictionary, "appid", "left")
             .withColumn("app_name", F.when(~blank, name)
                         .otherwise(F.coalesce("dict_name", F.lit(UNKNOWN)))))
    return named.groupBy("app_name").agg(*delivery_measures())


AD_APP_REPORT_SQL = _DEDUP_SQL + f""",
d AS (SELECT appid, min(trim(appname)) AS dict_name FROM log
      WHERE appname IS NOT NULL AND trim(appname) <> '' GROUP BY appid),
n AS (SELECT log.*, CASE WHEN appname IS NOT NULL AND trim(appname) <> '' THEN trim(appname)
                         ELSE coalesce(d.dict_name, '{UNKNOWN}') END AS app_name
      FROM log LEFT JOIN d USING (appid))
SELECT app_name, {_MEASURES_SQL} FROM n GROUP BY app_name
"""


def _code(col: str, mapping: Sequence[tuple], default: str):
    expr = None
    for value, code in mapping:
        expr = (F.when(F.col(col) == value, code) if expr is None
                else expr.when(F.col(col) == value, code))
    return expr.otherwise(default)


def _tags() -> Column:
    """The tags of a log row: ad slot, channel, OS, network, carrier, keywords of
    3 to 8 characters, and place names."""
    # OS, network and carrier tag codes by client id, network name and carrier name.
    os_tag = _code("client", [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")], "D00010004")
    net_tag = _code("networkmannername", [("WIFI", "D00020001"), ("4G", "D00020002"),
                                          ("3G", "D00020003"), ("2G", "D00020004")], "D00020005")
    isp_tag = _code("ispname", [("NetOne", "D00030001"), ("SkyLink", "D00030002"),
                                ("Corefiber", "D00030003")], "D00030004")
    keywords = F.filter(F.split(F.coalesce("keywords", F.lit("")), r"\|", -1),
                        lambda k: (F.char_length(k) >= 3) & (F.char_length(k) <= 8))
    place = F.filter(F.array("provincename", "cityname"), lambda p: p.isNotNull() & (p != ""))
    return F.concat(
        F.array(F.format_string("LC%02d", "adspacetype"), F.concat(F.lit("CN"), "channelid"),
                os_tag, net_tag, isp_tag),
        keywords, place)


def _tag_counts(log: DataFrame, user: Column) -> DataFrame:
    """How often each user has each tag."""
    key = "user_key"
    return (log.select(user.alias(key), F.explode(_tags()).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n")))


def ad_user_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tag counts per device user."""
    ids = ["imei", "idfa", "mac", "androidid", "openudid"]
    return _tag_counts(_log(spark, base), F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in ids], F.lit(UNKNOWN)))


def ad_lsh_neighbours(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Look-alikes: for every ad user the k others with the most similar tag
    counts, by Euclidean distance."""
    return nearest_neighbours(_tag_counts(_log(spark, base), F.col("uid")).withColumnRenamed("user_key", "uid"),
                              k, "uid", "tag", "n")


AD_USER_TAGS_SQL = _DEDUP_SQL + f""",
k AS (SELECT coalesce(nullif(imei, ''), nullif(idfa, ''), nullif(mac, ''), nullif(androidid, ''),
                      nullif(openudid, ''), '{UNKNOWN}') AS user_key, * FROM log),
t AS (
  SELECT user_key, printf('LC%02d', adspacetype) AS tag FROM k
  UNION ALL SELECT user_key, 'CN' || channelid FROM k
  UNION ALL SELECT user_key, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
                              WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM k
  UNION ALL SELECT user_key, CASE WHEN networkmannername = 'WIFI' THEN 'D00020001'
                              WHEN networkmannername = '4G' THEN 'D00020002'
                              WHEN networkmannername = '3G' THEN 'D00020003'
                              WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END FROM k
  UNION ALL SELECT user_key, CASE WHEN ispname = 'NetOne' THEN 'D00030001'
                              WHEN ispname = 'SkyLink' THEN 'D00030002'
                              WHEN ispname = 'Corefiber' THEN 'D00030003' ELSE 'D00030004' END FROM k
  UNION ALL SELECT user_key, kw FROM (SELECT user_key, unnest(string_split(keywords, '|')) AS kw FROM k)
            WHERE length(kw) BETWEEN 3 AND 8
  UNION ALL SELECT user_key, provincename FROM k WHERE provincename <> ''
  UNION ALL SELECT user_key, cityname FROM k WHERE cityname <> '')
SELECT user_key, tag, count(*) AS n FROM t WHERE tag IS NOT NULL GROUP BY ALL
"""


def ad_payment_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Won-ad payments by province > city > app id with subtotals."""
    wins = _log(spark, base, _is("iseffective", "isbilling", "iswin"))
    return (wins.rollup("provincename", "cityname", "appid")
            .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("wins"),
                 F.sum(F.col("adpayment").cast("decimal(18,2)")).cast("decimal(18,2)").alias("payment"))
            .select("provincename", "cityname", "appid", "level", "wins", "payment"))


AD_PAYMENT_ROLLUP_SQL = _DEDUP_SQL + """
SELECT provincename, cityname, appid, CAST(bit_count(grouping(provincename, cityname, appid)) AS INTEGER) AS level,
       count(*) AS wins, CAST(sum(CAST(adpayment AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payment
FROM log WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
GROUP BY ROLLUP (provincename, cityname, appid)
"""


def stratified_sample(df: DataFrame, key: str, stratum: str, fractions: dict, seed: int) -> DataFrame:
    """Keep each row with its stratum's fraction, decided by a seeded hash of
    the row key: independent per key, reproducible for a seed, and identical
    for copies of one row wherever they land."""
    spark = df.sparkSession
    frac = spark.createDataFrame([(k, float(v)) for k, v in fractions.items()],
                                 f"{stratum} {dict(df.dtypes)[stratum]}, _fraction double")
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53))
    return df.join(F.broadcast(frac), stratum).where(u < F.col("_fraction")).select(*df.columns)


def ad_stratified_sample(spark: SparkSession, base: str, seed: int = 42,
                         fractions: dict | None = None) -> DataFrame:
    """A per-request-mode sample: 1% of requests, 5% of impressions, 20% of clicks."""
    fractions = fractions or {1: 0.01, 2: 0.05, 3: 0.2}
    log = read_table(spark, base, "ad_log").select("log_id", "requestmode", "ts")
    return stratified_sample(log, "log_id", "requestmode", fractions, seed).dropDuplicates(["log_id"])


def ad_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, moments, extremes and exact quartiles of won prices per client."""
    wins = _log(spark, base, F.col("iswin") == 1).select("client", "winprice")
    moments = wins.groupBy("client").agg(
        F.count(F.lit(1)).alias("n"), F.avg("winprice").alias("mean"),
        F.stddev_samp("winprice").alias("stddev_samp"), F.var_pop("winprice").alias("var_pop"),
        F.skewness("winprice").alias("skewness"), F.kurtosis("winprice").alias("kurtosis"),
        F.min("winprice").alias("min"), F.max("winprice").alias("max"))
    quartiles = exact_quantiles(wins, ["client"], "winprice", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (moments.join(quartiles, "client", "left")
            .select("client", "n", "mean", "stddev_samp", "var_pop",
                    F.when(F.col("var_pop") > 0, F.col("skewness")).alias("skewness"),
                    F.when(F.col("var_pop") > 0, F.col("kurtosis")).alias("kurtosis"),
                    "min", "max", "q1", "median", "q3"))


AD_PRICE_SUMMARY_SQL = _DEDUP_SQL + """
SELECT client, count(*) AS n, avg(winprice) AS mean, stddev_samp(winprice) AS stddev_samp,
       var_pop(winprice) AS var_pop,
       CASE WHEN var_pop(winprice) > 0 THEN
         (avg(winprice ^ 3) - 3 * avg(winprice) * avg(winprice ^ 2) + 2 * avg(winprice) ^ 3) / var_pop(winprice) ^ 1.5 END AS skewness,
       CASE WHEN var_pop(winprice) > 0 THEN
         (avg(winprice ^ 4) - 4 * avg(winprice) * avg(winprice ^ 3) + 6 * avg(winprice) ^ 2 * avg(winprice ^ 2)
          - 3 * avg(winprice) ^ 4) / var_pop(winprice) ^ 2 - 3 END AS kurtosis,
       min(winprice) AS min, max(winprice) AS max,
       quantile_cont(winprice, 0.25) AS q1, quantile_cont(winprice, 0.5) AS median,
       quantile_cont(winprice, 0.75) AS q3
FROM log WHERE iswin = 1 GROUP BY client
"""


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing-value profile: per column the missing fraction, per count k
    the number of rows missing exactly k entries. NULL is missing, and so is
    empty text. One scan; the only shuffle carries one row per k and task."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    names = list(df.columns)
    flags = F.array(*[(F.col(f"`{c}`").isNull() | (F.col(f"`{c}`") == "") if c in text
                       else F.col(f"`{c}`").isNull()).cast("int") for c in names])
    # The flags travel as one array column, so no expression repeats them.
    marked = df.select(flags.alias("_f")).select(
        "_f", F.aggregate("_f", F.lit(0), lambda acc, x: acc + x).alias("k"))
    per_k = marked.groupBy("k").agg(F.count(F.lit(1)).alias("rows"),
                                    *[F.sum(F.col("_f")[i]).alias(f"_m{i}") for i in range(len(names))])
    rows_kind = per_k.select(F.lit("row").alias("kind"), F.col("k").cast("string").alias("name"),
                             F.lit(None).cast("double").alias("value"), F.col("rows").alias("n"))
    stacked = per_k.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(names)])).alias("s"))
    cols_kind = (stacked.groupBy("s.name")
                 .agg((F.sum("s.m") / F.sum("rows")).alias("value"))
                 .select(F.lit("column").alias("kind"), "name", "value",
                         F.lit(None).cast("bigint").alias("n")))
    return cols_kind.unionByName(rows_kind)


def ad_missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values in the ad log: the missing fraction of every column
    and how many rows miss exactly k entries."""
    return missing_profile(read_table(spark, base, "ad_log"))


# ---------------------------------------------------------------- streams

def _ad_stream(spark: SparkSession, base: str, condition, delay: str | None = LATE_DELAY) -> DataFrame:
    """Ad rows matching `condition` as a stream, one per log_id. Copies share
    their event time, so watermark-bounded de-duplication catches them."""
    stream = table_stream(spark, base, "ad_log")
    return drop_copies(stream.where(condition).withColumn("event_time", F.timestamp_millis("ts")),
                       ["log_id"], "event_time", delay)


def _click_stream(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                  mode: int = 3) -> DataFrame:
    return _ad_stream(spark, base, F.col("requestmode") == mode, delay)


def ad_area_city_daily(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Running click totals per day, area, city and ad, upserted into a keyed
    table each micro-batch; the checkpoint makes a restart resume exactly."""
    folder = folder or run_folder(spark, "ad_area_city_daily")
    totals = (_click_stream(spark, base)
              .groupBy(epoch_ms_day("ts").alias("day"), "area", "cityname", "adorderid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return run_keyed_totals(totals, ["day", "area", "cityname", "adorderid"], folder)


AD_AREA_CITY_DAILY_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3)
SELECT CAST(to_timestamp(ts / 1000.0) AS DATE) AS day, area, cityname, adorderid, count(*) AS clicks
FROM c GROUP BY ALL
"""


def ad_area_top3_daily(spark: SparkSession, base: str, k: int = 3,
                       folder: str | None = None) -> DataFrame:
    """Live leaders: the k most clicked ads per day and area. Counts are
    streaming state; the ranking runs over the merged totals, and the
    leaders are published as one JSON list per (day, area)."""
    folder = folder or run_folder(spark, "ad_area_top3_daily")
    totals = (_click_stream(spark, base)
              .groupBy(epoch_ms_day("ts").alias("day"), "area", "adorderid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    table = run_keyed_totals(totals, ["day", "area", "adorderid"], folder)
    leaders = top_k_per_group(table, ["day", "area"],
                              [F.col("clicks").desc(), F.col("adorderid").asc()], k)
    from orchard.sources.serving import write_hash_entries
    write_hash_entries(leaders, f"{folder}/serving", key=F.col("day").cast("string"),
                       field="area", value=F.struct("rank", "adorderid", "clicks"), collect=True, order="rank")
    return leaders.select("day", "area", "adorderid", "clicks", F.col("rank").cast("int"))


AD_AREA_TOP3_DAILY_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3),
t AS (SELECT CAST(to_timestamp(ts / 1000.0) AS DATE) AS day, area, adorderid, count(*) AS clicks FROM c GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, adorderid) AS INTEGER) AS rank FROM t)
WHERE rank <= 3
"""


def ad_daily_pv_uv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Daily clicks (pv) and distinct client addresses (uv) per ad.

    The stream keeps counts per (day, ad, ip); each micro-batch then
    recomputes the daily totals of the (day, ad) keys it touched and upserts
    them into the result table.
    """
    folder = folder or run_folder(spark, "ad_daily_pv_uv")
    grain = (_click_stream(spark, base).where(F.col("adorderid") != 0)
             .groupBy(epoch_ms_day("ts").alias("day"), "adorderid", "ip")
             .agg(F.count(F.lit(1)).alias("pv")))
    by_ip = KeyedTable(spark, f"{folder}/by_ip", ["day", "adorderid", "ip"])
    daily = KeyedTable(spark, f"{folder}/daily", ["day", "adorderid"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        by_ip.upsert(batch, batch_id)
        touched = batch.select("day", "adorderid").distinct()
        current = by_ip.read()
        totals = (current.join(touched, ["day", "adorderid"], "left_semi")
                  .groupBy("day", "adorderid")
                  .agg(F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv")))
        daily.upsert(totals, batch_id)
        batch.unpersist()

    run_available(grain, f"{folder}/checkpoint", "update", handle)
    result = daily.read()
    if result is None:
        return spark.createDataFrame([], "day date, adorderid bigint, pv bigint, uv bigint")
    return result.select("day", "adorderid", "pv", "uv")


AD_DAILY_PV_UV_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3 AND adorderid <> 0)
SELECT CAST(to_timestamp(ts / 1000.0) AS DATE) AS day, adorderid, count(*) AS pv, count(DISTINCT ip) AS uv
FROM c GROUP BY ALL
"""


def ad_blacklist(spark: SparkSession, base: str, threshold: int = 100,
                 folder: str | None = None) -> DataFrame:
    """Block users who click one ad `threshold` times in one day.

    Each micro-batch adds its clicks to the per-(uid, day, ad) counts, drops
    clicks of users blacklisted in earlier batches from the clean click
    output that downstream counts read, and then refreshes the blacklist.
    """
    folder = folder or run_folder(spark, "ad_blacklist")
    clicks = _click_stream(spark, base).select(
        "log_id", "uid", epoch_ms_day("ts").alias("day"), "adorderid", "area", "cityname", "ts")
    counts = KeyedTable(spark, f"{folder}/counts", ["uid", "day", "adorderid"])
    blacklist = KeyedTable(spark, f"{folder}/blacklist", ["uid", "day", "adorderid"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        earlier = blacklist.read(before=batch_id)
        clean = batch
        if earlier is not None:
            clean = batch.join(earlier.select("uid").distinct(), "uid", "left_anti")
        clean.write.mode("overwrite").parquet(f"{folder}/clean_clicks/batch={batch_id}")
        delta = batch.groupBy("uid", "day", "adorderid").agg(F.count(F.lit(1)).alias("clicks"))
        counts.accumulate(delta, batch_id, ["clicks"])
        blacklist.upsert(counts.read(only=delta).where(F.col("clicks") >= threshold), batch_id)
        batch.unpersist()

    run_available(clicks, f"{folder}/checkpoint", "append", handle)
    result = blacklist.read()
    if result is None:
        return spark.createDataFrame([], "uid bigint, day date, adorderid bigint, clicks bigint")
    return result.select("uid", "day", "adorderid", "clicks")


AD_BLACKLIST_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3)
SELECT uid, CAST(to_timestamp(ts / 1000.0) AS DATE) AS day, adorderid, count(*) AS clicks
FROM c GROUP BY ALL HAVING count(*) >= 100
"""


def ad_last_hour_trend(spark: SparkSession, base: str, now_ms: int | None = None,
                       output: str | None = None) -> DataFrame:
    """Clicks per ad per minute over the 60 minutes ending with the minute of
    `now` (default: the latest click), published as one JSON series per ad."""
    clicks = _log(spark, base, F.col("requestmode") == 3)
    now = F.lit(now_ms) if now_ms is not None else clicks.agg(F.max("ts")).scalar()
    end_minute = F.floor(now / 60000) * 60000
    minute = F.floor(F.col("ts") / 60000) * 60000
    per_minute = (clicks.where((minute > end_minute - 3600000) & (minute <= end_minute))
                  .groupBy("adorderid", F.timestamp_millis(minute.cast("bigint")).alias("minute_start"))
                  .agg(F.count(F.lit(1)).alias("clicks"))
                  .withColumn("hh_mm", F.date_format("minute_start", "HH:mm")))
    result = per_minute.select("adorderid", "minute_start", "hh_mm", "clicks")
    from orchard.sources.serving import write_hash_entries
    output = output or run_folder(spark, "ad_last_hour_trend")
    write_hash_entries(result, output, key=F.lit("ad_click_trend"),
                       field=F.col("adorderid").cast("string"),
                       value=F.struct("hh_mm", "clicks"), collect=True, order="hh_mm")
    return result


AD_LAST_HOUR_TREND_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3),
e AS (SELECT (max(ts) // 60000) * 60000 AS end_min FROM c)
SELECT adorderid, to_timestamp((ts // 60000) * 60 ) AT TIME ZONE 'UTC' AS minute_start,
       strftime(to_timestamp((ts // 60000) * 60) AT TIME ZONE 'UTC', '%H:%M') AS hh_mm, count(*) AS clicks
FROM c, e WHERE (ts // 60000) * 60000 > end_min - 3600000 AND (ts // 60000) * 60000 <= end_min
GROUP BY ALL
"""


def _with_minutes(impressions: DataFrame, clicks: DataFrame):
    """Both sides with a minute as second key, and the join condition. A click
    is listed under its own minute and the one before, so each impression at
    most a minute older meets it exactly once, and a popular ad is spread over
    as many keys as it has minutes."""
    minute = F.floor(F.col("click_ts") / 60000)
    imps = impressions.withColumn("imp_minute", F.floor(F.col("impression_ts") / 60000))
    clicks = clicks.withColumn("click_minute", F.explode(F.array(minute, minute - 1)))
    cond = ((F.col("imp_ad") == F.col("click_ad")) & (F.col("imp_minute") == F.col("click_minute"))
            & (F.col("click_ts") >= F.col("impression_ts"))
            & (F.col("click_ts") <= F.col("impression_ts") + 60000))
    return imps, clicks, cond


def _impressions(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("adorderid") != 0).select(
        F.col("log_id").alias("impression_id"), F.col("adorderid").alias("imp_ad"), F.col("ts").alias("impression_ts"))


def _clicks(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("adorderid") != 0).select(
        F.col("log_id").alias("click_id"), F.col("adorderid").alias("click_ad"), F.col("ts").alias("click_ts"))


def ad_impression_click_join(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                             folder: str | None = None) -> DataFrame:
    """Clicks matched to impressions of the same ad shown at most a minute
    before, as a stream-stream join (with a `delay`, de-duplication forgets
    what is older)."""
    folder = folder or run_folder(spark, "ad_impression_click_join")
    imps, clicks, cond = _with_minutes(_impressions(_click_stream(spark, base, delay, mode=2)),
                                       _clicks(_click_stream(spark, base, delay, mode=3)))
    pairs = imps.join(clicks, cond, "inner").select(*_pair_cols())
    run_available(pairs, f"{folder}/checkpoint", "append", sink_path=f"{folder}/pairs")
    return spark.read.parquet(f"{folder}/pairs")


def _pair_cols():
    return ["impression_id", "click_id", F.col("imp_ad").alias("adorderid"),
            "impression_ts", "click_ts"]


AD_IMPRESSION_CLICK_JOIN_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE adorderid <> 0),
i AS (SELECT * FROM l WHERE requestmode = 2), c AS (SELECT * FROM l WHERE requestmode = 3)
SELECT i.log_id AS impression_id, c.log_id AS click_id, i.adorderid, i.ts AS impression_ts, c.ts AS click_ts
FROM i JOIN c ON i.adorderid = c.adorderid AND c.ts >= i.ts AND c.ts <= i.ts + 60000
"""


def ad_impression_click_outer(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Impressions with the clicks that followed within a minute, or with none.

    Two streams land the distinct impressions and clicks, each exactly once; the
    join reads what has landed, so a click counts however late it arrives."""
    folder = folder or run_folder(spark, "ad_impression_click_outer")
    sides = []
    for name, mode, side in (("impressions", 2, _impressions), ("clicks", 3, _clicks)):
        rows = side(_click_stream(spark, base, mode=mode))
        run_available(rows, f"{folder}/{name}-checkpoint", "append", sink_path=f"{folder}/{name}")
        sides.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    imps, clicks, cond = _with_minutes(*sides)
    return imps.join(clicks, cond, "left").select(*_pair_cols())


AD_IMPRESSION_CLICK_OUTER_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE adorderid <> 0),
i AS (SELECT * FROM l WHERE requestmode = 2), c AS (SELECT * FROM l WHERE requestmode = 3)
SELECT i.log_id AS impression_id, c.log_id AS click_id, i.adorderid, i.ts AS impression_ts, c.ts AS click_ts
FROM i LEFT JOIN c ON i.adorderid = c.adorderid AND c.ts >= i.ts AND c.ts <= i.ts + 60000
"""


def ad_ab_test_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Running Welch two-sample t statistic of won prices, android (client 1)
    against ios (client 2). The stream keeps count, mean and sample variance
    per client; the statistic is derived from the two stored rows."""
    folder = folder or run_folder(spark, "ad_ab_test_stream")
    wins = _ad_stream(spark, base, (F.col("iswin") == 1) & F.col("client").isin(1, 2))
    per_client = (wins.groupBy("client")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("winprice").alias("mean"),
                       F.var_samp("winprice").alias("var")))
    table = run_keyed_totals(per_client, ["client"], folder)
    a = table.where("client = 1").select(F.col("n").alias("n_a"), F.col("mean").alias("mean_a"),
                                         F.col("var").alias("var_a"))
    b = table.where("client = 2").select(F.col("n").alias("n_b"), F.col("mean").alias("mean_b"),
                                         F.col("var").alias("var_b"))
    both = _one_row(spark.range(1), a, b)
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    return both.select(
        F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        "mean_a", "mean_b",
        F.when(F.col("n_a") >= 2, F.col("var_a")).alias("var_a"),
        F.when(F.col("n_b") >= 2, F.col("var_b")).alias("var_b"),
        F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb)).alias("t"),
        F.when(ok, (sa + sb) ** 2 / (sa ** 2 / (F.col("n_a") - 1) + sb ** 2 / (F.col("n_b") - 1)))
        .alias("df"))


def _one_row(one: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    # a and b hold at most one row each (keyed by client), so these joins
    # on a constant key are bounded.
    key = F.lit(0).alias("_k")
    return (one.select(key)
            .join(a.select("*", key), "_k", "left")
            .join(b.select("*", key), "_k", "left").drop("_k"))


AD_AB_TEST_STREAM_SQL = """
WITH w AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE iswin = 1),
s AS (SELECT count(*) FILTER (client = 1) AS n_a, count(*) FILTER (client = 2) AS n_b,
             avg(winprice) FILTER (client = 1) AS mean_a, avg(winprice) FILTER (client = 2) AS mean_b,
             var_samp(winprice) FILTER (client = 1) AS var_a, var_samp(winprice) FILTER (client = 2) AS var_b FROM w)
SELECT n_a, n_b, mean_a, mean_b, var_a, var_b,
       (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) AS t,
       (var_a / n_a + var_b / n_b) ^ 2 / ((var_a / n_a) ^ 2 / (n_a - 1) + (var_b / n_b) ^ 2 / (n_b - 1)) AS df
FROM s
"""


# Click-count bands: upper bound (inclusive) and label.
CLICK_BANDS = ((9, "low"), (99, "medium"), (999, "high"), (99999999, "extreme"))


def ad_click_bands(spark: SparkSession, base: str, bands=CLICK_BANDS) -> DataFrame:
    """Daily clicks per ad labelled by the first band bound at or above the
    count (a ceiling lookup against a small band table)."""
    from orchard.operators.joins import ceiling_lookup

    clicks = (_log(spark, base, F.col("requestmode") == 3)
              .groupBy(epoch_ms_day("ts").alias("day"), "adorderid").agg(F.count(F.lit(1)).alias("clicks")))
    table = spark.createDataFrame([(int(b), str(label)) for b, label in bands], "bound long, band string")
    return ceiling_lookup(clicks, "clicks", table, "bound", "band").select("day", "adorderid", "clicks", "band")


AD_CLICK_BANDS_SQL = """
WITH c AS (SELECT DISTINCT ON (log_id) * FROM ad_log WHERE requestmode = 3),
d AS (SELECT CAST(to_timestamp(ts / 1000.0) AS DATE) AS day, adorderid, count(*) AS clicks FROM c GROUP BY ALL)
SELECT day, adorderid, clicks, CASE WHEN clicks <= 9 THEN 'low' WHEN clicks <= 99 THEN 'medium'
                                    WHEN clicks <= 999 THEN 'high' WHEN clicks <= 99999999 THEN 'extreme' END AS band
FROM d
"""
