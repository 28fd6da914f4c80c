"""Web server log jobs over `access_lines` and the `ip_ranges` address plan.

`parse_access_lines` is the one parser every job shares: a regular
expression in Spark's own engine, applied per row inside generated code, so
it runs unchanged on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import ipv4_to_long
from orchard.operators.joins import range_lookup
from orchard.operators.sequences import global_row_number, top_k_per_group
from orchard.session import run_folder
from orchard.sources.files import replace_partitions, write_partitioned
from orchard.sources.tables import read_table
from orchard.streaming.runner import run_keyed_totals
from orchard.streaming.sources import table_stream

# Combined log format: ip identity user [dd/MMM/yyyy:HH:mm:ss +hhmm] "method path protocol"
# status bytes, optionally followed by "referrer" "agent".
LINE_PATTERN = (r'^([0-9]{1,3}(?:\.[0-9]{1,3}){3}) (\S+) (\S+) '
                r'\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] '
                r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$')
CONTENT_PATH = r'^/(video|article|course)/([0-9]+)(?:\?.*)?$'
# Exact by default: windows keep their counts for the whole stream, so late
# lines still count. A delay bounds the state and drops lines later than it.
LATE_DELAY = None

PARSED_SCHEMA = ("ip string, ts timestamp, day string, method string, path string, status int, "
                 "bytes bigint, referrer string, content_type string, content_id bigint")


_SEP = "\u0001"
_GROUPS = 15


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse log lines; adds `valid`, `reason` and the typed fields.

    The line pattern runs once per line: a single regexp_replace rewrites a
    matching line into its 15 groups joined by a control character, and a
    split turns that into fields (a line that does not match comes back
    whole, as one field). ts is the written time converted with its offset
    to UTC; day is 'yyyyMMdd' of the written local time.
    """
    line = F.col(line_col)
    rewritten = F.regexp_replace(line, LINE_PATTERN, _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    staged = lines.select(line.alias("line"), F.split(rewritten, _SEP, -1).alias("_f"))
    matched = (F.size("_f") == _GROUPS) & ~F.col("line").contains(_SEP)

    def g(i: int):
        return F.get(F.col("_f"), i - 1)

    date_text = F.concat_ws("/", g(4), g(5), g(6))
    ts = F.try_to_timestamp(F.concat(date_text, F.lit(":"), g(7), F.lit(" "), g(8)),
                            F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    local_day = F.try_to_timestamp(date_text, F.lit("dd/MMM/yyyy"))
    path = g(10)
    ctype = F.regexp_extract(path, CONTENT_PATH, 1)
    valid = matched & ts.isNotNull() & local_day.isNotNull()
    reason = (F.when(F.col("line").isNull() | (F.trim("line") == ""), "empty")
              .when(~matched, "unparsable")
              .when(ts.isNull() | local_day.isNull(), "bad_time"))
    parsed = staged.select(
        "line", F.coalesce(valid, F.lit(False)).alias("valid"), reason.alias("reason"),
        F.when(matched, g(1)).alias("ip"), F.when(matched, ts).alias("ts"),
        F.when(matched, F.date_format(local_day, "yyyyMMdd")).alias("day"),
        F.when(matched, g(9)).alias("method"), F.when(matched, path).alias("path"),
        F.when(matched, g(12).try_cast("int")).alias("status"),
        F.when(matched & (g(13) != "-"), g(13).try_cast("bigint")).alias("bytes"),
        F.when(matched & (g(14) != "") & (g(14) != "-"), g(14)).alias("referrer"),
        F.when(matched & (ctype != ""), ctype).alias("content_type"),
        F.when(matched & (ctype != ""), F.regexp_extract(path, CONTENT_PATH, 2).try_cast("bigint"))
        .alias("content_id"))
    return parsed


def _ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges").select(
        ipv4_to_long("start_ip").alias("start_n"), ipv4_to_long("end_ip").alias("end_n"),
        "province", "city", "carrier")


def locate(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach province, city and carrier of the range holding each ip.
    The address plan is a fixed-size table, so it is broadcast."""
    with_n = parsed.withColumn("ip_n", ipv4_to_long("ip"))
    return range_lookup(with_n, "ip_n", ranges, "start_n", "end_n", ["province", "city", "carrier"])


def valid_lines(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_access_lines(read_table(spark, base, "access_lines"))
    return parsed.where("valid")


_CLEAN_COLS = ["ip", "ts", "day", "method", "path", "status", "bytes", "referrer",
               "content_type", "content_id", "province", "city", "carrier"]


def access_log_clean(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed, located log records written as zstd Parquet partitioned by
    day, and bad lines with their reason, in one pass over the input: both
    land in the same write under kind=clean and kind=rejects."""
    output = output or run_folder(spark, "access_log_clean")
    parsed = parse_access_lines(read_table(spark, base, "access_lines"))
    located = locate(parsed, _ranges(spark, base))
    valid = F.col("valid")
    both = located.select(
        F.when(valid, "clean").otherwise("rejects").alias("kind"),
        F.when(~valid, F.col("line")).alias("line"), "reason", *_CLEAN_COLS)
    write_partitioned(both, output, ["kind", "day"])
    schema = PARSED_SCHEMA + ", province string, city string, carrier string, line string, reason string, kind string"
    return (spark.read.schema(schema).parquet(output).where(F.col("kind") == "clean")
            .select(*_CLEAN_COLS))


def access_log_rejects(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines of a cleaning run, with their reason."""
    return (spark.read.schema("line string, reason string, kind string").parquet(output)
            .where(F.col("kind") == "rejects").select("line", "reason"))


def _valid_sql(extra: str = "") -> str:
    return f"""
WITH p AS (
  SELECT line, regexp_extract(line, '{LINE_PATTERN}', ['ip','ident','usr','d','mon','y','hms','z','method','path','proto','status','bytes','ref','agent']) AS m
  FROM access_lines WHERE regexp_full_match(line, '{LINE_PATTERN}')),
v AS (
  SELECT m.ip AS ip, strptime(m.d || '/' || m.mon || '/' || m.y || ':' || m.hms || ' ' || m.z, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ts,
         strftime(strptime(m.d || '/' || m.mon || '/' || m.y, '%d/%b/%Y'), '%Y%m%d') AS day,
         m.method AS method, m.path AS path, CAST(m.status AS INTEGER) AS status,
         TRY_CAST(m.bytes AS BIGINT) AS bytes,
         CASE WHEN m.ref IN ('', '-') THEN NULL ELSE m.ref END AS referrer,
         nullif(regexp_extract(m.path, '{CONTENT_PATH}', 1), '') AS content_type,
         CAST(nullif(regexp_extract(m.path, '{CONTENT_PATH}', 2), '') AS BIGINT) AS content_id
  FROM p){extra}
"""


_LOCATE_SQL = """,
r AS (SELECT list_reduce(list_transform(string_split(start_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS s,
             list_reduce(list_transform(string_split(end_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS e,
             province, city, carrier FROM ip_ranges),
l AS (SELECT v.*, list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS ip_n FROM v),
c AS (SELECT l.*, r.province, r.city, r.carrier FROM l LEFT JOIN r ON l.ip_n BETWEEN r.s AND r.e)
"""

ACCESS_LOG_CLEAN_SQL = _valid_sql(_LOCATE_SQL) + "SELECT " + ", ".join(_CLEAN_COLS) + " FROM c"


def access_log_validation(spark: SparkSession, base: str, max_ratio: float = 0.5,
                          output: str | None = None) -> DataFrame:
    """Count valid and invalid lines, and write the parsed valid ones to
    `output`/published only if invalid < max_ratio × valid. A further run into
    the same folder replaces what the last one published."""
    output = output or run_folder(spark, "access_log_validation")
    parsed = parse_access_lines(read_table(spark, base, "access_lines"))
    counts = parsed.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid")).first()
    published = counts["invalid"] < max_ratio * counts["valid"]
    if published:
        (parsed.where("valid").select(*[c for c in _CLEAN_COLS if c in parsed.columns])
         .write.mode("overwrite").parquet(f"{output}/published"))
    return spark.createDataFrame([(counts["valid"], counts["invalid"], published)],
                                 "valid bigint, invalid bigint, published boolean")


ACCESS_LOG_VALIDATION_SQL = f"""
SELECT count(*) FILTER (ok) AS valid, count(*) FILTER (NOT ok) AS invalid,
       count(*) FILTER (NOT ok) < 0.5 * count(*) FILTER (ok) AS published
FROM (SELECT coalesce(regexp_full_match(line, '{LINE_PATTERN}'), false) AS ok FROM access_lines)
"""


def content_top_rankings(spark: SparkSession, base: str, day: str | None = None,
                         content_type: str = "video", k: int = 3,
                         output: str | None = None) -> DataFrame:
    """For one day and content type: content ranked by visits and by bytes,
    and the k most visited items per province. Each result table has the
    day as partition, and a rerun replaces only that day."""
    rows = locate(valid_lines(spark, base), _ranges(spark, base)).where(
        (F.col("content_type") == content_type) & F.col("content_id").isNotNull())
    if day is None:
        day = rows.agg(F.max("day")).first()[0]
    rows = rows.where(F.col("day") == day)
    per_item = rows.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes_total"))
    by_visits = global_row_number(per_item, [F.col("visits").desc(), F.col("content_id").asc()], "rank")
    by_bytes = global_row_number(per_item, [F.col("bytes_total").desc(), F.col("content_id").asc()], "rank")
    per_prov = rows.groupBy("province", "content_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes_total"))
    by_prov = top_k_per_group(per_prov, ["province"],
                              [F.col("visits").desc(), F.col("content_id").asc()], k)
    none = F.lit(None).cast("string")
    result = (by_visits.select(F.lit("visits").alias("ranking"), none.alias("province"), "*")
              .unionByName(by_bytes.select(F.lit("bytes").alias("ranking"), none.alias("province"), "*"))
              .unionByName(by_prov.select(F.lit("province").alias("ranking"), "*"))
              .select(F.lit(day).alias("day"), "ranking", "province", "content_id", "visits",
                      "bytes_total", F.col("rank").cast("int")))
    output = output or run_folder(spark, "content_top_rankings")
    replace_partitions(result, output, ["day"])
    return (spark.read.schema("ranking string, province string, content_id bigint, visits bigint, "
                              "bytes_total bigint, rank int, day string")
            .parquet(output).where(F.col("day") == day)
            .select("day", "ranking", "province", "content_id", "visits", "bytes_total", "rank"))


CONTENT_TOP_RANKINGS_SQL = _valid_sql(_LOCATE_SQL) + """,
d AS (SELECT max(day) AS day FROM c WHERE content_type = 'video' AND content_id IS NOT NULL),
rows AS (SELECT c.* FROM c, d WHERE c.day = d.day AND content_type = 'video' AND content_id IS NOT NULL),
i AS (SELECT content_id, count(*) AS visits, sum(coalesce(bytes, 0)) AS bytes_total FROM rows GROUP BY 1),
pp AS (SELECT province, content_id, count(*) AS visits, sum(coalesce(bytes, 0)) AS bytes_total FROM rows GROUP BY 1, 2)
SELECT (SELECT day FROM d) AS day, 'visits' AS ranking, NULL AS province, content_id, visits, bytes_total,
       CAST(row_number() OVER (ORDER BY visits DESC, content_id) AS INTEGER) AS rank FROM i
UNION ALL
SELECT (SELECT day FROM d), 'bytes', NULL, content_id, visits, bytes_total,
       CAST(row_number() OVER (ORDER BY bytes_total DESC, content_id) AS INTEGER) FROM i
UNION ALL
SELECT * FROM (SELECT (SELECT day FROM d), 'province', province, content_id, visits, bytes_total,
       CAST(row_number() OVER (PARTITION BY province ORDER BY visits DESC, content_id) AS INTEGER) AS rank FROM pp)
WHERE rank <= 3
"""


def traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Requests, bytes and error responses per client address."""
    return valid_lines(spark, base).groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes_total"),
        F.count_if(F.col("status").between(400, 499)).alias("errors_4xx"),
        F.count_if(F.col("status").between(500, 599)).alias("errors_5xx"),
        F.count_if(F.col("status") == 304).alias("not_modified"))


TRAFFIC_SUMMARY_SQL = _valid_sql() + """
SELECT ip, count(*) AS requests, sum(coalesce(bytes, 0)) AS bytes_total,
       count(*) FILTER (status BETWEEN 400 AND 499) AS errors_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (status = 304) AS not_modified
FROM v GROUP BY ip
"""


def referrer_course_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks per course page, and per referring host and course page
    for referrers that are absolute http(s) URLs."""
    course = valid_lines(spark, base).where(F.col("content_type") == "course")
    # A pattern, as URL parsers reject addresses that browsers do send.
    host = F.lower(F.regexp_extract("referrer", r"^(?i)https?://(?:[^@/?#]*@)?([^:/?#]+)", 1))
    per_course = (course.groupBy("day", "content_id").agg(F.count(F.lit(1)).alias("clicks"))
                  .select(F.lit("course").alias("kind"), "day", F.lit(None).cast("string").alias("referrer_host"),
                          "content_id", "clicks"))
    hosted = (course.where(F.col("referrer").rlike("^(?i)https?://"))
              .withColumn("referrer_host", host).where(F.col("referrer_host").isNotNull() & (F.col("referrer_host") != "")))
    per_host = (hosted.groupBy("day", "referrer_host", "content_id").agg(F.count(F.lit(1)).alias("clicks"))
                .select(F.lit("host").alias("kind"), "day", "referrer_host", "content_id", "clicks"))
    return per_course.unionByName(per_host)


REFERRER_COURSE_CLICKS_SQL = _valid_sql() + """,
c AS (SELECT * FROM v WHERE content_type = 'course')
SELECT 'course' AS kind, day, NULL AS referrer_host, content_id, count(*) AS clicks FROM c GROUP BY ALL
UNION ALL
SELECT 'host', day, h, content_id, count(*) FROM (
  SELECT day, content_id, lower(regexp_extract(referrer, '^(?i)https?://(?:[^@/?#]*@)?([^:/?#]+)', 1)) AS h
  FROM c WHERE regexp_matches(referrer, '^(?i)https?://')) WHERE h <> '' GROUP BY ALL
"""


def ip_location_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits and distinct addresses per (province, city, carrier) of the
    address plan; lines outside every range form the all-NULL group."""
    located = locate(valid_lines(spark, base), _ranges(spark, base))
    return located.groupBy("province", "city", "carrier").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_n").alias("distinct_ips"))


IP_LOCATION_HITS_SQL = _valid_sql(_LOCATE_SQL) + """
SELECT province, city, carrier, count(*) AS hits, count(DISTINCT ip_n) AS distinct_ips FROM c GROUP BY ALL
"""


def _status_rule(status: str, bytes_: str = r"(?:[0-9]+|-)") -> str:
    body = LINE_PATTERN[1:-1]
    body = body.replace(r'([0-9]{3}) ([0-9]+|-)', f"({status}) ({bytes_})")
    return body


def default_rules() -> list[tuple[str, str]]:
    """Ordered (name, regex) rules; each must match a whole line."""
    return [
        ("server_error", _status_rule("5[0-9]{2}")),
        ("not_found", _status_rule("404")),
        ("slow_large", _status_rule("[0-9]{3}", "[0-9]{6,}")),
    ]


def match_log_rules(lines: DataFrame, rules: list[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """Name of the first rule whose expression matches the whole line;
    lines matching no rule are dropped."""
    expr = None
    for name, pattern in rules:
        cond = F.col(line_col).rlike(f"^(?:{pattern})$")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return (lines.select(expr.alias("rule"), F.col(line_col).alias("line"))
            .where(F.col("rule").isNotNull()))


def log_rule_match(spark: SparkSession, base: str) -> DataFrame:
    """Log lines that fully match one of the default rules (server error,
    not found, large response), tagged with the first matching rule."""
    return match_log_rules(read_table(spark, base, "access_lines"), default_rules())


def _log_rule_sql() -> str:
    cases = " ".join(f"WHEN regexp_full_match(line, '{p}') THEN '{n}'" for n, p in default_rules())
    return f"SELECT * FROM (SELECT CASE {cases} END AS rule, line FROM access_lines) WHERE rule IS NOT NULL"


LOG_RULE_MATCH_SQL = _log_rule_sql()


def grok_load_view(spark: SparkSession, base: str, view: str = "access_grok") -> DataFrame:
    """Access lines through a named-field grok pattern, as a SQL view."""
    from orchard.functions.grok import GROK_ACCESS_PATTERN, grok_extract
    parsed = grok_extract(read_table(spark, base, "access_lines"), "line", GROK_ACCESS_PATTERN)
    parsed.createOrReplaceTempView(view)
    return spark.table(view)


# ---------------------------------------------------------------- streams

def _line_stream(spark: SparkSession, base: str, delay: str | None) -> DataFrame:
    parsed = parse_access_lines(table_stream(spark, base, "access_lines")).where("valid")
    return parsed if delay is None else parsed.withWatermark("ts", delay)


def site_health_windows(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                        folder: str | None = None) -> DataFrame:
    """Per 10-minute window and province: requests, share of non-200
    responses (flagged above 5%), and active client addresses.

    The stream keeps counts per (window, province, ip); totals and distinct
    addresses per (window, province) follow from that grain."""
    folder = folder or run_folder(spark, "site_health_windows")
    located = locate(_line_stream(spark, base, delay), _ranges(spark, base))
    grain = (located.groupBy(F.window("ts", "10 minutes").start.alias("window_start"), "province", "ip")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != 200).alias("bad")))
    table = run_keyed_totals(grain, ["window_start", "province", "ip"], folder)
    totals = table.groupBy("window_start", "province").agg(
        F.sum("requests").alias("requests"), F.sum("bad").alias("bad"),
        F.count(F.lit(1)).alias("active_ips"))
    share = F.col("bad") / F.col("requests")
    return totals.select("window_start", "province", "requests", share.alias("bad_share"),
                         (share > 0.05).alias("flagged"), "active_ips")


SITE_HEALTH_WINDOWS_SQL = _valid_sql(_LOCATE_SQL) + """
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, province, count(*) AS requests,
       count(*) FILTER (status <> 200) / count(*) AS bad_share,
       count(*) FILTER (status <> 200) / count(*) > 0.05 AS flagged, count(DISTINCT ip) AS active_ips
FROM c GROUP BY ALL
"""


def sliding_status_counts(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                          folder: str | None = None) -> DataFrame:
    """Lines and bytes per status over 30-second windows every 10 seconds.
    Each line adds to the three windows holding it."""
    folder = folder or run_folder(spark, "sliding_status_counts")
    counts = (_line_stream(spark, base, delay)
              .groupBy(F.window("ts", "30 seconds", "10 seconds").start.alias("window_start"), "status")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes_total")))
    return run_keyed_totals(counts, ["window_start", "status"], folder).select(
        "window_start", "status", "lines", "bytes_total")


SLIDING_STATUS_COUNTS_SQL = _valid_sql() + """
SELECT ws AS window_start, status, count(*) AS lines, sum(coalesce(bytes, 0)) AS bytes_total
FROM (SELECT *, unnest([time_bucket(INTERVAL 10 SECOND, ts), time_bucket(INTERVAL 10 SECOND, ts) - INTERVAL 10 SECOND,
                        time_bucket(INTERVAL 10 SECOND, ts) - INTERVAL 20 SECOND]) AS ws FROM v)
GROUP BY ALL
"""
