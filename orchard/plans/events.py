"""Event-bus jobs over `event_envelopes`: unpacking, quarantine, routing to
wide-column cells, gateway stamping, and the user-log reports built on the
unpacked events.

Message values are parsed once into Spark's VARIANT type, so every field
lookup is a typed extraction in the JVM rather than a Python JSON decode.
A message (topic, partition, offset) may be delivered twice; copies are
identical, so batch jobs drop them with one keyed shuffle and stream jobs
with watermark-bounded de-duplication on the receive time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import ipv4_to_long
from orchard.operators.sequences import sessions, top_k
from orchard.session import run_folder
from orchard.sources.serving import to_documents
from orchard.sources.tables import read_table
from orchard.streaming.closing import ClosingWindows
from orchard.streaming.keyed_table import KeyedTable
from orchard.streaming.runner import run_available, run_keyed_totals
from orchard.streaming.sources import drop_copies, table_stream

# Event-bus topics the jobs accept.
ALLOWED_TOPICS = ("user_event", "page_event", "order_event")
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
PLACEHOLDER = "空"  # stands in for a missing user id or device in a row key
# Exact by default (every message key seen is remembered); a delay bounds the state.
LATE_DELAY = None

EVENT_COLS = ["topic", "kafka_partition", "kafka_offset", "event_index", "crt_dtm", "user_id",
              "user_ip", "uuid", "event", "page", "amount", "etl_dtm"]


def now_ms() -> int:
    return int(time.time() * 1000)


def _data_array(v: Column) -> Column:
    """`data` as array<variant>: an array, or a string holding an array."""
    as_text = F.try_variant_get(v, "$.data", "string")
    return F.coalesce(F.try_variant_get(v, "$.data", "array<variant>"),
                      F.try_variant_get(F.try_parse_json(as_text), "$", "array<variant>"))


def parse_messages(messages: DataFrame, allowed: Sequence[str] = ALLOWED_TOPICS) -> DataFrame:
    """Per message: `elements` (array<variant>, NULL if none) and `reason`,
    NULL when the message yields events."""
    # Each message value is parsed once into a VARIANT column.
    staged = messages.withColumn("_v", F.try_parse_json("value"))
    v = F.col("_v")
    data = F.try_variant_get(v, "$.data", "variant")
    staged = staged.withColumn("_arr", _data_array(v))
    arr = F.col("_arr")
    objects = F.filter(arr, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    reason = (F.when(~F.col("topic").isin(*allowed), "topic_not_allowed")
              .when(F.col("value").isNull(), "null_value")
              .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), "bad_json")
              .when(data.isNull() | F.is_variant_null(data), "no_data")
              .when(arr.isNull(), "data_not_array")
              .when(F.size(arr) == 0, "empty_data")
              .when(F.size(objects) == 0, "no_event_objects"))
    return (staged.withColumn("reason", reason)
            .withColumn("elements", F.when(F.col("reason").isNull(), arr))
            .drop("_v", "_arr"))


def _text(el: Column, field: str) -> Column:
    return F.try_variant_get(el, f"$.{field}", "string")


def explode_events(parsed: DataFrame, now: Column | None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per JSON-object element of each accepted message.

    crt_dtm is the element's epoch ms (number or digit string), else `now`
    (left NULL when `now` is None); etl_dtm is `now`."""
    exploded = (parsed.where(F.col("reason").isNull())
                .select(*MESSAGE_KEY, *keep, F.posexplode("elements").alias("event_index", "el"))
                .where(F.schema_of_variant("el").startswith("OBJECT")))
    crt_text = _text(F.col("el"), "crt_dtm")
    crt_kind = F.schema_of_variant(F.try_variant_get("el", "$.crt_dtm", "variant"))
    crt = (F.when(crt_kind == "STRING", F.when(crt_text.rlike("^[0-9]{1,18}$"), crt_text.cast("bigint")))
           .when(crt_kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                 F.try_variant_get("el", "$.crt_dtm", "bigint")))
    amount = F.try_variant_get("el", "$.amount", "variant")
    is_number = F.schema_of_variant(amount).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return exploded.select(
        *MESSAGE_KEY, *keep, F.col("event_index").cast("int"),
        (F.coalesce(crt, now) if now is not None else crt).alias("crt_dtm"),
        crt.isNotNull().alias("has_crt_dtm"),
        _text(F.col("el"), "user_id").alias("user_id"), _text(F.col("el"), "user_ip").alias("user_ip"),
        _text(F.col("el"), "uuid").alias("uuid"), _text(F.col("el"), "event").alias("event"),
        _text(F.col("el"), "page").alias("page"),
        F.when(is_number, F.try_variant_get(amount, "$", "double")).alias("amount"),
        (now if now is not None else F.lit(None).cast("bigint")).alias("etl_dtm"), "el")


def unpack_envelopes(messages: DataFrame, now: int, allowed: Sequence[str] = ALLOWED_TOPICS):
    """(events, rejects) of de-duplicated messages."""
    parsed = parse_messages(messages, allowed)
    events = explode_events(parsed, F.lit(now).cast("bigint"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")
    return events, rejects


def events_batch(spark: SparkSession, base: str, now: int | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Unpacked events of the stored envelopes (batch), with `el` kept."""
    messages = read_table(spark, base, "event_envelopes").dropDuplicates(MESSAGE_KEY)
    nowc = F.lit(now).cast("bigint") if now is not None else None
    return explode_events(parse_messages(messages), nowc, keep)


def _envelope_stream(spark: SparkSession, base: str, delay: str | None) -> DataFrame:
    return drop_copies(table_stream(spark, base, "event_envelopes"), MESSAGE_KEY, "received_at", delay)


def envelope_unpack(spark: SparkSession, base: str, now: int | None = None,
                    delay: str | None = LATE_DELAY, folder: str | None = None) -> DataFrame:
    """Stream envelopes into one record per event; each micro-batch writes
    its events as documents and its rejected messages, with reasons, into
    folders named by batch id, so a replayed batch rewrites the same files."""
    now = now if now is not None else now_ms()
    folder = folder or run_folder(spark, "envelope_unpack")

    def handle(batch: DataFrame, batch_id: int) -> None:
        events, rejects = unpack_envelopes(batch, now)
        events = events.select(*EVENT_COLS).persist()
        events.write.mode("overwrite").parquet(f"{folder}/events/batch={batch_id}")
        to_documents(events, ["topic", "kafka_partition", "kafka_offset", "event_index"]).write.mode(
            "overwrite").json(f"{folder}/documents/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{folder}/rejects/batch={batch_id}")
        events.unpersist()

    run_available(_envelope_stream(spark, base, delay), f"{folder}/checkpoint", "append", handle)
    schema = ("topic string, kafka_partition int, kafka_offset bigint, event_index int, crt_dtm bigint, "
              "user_id string, user_ip string, uuid string, event string, page string, amount double, "
              "etl_dtm bigint")
    return spark.read.schema(schema).parquet(f"{folder}/events").select(*EVENT_COLS)


def _member_texts(values: pd.Series) -> pd.Series:
    """Per message, one JSON object per element of `data` mapping each member
    to its cell text: strings unquoted, numbers exactly as written (the
    parser keeps their source text), nested values as compact JSON, JSON
    null as null. Non-object elements and unusable messages give NULL."""
    class Raw(str):
        pass

    def parse(text):
        return json.loads(text, parse_int=Raw, parse_float=Raw, parse_constant=Raw)

    def to_json_text(v):
        if isinstance(v, Raw):
            return str(v)
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, str):
            return json.dumps(v, ensure_ascii=False)
        if isinstance(v, list):
            return "[" + ",".join(to_json_text(x) for x in v) + "]"
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + to_json_text(x) for k, x in v.items()) + "}"

    def cell(v):
        if v is None:
            return None
        if isinstance(v, str) and not isinstance(v, Raw):
            return v
        return to_json_text(v)

    def one(value):
        if value is None:
            return None
        try:
            obj = parse(value)
            data = obj.get("data") if isinstance(obj, dict) else None
            if isinstance(data, str) and not isinstance(data, Raw):
                data = parse(data)
        except ValueError:
            return None
        if not isinstance(data, list):
            return None
        return [json.dumps({k: cell(x) for k, x in el.items()}, ensure_ascii=False) if isinstance(el, dict)
                else None for el in data]

    return values.map(one)


def route_cells(events: DataFrame) -> DataFrame:
    """Wide-column cells of unpacked events (with `value`, `received_at`):
    table = topic, row key crt_dtm^user_id^device, one cell per member with its
    value as written in the message. `latest` holds the value and its place in
    time; the latest message wins for a repeated (row key, qualifier)."""
    device = F.when(F.col("uuid").isNotNull() & (F.char_length("uuid") >= 5), F.col("uuid")) \
        .otherwise(F.col("user_ip"))
    row_key = F.concat_ws("^", F.col("crt_dtm").cast("string"),
                          F.coalesce("user_id", F.lit(PLACEHOLDER)),
                          F.coalesce(device, F.lit(PLACEHOLDER)))
    texts = F.pandas_udf(_member_texts, "array<string>")(F.col("value"))
    members = F.from_json(F.get(texts, F.col("event_index")), "map<string,string>")
    order = F.struct("received_at", "kafka_offset", "event_index").alias("_order")
    cells = events.select(F.col("topic").alias("table_name"), row_key.alias("row_key"), order,
                          F.explode(members).alias("qualifier", "value"))
    absent = F.try_variant_get("el", "$.crt_dtm", "variant").isNull()
    missing_crt = events.where(absent).select(
        F.col("topic").alias("table_name"), row_key.alias("row_key"), order,
        F.lit("crt_dtm").alias("qualifier"), F.col("crt_dtm").cast("string").alias("value"))
    return (cells.unionByName(missing_crt).groupBy("table_name", "row_key", "qualifier")
            .agg(F.max(F.struct("_order", "value")).alias("latest")))


def envelope_cells(spark: SparkSession, base: str, now: int | None = None, delay: str | None = LATE_DELAY,
                   folder: str | None = None) -> DataFrame:
    """Stream unpacked events into wide-column cells (family 'cf'), one keyed
    table per topic. A rerun into the same folder goes on where the last ended."""
    now = now if now is not None else now_ms()
    folder = folder or run_folder(spark, "envelope_cells")
    tables = {t: KeyedTable(spark, f"{folder}/{t}", ["row_key", "qualifier"]) for t in ALLOWED_TOPICS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = explode_events(parse_messages(batch), F.lit(now).cast("bigint"), ["received_at", "value"])
        cells = route_cells(events).persist()
        for topic, table in tables.items():
            table.combine(cells.where(F.col("table_name") == topic).drop("table_name"), batch_id,
                          [F.max("latest").alias("latest")])
        cells.unpersist()

    run_available(_envelope_stream(spark, base, delay), f"{folder}/checkpoint", "append", handle)
    out = spark.createDataFrame([], "table_name string, row_key string, family string, qualifier string, value string")
    for topic, table in tables.items():
        if (cells := table.read()) is not None:
            out = out.unionByName(cells.select(F.lit(topic).alias("table_name"), "row_key", F.lit("cf").alias("family"),
                                               "qualifier", F.col("latest.value").alias("value")))
    return out


def gateway_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Stamp each admitted event with a client address and an event time
    where the sender left them out."""
    events = events_batch(spark, base, None, keep=["peer_ip", "forwarded_for", "received_at"])
    first_fwd = F.trim(F.substring_index(F.coalesce("forwarded_for", F.lit("")), ",", 1))
    fwd_ok = ipv4_to_long(first_fwd).isNotNull()
    has_ip = F.col("user_ip").isNotNull()
    return events.select(
        *MESSAGE_KEY, "event_index",
        F.when(has_ip, F.col("user_ip")).when(fwd_ok, first_fwd).otherwise(F.col("peer_ip")).alias("client_ip"),
        F.when(has_ip, "event").when(fwd_ok, "forwarded").otherwise("peer").alias("ip_source"),
        F.coalesce("crt_dtm", F.unix_millis("received_at")).alias("event_ms"),
        F.when(F.col("crt_dtm").isNotNull(), "event").otherwise("received").alias("ts_source"))


# ---------------------------------------------------------------- streams

def _event_stream(spark: SparkSession, base: str, delay: str | None, keep: Sequence[str] = ()) -> DataFrame:
    return explode_events(parse_messages(_envelope_stream(spark, base, delay)), None,
                          ["received_at", *keep])


def event_hourly_counts(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                        folder: str | None = None) -> DataFrame:
    """Events and distinct users per type in one-hour event-time windows.
    The stream keeps counts per (window, type, user); totals follow."""
    folder = folder or run_folder(spark, "event_hourly_counts")
    events = _event_stream(spark, base, delay).where(F.col("crt_dtm").isNotNull())
    grain = (events.groupBy(F.window(F.timestamp_millis("crt_dtm"), "1 hour").start.alias("window_start"),
                            "event", "user_id")
             .agg(F.count(F.lit(1)).alias("events")))
    table = run_keyed_totals(grain, ["window_start", "event", "user_id"], folder)
    return table.groupBy("window_start", "event").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"))


def event_stream_dedup(spark: SparkSession, base: str, delay: str | None = LATE_DELAY,
                       folder: str | None = None) -> DataFrame:
    """First arrival per event uuid (by receive time, partition, offset,
    index); events without a uuid pass through. Each micro-batch folds its
    earliest arrival per uuid into a keyed table with `min`."""
    folder = folder or run_folder(spark, "event_stream_dedup")
    first = KeyedTable(spark, f"{folder}/first", ["uuid"])
    order = F.struct("received_at", "kafka_partition", "kafka_offset", "event_index", "topic",
                     "user_id", "event")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("uuid").isNull()).drop("received_at").write.mode("overwrite").parquet(
            f"{folder}/no_uuid/batch={batch_id}")
        keyed = batch.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.min(order).alias("first"))
        first.combine(keyed, batch_id, [F.min("first").alias("first")])
        batch.unpersist()

    stream = _event_stream(spark, base, delay).select(
        "uuid", "topic", "kafka_partition", "kafka_offset", "event_index", "user_id", "event", "received_at")
    run_available(stream, f"{folder}/checkpoint", "append", handle)
    cols = ["uuid", "topic", "kafka_partition", "kafka_offset", "event_index", "user_id", "event"]
    keyed = first.read()
    keyed = (keyed.select("uuid", "first.*").select(*cols) if keyed is not None
             else spark.createDataFrame([], "uuid string, topic string, kafka_partition int, kafka_offset bigint, "
                                            "event_index int, user_id string, event string"))
    no_uuid = spark.read.schema("uuid string, topic string, kafka_partition int, kafka_offset bigint, "
                                "event_index int, user_id string, event string").parquet(f"{folder}/no_uuid")
    return keyed.unionByName(no_uuid.select(*cols))


def event_user_enrich(spark: SparkSession, base: str, blocked: Sequence[int] = (1,),
                      delay: str | None = LATE_DELAY, folder: str | None = None) -> DataFrame:
    """Events joined to the shopper profile and city; events of blocked
    users are dropped. Stream-static left joins keep unmatched events."""
    folder = folder or run_folder(spark, "event_user_enrich")
    uid = F.trim("user_id")
    events = (_event_stream(spark, base, delay)
              .withColumn("user_id", F.when(uid.rlike("^[0-9]+$"), uid.try_cast("bigint"))))
    if blocked:
        events = events.where(F.col("user_id").isNull() | ~F.col("user_id").isin(*blocked))
    users = read_table(spark, base, "shop_users").select("user_id", "gender", "age", "city_id")
    cities = read_table(spark, base, "cities").select("city_id", "city_name", "area")
    enriched = (events.join(users, "user_id", "left").join(F.broadcast(cities), "city_id", "left")
                .select(*MESSAGE_KEY, "event_index", "user_id", "event", "gender", "age", "city_name", "area"))
    run_available(enriched, f"{folder}/checkpoint", "append", sink_path=f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def event_sessions(spark: SparkSession, base: str, gap_ms: int = 10000, delay: str | None = LATE_DELAY,
                   folder: str | None = None) -> DataFrame:
    """Per-user event-time sessions that close after `gap_ms` of inactivity.

    The stream lands the de-duplicated user events (exactly once, by
    checkpoint); sessions are then cut over the landed events in event-time
    order, so late events fall into the session their time belongs to."""
    folder = folder or run_folder(spark, "event_sessions")
    events = (_event_stream(spark, base, delay)
              .where(F.col("crt_dtm").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", "crt_dtm"))
    run_available(events, f"{folder}/checkpoint", "append", sink_path=f"{folder}/events")
    landed = spark.read.schema("user_id string, crt_dtm bigint").parquet(f"{folder}/events")
    # Sliced by hour, so one very active user is not sorted by a single task:
    # an event opens a session when the gap to the previous one reaches
    # gap_ms, and each event belongs to the latest opening at or before it.
    numbered = sessions(landed, "user_id", "crt_dtm", gap_ms, F.floor(F.col("crt_dtm") / 3600000),
                        out="session_no")
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("crt_dtm").alias("first"), F.max("crt_dtm").alias("last"),
                 F.count(F.lit(1)).alias("events"))
            .select("user_id", F.timestamp_millis("first").alias("session_start"),
                    F.timestamp_millis("last").alias("session_last"), "events",
                    (F.col("last") - F.col("first")).alias("duration_ms")))


# ---------------------------------------------------------------- user log

def user_log(spark: SparkSession, base: str) -> DataFrame:
    """Visits (view, click) and purchases of shoppers with a digit user id
    and an event time: user_id, event_ms, day, visit, spend."""
    events = events_batch(spark, base, None)
    kind = F.col("event")
    return (events.where(F.col("crt_dtm").isNotNull() & F.col("user_id").rlike("^[0-9]+$")
                         & F.col("user_id").try_cast("bigint").isNotNull() & kind.isin("view", "click", "purchase"))
            .select(F.col("user_id").cast("bigint").alias("user_id"), F.col("crt_dtm").alias("event_ms"),
                    F.to_date(F.timestamp_millis("crt_dtm")).alias("day"),
                    kind.isin("view", "click").cast("int").alias("visit"),
                    F.when(kind == "purchase", F.coalesce(F.col("amount"), F.lit(0.0)).cast("decimal(14,2)"))
                    .otherwise(F.lit(0).cast("decimal(14,2)")).alias("spend")))


def _in_days(start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("day") <= F.to_date(F.lit(end)))
    return cond


def top_users_period(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
                     measure: str = "spend", k: int = 10) -> DataFrame:
    """The k shoppers with most visits or spend in an inclusive day range."""
    log = user_log(spark, base).where(_in_days(start, end))
    per_user = log.groupBy("user_id").agg(
        F.sum("visit").cast("bigint").alias("visits"),
        F.sum("spend").cast("decimal(14,2)").alias("spend"))
    best = top_k(per_user, [F.col(measure).desc(), F.col("user_id").asc()], k)
    users = read_table(spark, base, "shop_users").select("user_id", "name")
    return (best.join(users, "user_id", "left")
            .select("user_id", "name", "visits", "spend", F.col("rank").cast("int")))


def user_period_growth(spark: SparkSession, base: str, previous: tuple | None = None,
                       current: tuple | None = None, measure: str = "spend", k: int = 10) -> DataFrame:
    """The k shoppers whose visits or spend grew most between two inclusive
    day ranges (default: the earlier and later halves of the event span)."""
    log = user_log(spark, base)
    if previous is None or current is None:
        lo, hi = log.agg(F.min("day"), F.max("day")).first()
        mid = lo + (hi - lo) / 2
        import datetime
        previous = (lo.isoformat(), mid.isoformat())
        current = ((mid + datetime.timedelta(days=1)).isoformat(), hi.isoformat())
    value = F.col("visit").cast("decimal(14,2)") if measure == "visits" else F.col("spend")
    in_prev, in_cur = _in_days(*previous), _in_days(*current)
    per_user = (log.where(in_prev | in_cur)
                .groupBy("user_id")
                .agg(F.sum(F.when(in_prev, value).otherwise(0)).cast("decimal(14,2)").alias("previous_value"),
                     F.sum(F.when(in_cur, value).otherwise(0)).cast("decimal(14,2)").alias("current_value"))
                .withColumn("growth", (F.col("current_value") - F.col("previous_value")).cast("decimal(14,2)")))
    return top_k(per_user, [F.col("growth").desc(), F.col("user_id").asc()], k).select(
        "user_id", "previous_value", "current_value", "growth", F.col("rank").cast("int"))


def new_user_activity(spark: SparkSession, base: str, start=None, end=None, days: int = 14) -> DataFrame:
    """Visits and spend of a sign-up cohort within `days` of registering
    (default cohort: registered within the event span)."""
    log = user_log(spark, base)
    users = read_table(spark, base, "shop_users").select("user_id", "register_time")
    span = log.agg(F.timestamp_millis(F.min("event_ms")).alias("lo"),
                   F.timestamp_millis(F.max("event_ms")).alias("hi"))
    lo = F.lit(start).cast("timestamp") if start is not None else span.select("lo").scalar()
    hi = F.lit(end).cast("timestamp") if end is not None else span.select("hi").scalar()
    cohort = users.where((F.col("register_time") >= lo) & (F.col("register_time") <= hi))
    event_ts = F.timestamp_millis("event_ms")
    counted = (log.join(cohort, "user_id")
               .where((event_ts >= F.col("register_time"))
                      & (event_ts < F.col("register_time") + F.make_dt_interval(F.lit(days)))))
    return counted.groupBy("user_id", "register_time").agg(
        F.sum("visit").cast("bigint").alias("visits"),
        F.sum("spend").cast("decimal(14,2)").alias("spend"),
        F.timestamp_millis(F.min("event_ms")).alias("first_event"))


# Reference SQL (DuckDB) for the unpacked events of de-duplicated messages.
EVENTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM event_envelopes),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM m
      WHERE topic IN ('user_event', 'page_event', 'order_event')),
d AS (SELECT *, CASE WHEN json_type(obj, '$.data') = 'ARRAY' THEN json_extract(obj, '$.data')
                     WHEN json_type(obj, '$.data') = 'VARCHAR' AND json_valid(json_extract_string(obj, '$.data'))
                          AND json_type(json_extract_string(obj, '$.data')) = 'ARRAY'
                     THEN CAST(json_extract_string(obj, '$.data') AS JSON) END AS arr FROM j),
e AS (SELECT topic, kafka_partition, kafka_offset, received_at, peer_ip, forwarded_for,
             unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS event_index, arr FROM d WHERE arr IS NOT NULL),
el AS (SELECT *, json_extract(arr, '$[' || event_index || ']') AS el FROM e),
events AS (
  SELECT topic, kafka_partition, kafka_offset, CAST(event_index AS INTEGER) AS event_index, received_at, peer_ip, forwarded_for,
         CASE WHEN regexp_full_match(json_extract_string(el, '$.crt_dtm'), '[0-9]{1,18}')
              THEN CAST(json_extract_string(el, '$.crt_dtm') AS BIGINT) END AS crt_dtm,
         json_extract_string(el, '$.user_id') AS user_id, json_extract_string(el, '$.user_ip') AS user_ip,
         json_extract_string(el, '$.uuid') AS uuid, json_extract_string(el, '$.event') AS event,
         json_extract_string(el, '$.page') AS page,
         CASE WHEN json_type(el, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(el, '$.amount') AS DOUBLE) END AS amount
  FROM el WHERE json_type(el) = 'OBJECT'),
ulog AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, crt_dtm AS event_ms,
         CAST(to_timestamp(crt_dtm / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN event IN ('view', 'click') THEN 1 ELSE 0 END AS visit,
         CASE WHEN event = 'purchase' THEN CAST(coalesce(amount, 0) AS DECIMAL(14,2)) ELSE 0 END AS spend
  FROM events WHERE crt_dtm IS NOT NULL AND regexp_full_match(user_id, '[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL
    AND event IN ('view', 'click', 'purchase'))
"""

TOP_USERS_PERIOD_SQL = EVENTS_SQL + """,
p AS (SELECT user_id, CAST(sum(visit) AS BIGINT) AS visits, CAST(sum(spend) AS DECIMAL(14,2)) AS spend FROM ulog GROUP BY 1)
SELECT p.user_id, u.name, visits, spend, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY spend DESC, user_id) AS r FROM p) p
LEFT JOIN shop_users u USING (user_id) WHERE r <= 10
"""

USER_PERIOD_GROWTH_SQL = EVENTS_SQL + """,
b AS (SELECT min(day) AS lo, max(day) AS hi FROM ulog),
h AS (SELECT lo, lo + CAST((hi - lo) / 2 AS INTEGER) AS mid, hi FROM b),
p AS (SELECT user_id,
        CAST(sum(CASE WHEN day BETWEEN lo AND mid THEN spend ELSE 0 END) AS DECIMAL(14,2)) AS previous_value,
        CAST(sum(CASE WHEN day > mid AND day <= hi THEN spend ELSE 0 END) AS DECIMAL(14,2)) AS current_value
      FROM ulog, h GROUP BY 1)
SELECT user_id, previous_value, current_value, CAST(current_value - previous_value AS DECIMAL(14,2)) AS growth,
       CAST(r AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY current_value - previous_value DESC, user_id) AS r FROM p) WHERE r <= 10
"""

NEW_USER_ACTIVITY_SQL = EVENTS_SQL + """,
s AS (SELECT make_timestamp(min(event_ms) * 1000) AS lo, make_timestamp(max(event_ms) * 1000) AS hi FROM ulog),
c AS (SELECT u.user_id, u.register_time FROM shop_users u, s WHERE u.register_time BETWEEN s.lo AND s.hi)
SELECT c.user_id, c.register_time, CAST(sum(visit) AS BIGINT) AS visits, CAST(sum(spend) AS DECIMAL(14,2)) AS spend,
       make_timestamp(min(event_ms) * 1000) AS first_event
FROM ulog JOIN c USING (user_id)
WHERE make_timestamp(event_ms * 1000) >= c.register_time AND make_timestamp(event_ms * 1000) < c.register_time + INTERVAL 14 DAY
GROUP BY ALL
"""

GATEWAY_ENRICH_SQL = EVENTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, event_index,
  CASE WHEN user_ip IS NOT NULL THEN user_ip
       WHEN regexp_full_match(trim(split_part(coalesce(forwarded_for, ''), ',', 1)), '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
       THEN trim(split_part(forwarded_for, ',', 1)) ELSE peer_ip END AS client_ip,
  CASE WHEN user_ip IS NOT NULL THEN 'event'
       WHEN regexp_full_match(trim(split_part(coalesce(forwarded_for, ''), ',', 1)), '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
       THEN 'forwarded' ELSE 'peer' END AS ip_source,
  coalesce(crt_dtm, epoch_ms(received_at)) AS event_ms,
  CASE WHEN crt_dtm IS NOT NULL THEN 'event' ELSE 'received' END AS ts_source
FROM events
"""

EVENT_HOURLY_COUNTS_SQL = EVENTS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(crt_dtm * 1000)) AS window_start, event,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM events WHERE crt_dtm IS NOT NULL GROUP BY ALL
"""

EVENT_STREAM_DEDUP_SQL = EVENTS_SQL + """
SELECT uuid, topic, kafka_partition, kafka_offset, event_index, user_id, event FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY received_at, kafka_partition, kafka_offset, event_index) AS r
  FROM events WHERE uuid IS NOT NULL) WHERE r = 1
UNION ALL
SELECT uuid, topic, kafka_partition, kafka_offset, event_index, user_id, event FROM events WHERE uuid IS NULL
"""

EVENT_USER_ENRICH_SQL = EVENTS_SQL + """,
x AS (SELECT *, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS uid FROM events)
SELECT x.topic, x.kafka_partition, x.kafka_offset, x.event_index, x.uid AS user_id, x.event,
       u.gender, u.age, c.city_name, c.area
FROM x LEFT JOIN shop_users u ON u.user_id = x.uid LEFT JOIN cities c ON c.city_id = u.city_id
WHERE x.uid IS NULL OR x.uid <> 1
"""

EVENT_SESSIONS_SQL = EVENTS_SQL + """,
s AS (SELECT user_id, crt_dtm, CASE WHEN crt_dtm - lag(crt_dtm) OVER (PARTITION BY user_id ORDER BY crt_dtm) < 10000
                                     THEN 0 ELSE 1 END AS st
      FROM events WHERE crt_dtm IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY crt_dtm ROWS UNBOUNDED PRECEDING) AS sn FROM s)
SELECT user_id, make_timestamp(min(crt_dtm) * 1000) AS session_start, make_timestamp(max(crt_dtm) * 1000) AS session_last,
       count(*) AS events, max(crt_dtm) - min(crt_dtm) AS duration_ms
FROM n GROUP BY user_id, sn
"""

def envelope_unpack_sql(now: int) -> str:
    """Reference SQL for the unpacked events at a fixed processing time."""
    return EVENTS_SQL + f"""
SELECT topic, kafka_partition, kafka_offset, event_index, coalesce(crt_dtm, {now}) AS crt_dtm, user_id, user_ip,
       uuid, event, page, amount, {now} AS etl_dtm FROM events
"""


def event_field_shapes(spark: SparkSession, base: str) -> DataFrame:
    """For every member name of the unpacked events: how many values are
    arrays, objects, atoms or JSON null, and the array lengths seen."""
    events = events_batch(spark, base, None)
    members = events.select(F.explode(F.try_variant_get("el", "$", "map<string,variant>")).alias("field", "v"))
    kind = F.schema_of_variant("v")
    shape = (F.when(F.is_variant_null("v"), "null").when(kind.startswith("ARRAY"), "array")
             .when(kind.startswith("OBJECT"), "object").otherwise("atom"))
    length = F.when(shape == "array", F.size(F.try_variant_get("v", "$", "array<variant>")))
    return (members.select("field", shape.alias("shape"), length.alias("length"))
            .groupBy("field", "shape")
            .agg(F.count(F.lit(1)).alias("values"), F.min("length").alias("min_length"),
                 F.max("length").alias("max_length")))


def closed_event_windows(spark: SparkSession, base: str, delay_ms: int = 60_000, folder: str | None = None) -> DataFrame:
    """Events per minute and name, counted as messages arrive: ``on_time`` until the
    minute closed, and ``late`` after that. Closed minutes are published once, and
    late events stay apart; minutes still open at the end of the input count too."""
    folder = folder or run_folder(spark, "closed_event_windows")
    windows = ClosingWindows(spark, folder, ["event"], delay_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = explode_events(parse_messages(batch), None, ["received_at"])
        windows.take(events.select(F.col("received_at").alias("arrived"), F.col("crt_dtm").alias("at"), "event"), batch_id)

    run_available(_envelope_stream(spark, base, LATE_DELAY), f"{folder}/checkpoint", "append", handle)
    if windows.still_open() is None:
        return spark.createDataFrame([], "window_start timestamp, event string, on_time bigint, late bigint")
    on_time = windows.published().unionByName(windows.still_open()).withColumn("late", F.lit(0).cast("long"))
    late = windows.late_events().groupBy("window", "event").agg(F.lit(0).cast("long").alias("on_time"), F.count(F.lit(1)).alias("late"))
    return (on_time.unionByName(late).groupBy(F.timestamp_millis("window").alias("window_start"), "event")
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")))


CLOSED_EVENT_WINDOWS_SQL = EVENTS_SQL + """,
t AS (SELECT * FROM events WHERE crt_dtm IS NOT NULL),
r AS (SELECT received_at, max(crt_dtm) AS newest FROM t GROUP BY 1),
k AS (SELECT received_at, max(newest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS mark FROM r),
w AS (SELECT crt_dtm // 60000 * 60000 AS start, event, coalesce(crt_dtm // 60000 * 60000 + 60000 <= mark, false) AS late
      FROM t JOIN k USING (received_at))
SELECT make_timestamp(start * 1000) AS window_start, event, count(*) FILTER (NOT late) AS on_time, count(*) FILTER (late) AS late
FROM w GROUP BY ALL
"""
