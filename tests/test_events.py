import pytest
from pyspark.sql import functions as F

from orchard.plans import events
from conftest import assert_same_rows

CASES = [
    (events.top_users_period, events.TOP_USERS_PERIOD_SQL),
    (events.user_period_growth, events.USER_PERIOD_GROWTH_SQL),
    (events.new_user_activity, events.NEW_USER_ACTIVITY_SQL),
    (events.gateway_enrich, events.GATEWAY_ENRICH_SQL),
    (events.event_hourly_counts, events.EVENT_HOURLY_COUNTS_SQL),
    (events.event_stream_dedup, events.EVENT_STREAM_DEDUP_SQL),
    (events.event_user_enrich, events.EVENT_USER_ENRICH_SQL),
    (events.event_sessions, events.EVENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, fn, sql):
    assert_same_rows(fn(spark, base), duck, sql)


def test_envelope_unpack_at_fixed_now(spark, base, duck):
    now = 1775000000000
    assert_same_rows(events.envelope_unpack(spark, base, now=now), duck,
                     events.envelope_unpack_sql(now))


def test_unpack_odd_messages(spark):
    # Made-up envelopes covering each rejection and the string-array form.
    rows = [("user_event", 0, 1, '{"data":[{"crt_dtm":"12","user_id":7,"amount":"x"}, 3, {"uuid":"ab"}]}'),
            ("user_event", 0, 2, '{"data":"[{\\"crt_dtm\\":5}]"}'),
            ("debug_topic", 0, 3, '{"data":[{"crt_dtm":1}]}'),
            ("page_event", 0, 4, None), ("page_event", 0, 5, '{"data":[{"a'),
            ("page_event", 0, 6, '{"heartbeat":1}'), ("page_event", 0, 7, '{"data":[]}'),
            ("page_event", 0, 8, '{"data":{"a":1}}')]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string")
    ev, rej = events.unpack_envelopes(df, now=99)
    got = sorted((r.kafka_offset, r.event_index, r.crt_dtm, r.user_id, r.amount) for r in ev.collect())
    assert got == [(1, 0, 12, "7", None), (1, 2, 99, None, None), (2, 0, 5, None, None)]
    reasons = {r.kafka_offset: r.reason for r in rej.collect()}
    assert reasons == {3: "topic_not_allowed", 4: "null_value", 5: "bad_json", 6: "no_data",
                       7: "empty_data", 8: "data_not_array"}


def test_envelope_cells_latest_wins(spark, base):
    cells = events.envelope_cells(spark, base, now=1775000000000)
    assert cells.groupBy("table_name", "row_key", "qualifier").count().where("count > 1").count() == 0
    assert {r.table_name for r in cells.select("table_name").distinct().collect()} <= set(events.ALLOWED_TOPICS)


def test_cells_keep_numbers_as_written(spark):
    # Made-up envelopes with numbers in several spellings and nested values.
    rows = [("user_event", 0, 1, '{"data":[{"crt_dtm":5,"user_id":7,"uuid":"abcdef","amount":12.50,'
                                  '"x":{"a":1.0e3},"flag":true,"gone":null}]}', 1)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string, r long")
    df = df.withColumn("received_at", F.timestamp_seconds("r"))
    parsed = events.explode_events(events.parse_messages(df), F.lit(99).cast("bigint"), keep=["received_at", "value"])
    cells = {r.qualifier: r.latest.value for r in events.route_cells(parsed).collect()}
    assert cells == {"crt_dtm": "5", "user_id": "7", "uuid": "abcdef", "amount": "12.50", "x": '{"a":1.0e3}',
                     "flag": "true", "gone": None}


def test_field_shapes(spark, base, duck):
    got = {(r.field, r.shape): r for r in events.event_field_shapes(spark, base).collect()}
    assert ("crt_dtm", "atom") in got and ("uuid", "atom") in got
    total = sum(r.values for r in got.values())
    n_members = duck.sql(events.EVENTS_SQL +
                         "SELECT sum(len(json_keys(el))) FROM el WHERE json_type(el) = 'OBJECT'").fetchall()[0][0]
    assert total == n_members
