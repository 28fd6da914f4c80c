"""Jobs over tables of many partitions, which adaptive execution leaves as they
are. All rows made here are invented for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from orchard.operators.sequences import global_row_number, rank_within_groups
from orchard.operators.skew import rebalance_skewed, skew_plan
from orchard.operators.stats import average_ranks, exact_ranks
from orchard.plans import ads, events, shop, weblogs
from orchard.sources.tables import read_table


@pytest.fixture
def unmerged(spark):
    """Twelve shuffle partitions that stay apart."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_numbers_have_no_gaps(unmerged):
    df = unmerged.range(200_000).select(F.xxhash64("id").alias("x"), (F.col("id") % 3).alias("g")).repartition(12)
    row = global_row_number(df, [F.col("x")], "n").agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(row) == (200_000, 200_000, 1, 200_000)
    ranked = rank_within_groups(df, ["g"], [F.col("x")], "r").groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("r").alias("d"), F.min("r").alias("lo"), F.max("r").alias("hi"))
    assert all(r.n == r.d == r.hi and r.lo == 1 for r in ranked.collect())
    exact = exact_ranks(df, ["g"], "x").groupBy("g").agg(F.count_distinct("rank").alias("d"), F.max("n").alias("n"))
    assert all(r.d == r.n for r in exact.collect())
    assert average_ranks(df, ["g"], "x").groupBy("g").agg(F.count_distinct("avg_rank").alias("d")).agg(
        F.sum("d")).first()[0] == 200_000


@pytest.mark.parametrize("job,sql", [
    (shop.session_dense_ids, shop.SESSION_DENSE_IDS_SQL),
    (shop.user_visit_intervals, shop.USER_VISIT_INTERVALS_SQL),
    (weblogs.content_top_rankings, weblogs.CONTENT_TOP_RANKINGS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_numbered_jobs_match_their_sql(unmerged, base, duck, job, sql):
    assert_same_rows(job(unmerged, base), duck, sql)


def test_heavy_keys_are_spread_over_their_buckets(spark, tmp_path):
    df = spark.range(20_000).select(F.when(F.col("id") < 10_000, 1).otherwise(F.col("id")).alias("k"), "id")
    plan = skew_plan(df, "k", 1000)
    rebalance_skewed(df, "k", plan).write.parquet(str(tmp_path / "out"))
    files = (spark.read.parquet(str(tmp_path / "out")).where("k = 1")
             .groupBy(F.input_file_name()).count().collect())
    assert sum(r["count"] for r in files) == 10_000 and len(files) >= 5


def test_user_ids_may_fill_64_bits(spark, base, tmp_path):
    value = '{"data": [{"crt_dtm": 1772400000000, "user_id": "%s", "event": "view", "uuid": "made-up-%d"}]}'
    ids = ["9223372036854775807", "1234567890123456789", "99999999999999999999", "12x"]
    schema = spark.read.parquet(f"{base}/event_envelopes.parquet").schema
    sample = spark.read.parquet(f"{base}/event_envelopes.parquet").where("topic <> 'debug_topic'").first().asDict()
    rows = [tuple((sample | {"kafka_offset": i, "value": value % (u, i), "forwarded_for": "999.1.1.1"})[f.name]
                  for f in schema.fields) for i, u in enumerate(ids)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "event_envelopes.parquet"))
    log = events.user_log(spark, str(tmp_path))
    assert {r.user_id for r in log.collect()} == {int(i) for i in ids[:2]}
    assert {r.ip_source for r in events.gateway_enrich(spark, str(tmp_path)).collect()} == {"peer"}


def test_filters_reach_the_scan(spark, base):
    plan = ads.ad_click_bands(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(requestmode,3)" in plan


def test_leaders_are_one_value_per_area(spark, base, tmp_path):
    leaders = ads.ad_area_top3_daily(spark, base, folder=str(tmp_path / "t"))
    served = spark.read.parquet(str(tmp_path / "t" / "serving"))
    assert served.count() == leaders.select("day", "area").distinct().count()


def test_second_validation_replaces_the_first(spark, base, tmp_path):
    for _ in range(2):
        result = weblogs.access_log_validation(spark, base, output=str(tmp_path / "v")).first()
    assert result.published and spark.read.parquet(str(tmp_path / "v" / "published")).count() == result.valid
    weblogs.access_log_validation(spark, base, max_ratio=0.0, output=str(tmp_path / "w"))
    assert not os.path.exists(tmp_path / "w" / "published")


def test_referrer_hosts_that_parsers_reject(spark, base, tmp_path):
    line = '1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /course/7?from=x HTTP/1.1" 200 10 "%s" "made-up agent"'
    hosts = ["http://a.com/?q=x|y", "http://my_host.com/a", "/relative"]
    spark.createDataFrame([(line % h,) for h in hosts], "line string").write.parquet(str(tmp_path / "access_lines.parquet"))
    read_table(spark, base, "ip_ranges").write.parquet(str(tmp_path / "ip_ranges.parquet"))
    rows = weblogs.referrer_course_clicks(spark, str(tmp_path)).where("kind = 'host'").collect()
    assert {r.referrer_host for r in rows} == {"a.com", "my_host.com"}
