import pytest

from orchard.functions.grok import compile_grok, grok_extract
from orchard.plans import weblogs
from conftest import assert_same_rows

CASES = [
    (weblogs.access_log_clean, weblogs.ACCESS_LOG_CLEAN_SQL),
    (weblogs.access_log_validation, weblogs.ACCESS_LOG_VALIDATION_SQL),
    (weblogs.content_top_rankings, weblogs.CONTENT_TOP_RANKINGS_SQL),
    (weblogs.traffic_summary, weblogs.TRAFFIC_SUMMARY_SQL),
    (weblogs.referrer_course_clicks, weblogs.REFERRER_COURSE_CLICKS_SQL),
    (weblogs.ip_location_hits, weblogs.IP_LOCATION_HITS_SQL),
    (weblogs.log_rule_match, weblogs.LOG_RULE_MATCH_SQL),
    (weblogs.site_health_windows, weblogs.SITE_HEALTH_WINDOWS_SQL),
    (weblogs.sliding_status_counts, weblogs.SLIDING_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, fn, sql):
    assert_same_rows(fn(spark, base), duck, sql)


def test_parse_edge_lines(spark):
    # Made-up log lines: one valid with '-' bytes and no referrer, one bad.
    rows = [('10.0.0.1 - - [07/Mar/2026:21:15:53 +0800] "GET /video/12?x=1 HTTP/1.1" 304 -',),
            ('garbage line',), ('',)]
    df = spark.createDataFrame(rows, "line string")
    got = weblogs.parse_access_lines(df).collect()
    assert got[0].valid and got[0].bytes is None and got[0].referrer is None
    assert got[0].content_type == "video" and got[0].content_id == 12
    assert got[0].day == "20260307" and str(got[0].ts) == "2026-03-07 13:15:53"
    assert [r.reason for r in got[1:]] == ["unparsable", "empty"]


def test_grok_nested_and_miss(spark):
    regex, fields = compile_grok("%{PAIR:p} %{INT:n}", {"PAIR": "%{WORD:k}=%{WORD:v}"})
    assert fields == ["p", "k", "v", "n"]
    df = spark.createDataFrame([("a=b 12",), ("nothing",)], "line string")
    rows = grok_extract(df, "line", "%{PAIR:p} %{INT:n}", {"PAIR": "%{WORD:k}=%{WORD:v}"}).collect()
    assert tuple(rows[0]) == ("a=b", "a", "b", "12")
    assert tuple(rows[1]) == (None, None, None, None)


def test_grok_view(spark, base, duck):
    got = weblogs.grok_load_view(spark, base)
    assert got.columns == ["client", "ident", "auth", "timestamp", "verb", "request",
                           "httpversion", "response", "bytes"]
    total = duck.sql("SELECT count(*) FROM access_lines").fetchall()[0][0]
    assert spark.sql("SELECT count(*) FROM access_grok").first()[0] == total


def test_grok_matches_python_search(spark, base, duck):
    import re
    from orchard.functions.grok import GROK_ACCESS_PATTERN
    regex, fields = compile_grok(GROK_ACCESS_PATTERN)
    lines = [r[0] for r in duck.sql("SELECT line FROM access_lines").fetchall()]
    want = []
    for line in lines:
        m = re.search(regex, line, flags=re.ASCII) if line is not None else None
        want.append(tuple((g if g else None) for g in m.groups()) if m else (None,) * len(fields))
    got = [tuple(r) for r in weblogs.grok_load_view(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_clean_run_keeps_rejects(spark, base, duck, tmp_path):
    out = str(tmp_path / "clean")
    clean = weblogs.access_log_clean(spark, base, output=out)
    rejects = weblogs.access_log_rejects(spark, out)
    total = duck.sql("SELECT count(*) FROM access_lines").fetchall()[0][0]
    assert clean.count() + rejects.count() == total
    assert rejects.where("reason IS NULL").count() == 0
