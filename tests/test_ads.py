import pytest

from orchard.plans import ads
from conftest import assert_same_rows

CASES = [
    (ads.ad_delivery_report, ads.AD_DELIVERY_REPORT_SQL),
    (ads.ad_app_report, ads.AD_APP_REPORT_SQL),
    (ads.ad_user_tags, ads.AD_USER_TAGS_SQL),
    (ads.ad_payment_rollup, ads.AD_PAYMENT_ROLLUP_SQL),
    (ads.ad_price_summary, ads.AD_PRICE_SUMMARY_SQL),
    (ads.ad_area_city_daily, ads.AD_AREA_CITY_DAILY_SQL),
    (ads.ad_area_top3_daily, ads.AD_AREA_TOP3_DAILY_SQL),
    (ads.ad_daily_pv_uv, ads.AD_DAILY_PV_UV_SQL),
    (ads.ad_blacklist, ads.AD_BLACKLIST_SQL),
    (ads.ad_last_hour_trend, ads.AD_LAST_HOUR_TREND_SQL),
    (ads.ad_impression_click_join, ads.AD_IMPRESSION_CLICK_JOIN_SQL),
    (ads.ad_impression_click_outer, ads.AD_IMPRESSION_CLICK_OUTER_SQL),
    (ads.ad_ab_test_stream, ads.AD_AB_TEST_STREAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, fn, sql):
    assert_same_rows(fn(spark, base), duck, sql)


def test_missing_profile(spark, base, duck):
    got = {(r.kind, r.name): (r.value, r.n) for r in ads.ad_missing_profile(spark, base).collect()}
    total = duck.sql("SELECT count(*) FROM ad_log").fetchall()[0][0]
    nulls = duck.sql("SELECT count(*) FILTER (appname IS NULL OR appname = '') FROM ad_log").fetchall()[0][0]
    assert got[("column", "appname")][0] == pytest.approx(nulls / total)
    assert got[("column", "log_id")][0] == 0
    assert sum(n for (kind, _), (_, n) in got.items() if kind == "row") == total


def test_stratified_sample_bounds(spark, base, duck):
    fr = {1: 0.01, 2: 0.05, 3: 0.2}
    a = ads.ad_stratified_sample(spark, base, seed=7)
    b = ads.ad_stratified_sample(spark, base, seed=7)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    assert len({r.log_id for r in rows}) == len(rows)
    sizes = dict(duck.sql("SELECT requestmode, count(DISTINCT log_id) FROM ad_log GROUP BY 1").fetchall())
    for mode, f in fr.items():
        n = sizes.get(mode, 0)
        got = sum(1 for r in rows if r.requestmode == mode)
        assert abs(got - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1


def test_click_bands(spark, base, duck):
    assert_same_rows(ads.ad_click_bands(spark, base), duck, ads.AD_CLICK_BANDS_SQL)
