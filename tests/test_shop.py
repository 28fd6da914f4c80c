import pytest

from orchard.plans import shop
from conftest import assert_same_rows

CASES = [
    (shop.page_conversion, shop.PAGE_CONVERSION_SQL),
    (shop.top10_categories, shop.TOP10_CATEGORIES_SQL),
    (shop.top10_category_sessions, shop.TOP10_CATEGORY_SESSIONS_SQL),
    (shop.area_top3_products, shop.AREA_TOP3_PRODUCTS_SQL),
    (shop.category_area_pivot, shop.CATEGORY_AREA_PIVOT_SQL),
    (shop.area_city_day_rollup, shop.AREA_CITY_DAY_ROLLUP_SQL),
    (shop.user_dimension, shop.USER_DIMENSION_SQL),
    (shop.user_visit_intervals, shop.USER_VISIT_INTERVALS_SQL),
    (shop.session_dense_ids, shop.SESSION_DENSE_IDS_SQL),
    (shop.heavy_key_rebalance, shop.HEAVY_KEY_REBALANCE_SQL),
    (shop.implicit_ratings, shop.IMPLICIT_RATINGS_SQL),
    (shop.user_null_fill, shop.USER_NULL_FILL_SQL),
    (shop.sql_load_export, shop.SQL_LOAD_EXPORT_SQL),
    (shop.configured_stream_counts, shop.CONFIGURED_STREAM_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, duck, fn, sql):
    assert_same_rows(fn(spark, base), duck, sql)


def test_daily_users_within_error(spark, base, duck):
    got = {r["date"]: r for r in shop.daily_users_approx(spark, base).collect()}
    exact = dict(duck.sql("SELECT date, count(DISTINCT user_id) FROM visit_actions GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d]["users_est"] - n) <= 0.3 * n


def test_page_conversion_known_values(spark):
    # Made-up sessions: s1 goes 1 -> 2 -> 3, s2 visits 1 twice then 3.
    rows = [("s1", 1, "2026-03-01 00:00:01"), ("s1", 2, "2026-03-01 00:00:02"),
            ("s1", 3, "2026-03-01 01:00:00"), ("s2", 1, "2026-03-01 00:00:01"),
            ("s2", 1, "2026-03-01 00:00:05"), ("s2", 3, "2026-03-01 00:00:09")]
    df = spark.createDataFrame(rows, "session_id string, page_id long, action_time string")
    got = {(r.from_page, r.to_page): (r.jumps, r.visits, r.ratio)
           for r in shop.page_conversion_rates(df, (1, 2, 3)).collect()}
    assert got == {(1, 2): (1, 3, 33.3), (2, 3): (1, 1, 100.0)}


def test_annual_sales(spark, base, duck):
    assert_same_rows(shop.annual_sales(spark, base), duck, shop.ANNUAL_SALES_SQL)


def test_unknown_step_fails_before_any_output(spark, base, tmp_path):
    job = shop.AREA_CHANNEL_JOB | {"steps": [{"op": "explode"}, *shop.AREA_CHANNEL_JOB["steps"]]}
    with pytest.raises(ValueError, match="unknown step"):
        shop.configured_stream_counts(spark, base, job, folder=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
