"""Shop clickstream reports over `visit_actions` and its dimensions.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame; parameters carry the report's thresholds. Upper-case
constants hold DuckDB SQL over the same tables that states each report's
expected rows, used by the test-suite as an independent reference.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import id_list, ratio_half_up
from orchard.operators.sequences import (dense_ids, next_value, prev_value, rank_within_groups, top_k,
                                         top_k_per_group)
from orchard.session import run_folder
from orchard.sources.tables import read_table
from orchard.streaming.steps import run_configured

# Page flow whose consecutive steps the conversion report measures.
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)
# Area names, in the column order of the category-by-area report.
AREAS = ("north", "east", "south", "central", "southwest", "northwest", "northeast")


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_actions")


def _action_ts(col: str = "action_time"):
    return F.to_timestamp(F.col(col), "yyyy-MM-dd HH:mm:ss")


# ---------------------------------------------------------------- conversion

def page_conversion_rates(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Share of visits to page A followed directly by page B in one session,
    for each consecutive pair (A, B) of `flow`.

    Sessions are ordered by (action_time, page_id) so file order never
    matters. The successor is found per (session, hour) slice and stitched
    across slices, so one enormous session cannot pin the sort to one task.
    """
    spark = actions.sparkSession
    pages = sorted(set(int(p) for p in flow))
    pairs = spark.createDataFrame(
        [(int(a), int(b)) for a, b in zip(flow, flow[1:])], "from_page long, to_page long")
    steps = next_value(actions.select("session_id", "page_id", "action_time"),
                       ["session_id"], ["action_time", "page_id"], "page_id",
                       slice_col=F.substring("action_time", 1, 13), out="to_page")
    # At most |flow| x 51 rows survive this aggregate.
    counts = (steps.where(F.col("page_id").isin(pages))
              .groupBy(F.col("page_id").alias("from_page"), "to_page")
              .agg(F.count(F.lit(1)).alias("n")))
    visits = counts.groupBy("from_page").agg(F.sum("n").alias("visits"))
    jumps = counts.join(F.broadcast(pairs), ["from_page", "to_page"]).withColumnRenamed("n", "jumps")
    return (jumps.join(visits, "from_page")
            .where(F.col("jumps") > 0)
            .select(F.concat_ws("-", "from_page", "to_page").alias("page_jump"),
                    "from_page", "to_page", "jumps", "visits",
                    ratio_half_up(F.col("jumps") * 100, F.col("visits"), 1).alias("ratio")))


def page_conversion(spark: SparkSession, base: str, flow: Sequence[int] = DEFAULT_FLOW,
                    run_id: str | None = None, output: str | None = None) -> DataFrame:
    """Page-to-page conversion of the shop funnel, stored under a run id."""
    result = page_conversion_rates(_actions(spark, base), flow)
    output = output or run_folder(spark, "page_conversion")
    run_id = run_id or os.path.basename(output)
    (result.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(output))
    return (spark.read.parquet(output).where(F.col("run_id") == run_id)
            .select("page_jump", "from_page", "to_page", "jumps", "visits", "ratio"))


PAGE_CONVERSION_SQL = """
WITH a AS (
  SELECT session_id, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
  FROM visit_actions),
pairs AS (SELECT * FROM (VALUES (1,2),(2,3),(3,4),(4,5),(5,6),(6,7)) t(f, t)),
v AS (SELECT page_id, count(*) AS visits FROM a GROUP BY page_id),
j AS (SELECT page_id AS f, nxt AS t, count(*) AS jumps FROM a GROUP BY 1, 2)
SELECT CAST(j.f AS VARCHAR) || '-' || CAST(j.t AS VARCHAR) AS page_jump,
       j.f AS from_page, j.t AS to_page, j.jumps, v.visits,
       floor((j.jumps * 100 * 20 + v.visits) / (2 * v.visits)) / 10.0 AS ratio
FROM j JOIN pairs ON j.f = pairs.f AND j.t = pairs.t JOIN v ON v.page_id = j.f
WHERE j.jumps > 0
"""


# ---------------------------------------------------------------- categories

def _cohort(spark: SparkSession, base: str, start_date=None, end_date=None,
            start_age=None, end_age=None) -> DataFrame:
    actions = _actions(spark, base)
    users = read_table(spark, base, "shop_users").select("user_id", "age")
    if start_age is not None:
        users = users.where(F.col("age") >= F.lit(start_age))
    if end_age is not None:
        users = users.where(F.col("age") <= F.lit(end_age))
    if start_date is not None:
        actions = actions.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        actions = actions.where(F.col("date") <= F.lit(end_date))
    # A semi-join: only qualifying user ids travel, and no user column is kept.
    return actions.join(users.select("user_id"), "user_id", "left_semi")


def category_counts(cohort: DataFrame) -> DataFrame:
    """Click, order and payment counts per category; each action counts as
    its first applicable kind (click, else order list, else payment list)."""
    is_click = F.col("click_category_id") != -1
    kinds = cohort.select(
        F.when(is_click, F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                          F.lit(1).alias("kind"))))
        .when(F.col("order_category_ids").isNotNull(),
              F.transform(id_list("order_category_ids"),
                          lambda c: F.struct(c.alias("category_id"), F.lit(2).alias("kind"))))
        .otherwise(F.transform(id_list("pay_category_ids"),
                               lambda c: F.struct(c.alias("category_id"), F.lit(3).alias("kind"))))
        .alias("k"))
    exploded = kinds.select(F.explode("k").alias("k")).select("k.category_id", "k.kind")
    return exploded.groupBy("category_id").agg(
        F.count_if(F.col("kind") == 1).alias("click_count"),
        F.count_if(F.col("kind") == 2).alias("order_count"),
        F.count_if(F.col("kind") == 3).alias("pay_count"))


def _top_category_order():
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def top10_categories(spark: SparkSession, base: str, start_date=None, end_date=None,
                     start_age=None, end_age=None, k: int = 10) -> DataFrame:
    """The k categories with most clicks, then orders, then payments."""
    cohort = _cohort(spark, base, start_date, end_date, start_age, end_age)
    counts = category_counts(cohort)
    return top_k(counts, _top_category_order(), k).select(
        "category_id", "click_count", "order_count", "pay_count", "rank")


_CATEGORY_KIND_SQL = """
WITH cohort AS (
  SELECT va.* FROM visit_actions va JOIN shop_users u USING (user_id)),
kinds AS (
  SELECT click_category_id AS category_id, 1 AS kind FROM cohort WHERE click_category_id <> -1
  UNION ALL
  SELECT CAST(trim(e) AS BIGINT), 2 FROM (
    SELECT unnest(string_split(order_category_ids, ',')) AS e FROM cohort
    WHERE click_category_id = -1 AND order_category_ids IS NOT NULL) WHERE trim(e) <> ''
  UNION ALL
  SELECT CAST(trim(e) AS BIGINT), 3 FROM (
    SELECT unnest(string_split(pay_category_ids, ',')) AS e FROM cohort
    WHERE click_category_id = -1 AND order_category_ids IS NULL) WHERE trim(e) <> ''),
counts AS (
  SELECT category_id, count(*) FILTER (kind = 1) AS click_count,
         count(*) FILTER (kind = 2) AS order_count, count(*) FILTER (kind = 3) AS pay_count
  FROM kinds GROUP BY category_id),
top AS (
  SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC,
                                        pay_count DESC, category_id) AS rank
  FROM counts)
"""

TOP10_CATEGORIES_SQL = _CATEGORY_KIND_SQL + "SELECT * FROM top WHERE rank <= 10"


def top10_category_sessions(spark: SparkSession, base: str, start_date=None, end_date=None,
                            start_age=None, end_age=None, k: int = 10) -> DataFrame:
    """For each top category, the k sessions that clicked it most."""
    cohort = _cohort(spark, base, start_date, end_date, start_age, end_age)
    top = top10_categories(spark, base, start_date, end_date, start_age, end_age, k)
    clicks = (cohort.where(F.col("click_category_id") != -1)
              .join(F.broadcast(top.select(F.col("category_id").alias("click_category_id"))),
                    "click_category_id", "left_semi")
              .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return top_k_per_group(clicks, ["category_id"],
                           [F.col("clicks").desc(), F.col("session_id").asc()], k).select(
        "category_id", "session_id", "clicks", "rank")


TOP10_CATEGORY_SESSIONS_SQL = _CATEGORY_KIND_SQL + """,
s AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS clicks
  FROM cohort WHERE click_category_id IN (SELECT category_id FROM top WHERE rank <= 10)
  GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rank
  FROM s) WHERE rank <= 10
"""


# ---------------------------------------------------------------- areas

def _clicks_with_city(spark: SparkSession, base: str, id_col: str) -> DataFrame:
    # cities is a fixed 30-row dimension, so broadcasting it is bounded.
    cities = read_table(spark, base, "cities")
    return (_actions(spark, base).where(F.col(id_col) != -1)
            .join(F.broadcast(cities), "city_id"))


def _tenths_text(tenths):
    return F.concat((tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    F.pmod(tenths, F.lit(10)).cast("string"))


def area_top3_products(spark: SparkSession, base: str, k: int = 3,
                       output: str | None = None) -> DataFrame:
    """The k most clicked products per area with the click shares of their
    two leading cities and of all other cities."""
    clicks = _clicks_with_city(spark, base, "click_product_id")
    per_city = (clicks.groupBy("area", F.col("click_product_id").alias("product_id"), "city_name")
                .agg(F.count(F.lit(1)).alias("city_clicks")))
    per_product = per_city.groupBy("area", "product_id").agg(F.sum("city_clicks").alias("clicks"))
    top = top_k_per_group(per_product, ["area"],
                          [F.col("clicks").desc(), F.col("product_id").asc()], k)
    lead_cities = top_k_per_group(
        per_city.join(top.select("area", "product_id", "clicks"), ["area", "product_id"]),
        ["area", "product_id"], [F.col("city_clicks").desc(), F.col("city_name").asc()], 2,
        rank_col="city_rank")
    # share in tenths of a percent, rounded half up with integer arithmetic
    tenths = F.floor((F.col("city_clicks") * 2000 + F.col("clicks")) / (F.col("clicks") * 2))
    remarks = (lead_cities.withColumn("tenths", tenths)
               .groupBy("area", "product_id")
               .agg(F.sort_array(F.collect_list(F.struct("city_rank", "city_name", "tenths")))
                    .alias("entries"), F.sum("tenths").alias("named")))
    named = F.transform("entries", lambda e: F.concat(e["city_name"], F.lit(":"),
                                                      _tenths_text(e["tenths"]), F.lit("%")))
    other = F.concat(F.lit("其他:"), _tenths_text(F.lit(1000) - F.col("named")), F.lit("%"))
    remarks = remarks.select("area", "product_id",
                             F.array_join(F.concat(named, F.array(other)), ",").alias("city_remark"))
    # The product catalogue is a fixed-size dimension, so broadcasting it is bounded.
    products = read_table(spark, base, "shop_products").select("product_id", "product_name")
    result = (top.join(remarks, ["area", "product_id"])
              .join(F.broadcast(products), "product_id", "left")
              .select("area", "product_id", "product_name", "clicks", "rank", "city_remark"))
    output = output or run_folder(spark, "area_top3_products")
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


AREA_TOP3_PRODUCTS_SQL = """
WITH c AS (
  SELECT ci.area, va.click_product_id AS product_id, ci.city_name
  FROM visit_actions va JOIN cities ci USING (city_id) WHERE va.click_product_id <> -1),
pc AS (SELECT area, product_id, city_name, count(*) AS city_clicks FROM c GROUP BY ALL),
p AS (SELECT area, product_id, sum(city_clicks) AS clicks FROM pc GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id) AS rank FROM p) WHERE rank <= 3),
lc AS (SELECT * FROM (
  SELECT pc.*, top.clicks, row_number() OVER (PARTITION BY pc.area, pc.product_id ORDER BY city_clicks DESC, city_name) AS cr,
         CAST(floor((city_clicks * 2000 + top.clicks) / (top.clicks * 2)) AS BIGINT) AS tenths
  FROM pc JOIN top USING (area, product_id)) WHERE cr <= 2),
rem AS (
  SELECT area, product_id,
         string_agg(city_name || ':' || CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%', ',' ORDER BY cr)
         || ',其他:' || CAST((1000 - sum(tenths)) // 10 AS VARCHAR) || '.' || CAST((1000 - sum(tenths)) % 10 AS VARCHAR) || '%' AS city_remark
  FROM lc GROUP BY ALL)
SELECT top.area, top.product_id, sp.product_name, top.clicks, top.rank, rem.city_remark
FROM top JOIN rem USING (area, product_id) LEFT JOIN shop_products sp USING (product_id)
"""


def category_area_pivot(spark: SparkSession, base: str, areas: Sequence[str] = AREAS) -> DataFrame:
    """Clicks per category with one column per area, 0 where none."""
    clicks = _clicks_with_city(spark, base, "click_category_id")
    wide = (clicks.groupBy(F.col("click_category_id").alias("category_id"))
            .pivot("area", list(areas)).agg(F.count(F.lit(1))).fillna(0, subset=list(areas)))
    total = sum((F.col(a) for a in areas[1:]), F.col(areas[0]))
    return wide.select("category_id", *[F.col(a).cast("bigint") for a in areas],
                       total.cast("bigint").alias("total"))


CATEGORY_AREA_PIVOT_SQL = """
SELECT va.click_category_id AS category_id,
  count(*) FILTER (area = 'north') AS north, count(*) FILTER (area = 'east') AS east,
  count(*) FILTER (area = 'south') AS south, count(*) FILTER (area = 'central') AS central,
  count(*) FILTER (area = 'southwest') AS southwest, count(*) FILTER (area = 'northwest') AS northwest,
  count(*) FILTER (area = 'northeast') AS northeast,
  count(*) FILTER (area IN ('north','east','south','central','southwest','northwest','northeast')) AS total
FROM visit_actions va JOIN cities c USING (city_id)
WHERE va.click_category_id <> -1 GROUP BY 1
"""


def area_city_day_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Actions and distinct shoppers by area > city > date, with subtotals."""
    cities = read_table(spark, base, "cities")
    joined = _actions(spark, base).join(F.broadcast(cities), "city_id")
    return (joined.rollup("area", "city_name", "date")
            .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("actions"),
                 F.count_distinct("user_id").alias("users"))
            .select("area", "city_name", "date", "level", "actions", "users"))


AREA_CITY_DAY_ROLLUP_SQL = """
SELECT area, city_name, date,
       CAST(bit_count(grouping(area, city_name, date)) AS INTEGER) AS level,
       count(*) AS actions, count(DISTINCT user_id) AS users
FROM visit_actions JOIN cities USING (city_id)
GROUP BY ROLLUP (area, city_name, date)
"""


# ---------------------------------------------------------------- shoppers

def user_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per shopper derived from the raw clickstream."""
    actions = _actions(spark, base)
    summary = actions.groupBy("user_id").agg(
        F.min(_action_ts()).alias("first_action"), F.max(_action_ts()).alias("last_action"),
        F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("actions"),
        F.count_distinct("city_id").alias("cities"))
    # De-duplicate (user, product) before grouping: a user's list is bounded
    # by the product catalogue, however many actions the user has.
    paid = (actions.where(F.col("pay_product_ids").isNotNull())
            .select("user_id", F.explode(id_list("pay_product_ids")).alias("p"))
            .distinct()
            .groupBy("user_id").agg(F.sort_array(F.collect_list("p")).alias("paid_products")))
    return (summary.join(paid, "user_id", "left")
            .withColumn("paid_products", F.coalesce("paid_products", F.array().cast("array<bigint>")))
            .select("user_id", "first_action", "last_action", "sessions", "actions",
                    "cities", "paid_products"))


USER_DIMENSION_SQL = """
WITH s AS (
  SELECT user_id, min(CAST(action_time AS TIMESTAMP)) AS first_action,
         max(CAST(action_time AS TIMESTAMP)) AS last_action,
         count(DISTINCT session_id) AS sessions, count(*) AS actions,
         count(DISTINCT city_id) AS cities
  FROM visit_actions GROUP BY user_id),
p AS (
  SELECT user_id, list_sort(list(DISTINCT CAST(trim(e) AS BIGINT))) AS paid_products FROM (
    SELECT user_id, unnest(string_split(pay_product_ids, ',')) AS e FROM visit_actions
    WHERE pay_product_ids IS NOT NULL) WHERE trim(e) <> '' GROUP BY user_id)
SELECT s.*, coalesce(p.paid_products, CAST([] AS BIGINT[])) AS paid_products
FROM s LEFT JOIN p USING (user_id)
"""


def user_visit_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per visit (a user's session): day gap since the previous visit, whole
    hours stayed, rounded arrival hour and the user's number of visits."""
    visits = (_actions(spark, base)
              .groupBy("user_id", "session_id")
              .agg(F.min(_action_ts()).alias("t_in"), F.max(_action_ts()).alias("t_out")))
    # A crawler may own a large share of all visits: the previous visit is
    # found per (user, day) slice, and numbering uses one range-sorted pass.
    with_prev = prev_value(visits, ["user_id"], ["t_in", "session_id"], "t_in",
                           slice_col=F.to_date("t_in"), out="prev_in")
    numbered = rank_within_groups(with_prev, ["user_id"], [F.col("t_in").asc(), F.col("session_id").asc()],
                                  "visit_no")
    counts = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    secs_in = F.unix_seconds("t_in")
    gap = secs_in - F.unix_seconds("prev_in")
    since_midnight = secs_in - F.unix_seconds(F.date_trunc("day", "t_in"))
    return numbered.join(counts, "user_id").select(
        "user_id", "session_id",
        F.col("visit_no").cast("int").alias("visit_no"),
        F.coalesce(F.floor((gap * 2 + 86400) / (2 * 86400)), F.lit(0)).cast("bigint").alias("gap_days"),
        F.floor((F.unix_seconds("t_out") - secs_in) / 3600).cast("bigint").alias("stay_hours"),
        F.pmod(F.floor((since_midnight * 2 + 3600) / 7200), F.lit(24)).cast("int").alias("in_hour"),
        "visits")


USER_VISIT_INTERVALS_SQL = """
WITH v AS (
  SELECT user_id, session_id, epoch(min(CAST(action_time AS TIMESTAMP)))::BIGINT AS tin,
         epoch(max(CAST(action_time AS TIMESTAMP)))::BIGINT AS tout
  FROM visit_actions GROUP BY ALL)
SELECT user_id, session_id,
  CAST(row_number() OVER w AS INTEGER) AS visit_no,
  CAST(coalesce(floor(((tin - lag(tin) OVER w) * 2 + 86400) / 172800), 0) AS BIGINT) AS gap_days,
  CAST(floor((tout - tin) / 3600) AS BIGINT) AS stay_hours,
  CAST(floor(((tin % 86400) * 2 + 3600) / 7200) AS INTEGER) % 24 AS in_hour,
  count(*) OVER (PARTITION BY user_id) AS visits
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY tin, session_id)
"""


def daily_users_approx(spark: SparkSession, base: str, rsd: float = 0.1) -> DataFrame:
    """HyperLogLog++ estimate of distinct shoppers per day, plus exact rows.

    The sketches merge map-side, so the shuffle carries one small register
    array per day and task, whatever the number of shoppers.
    """
    return (_actions(spark, base).groupBy("date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
                 F.count(F.lit(1)).alias("exact_actions")))


def session_dense_ids(spark: SparkSession, base: str) -> DataFrame:
    """A dense id 1..n per session, in session_id order, with its row count."""
    per_session = _actions(spark, base).groupBy("session_id").agg(F.count(F.lit(1)).alias("actions"))
    return dense_ids(per_session, "session_id", "sid").select("session_id", "sid", "actions")


SESSION_DENSE_IDS_SQL = """
SELECT session_id, row_number() OVER (ORDER BY session_id) AS sid, count(*) AS actions
FROM visit_actions GROUP BY session_id
"""


def heavy_key_rebalance(spark: SparkSession, base: str, target_rows: int = 200000,
                        output: str | None = None) -> DataFrame:
    """Plan how many buckets each heavy user key needs, and rewrite the
    clickstream with heavy keys spread over their buckets and light keys
    pooled; the rewritten rows are exactly the input rows."""
    from orchard.operators.skew import rebalance_skewed, skew_plan

    actions = _actions(spark, base)
    plan = skew_plan(actions, "user_id", target_rows)
    output = output or run_folder(spark, "heavy_key_rebalance")
    rebalance_skewed(actions, "user_id", plan).write.mode("overwrite").parquet(output)
    return plan


HEAVY_KEY_REBALANCE_SQL = """
SELECT user_id, count(*) AS rows, count(*) > 200000 AS heavy,
       CASE WHEN count(*) > 200000 THEN count(*) // 200000 + 1 ELSE 1 END AS buckets
FROM visit_actions GROUP BY user_id
"""


def implicit_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Implicit rating per (user, product) from views, carting and buying:
    min(5, (0.5 views + 35 carted + 45 bought + 15 favourited) / 20)."""
    actions = _actions(spark, base)
    views = (actions.where(F.col("click_product_id") != -1)
             .select("user_id", F.col("click_product_id").alias("product_id"),
                     F.lit(1).alias("v"), F.lit(0).alias("c"), F.lit(0).alias("b")))
    carted = actions.select("user_id", F.explode(id_list("order_product_ids")).alias("product_id"),
                            F.lit(0).alias("v"), F.lit(1).alias("c"), F.lit(0).alias("b"))
    bought = actions.select("user_id", F.explode(id_list("pay_product_ids")).alias("product_id"),
                            F.lit(0).alias("v"), F.lit(0).alias("c"), F.lit(1).alias("b"))
    per_pair = (views.unionByName(carted).unionByName(bought)
                .groupBy("user_id", "product_id")
                .agg(F.sum("v").alias("views"), F.max("c").alias("carted"), F.max("b").alias("bought")))
    score = F.least(F.lit(5.0), (F.col("views") * 0.5 + F.col("carted") * 35
                                 + F.col("bought") * 45) / 20.0)
    return per_pair.select("user_id", "product_id", F.col("views").cast("bigint"),
                           F.col("carted").cast("int"), F.col("bought").cast("int"),
                           score.alias("score"))


IMPLICIT_RATINGS_SQL = """
WITH l AS (
  SELECT user_id, click_product_id AS product_id, 1 AS v, 0 AS c, 0 AS b FROM visit_actions WHERE click_product_id <> -1
  UNION ALL
  SELECT user_id, CAST(trim(e) AS BIGINT), 0, 1, 0 FROM (SELECT user_id, unnest(string_split(order_product_ids, ',')) e FROM visit_actions) WHERE trim(e) <> ''
  UNION ALL
  SELECT user_id, CAST(trim(e) AS BIGINT), 0, 0, 1 FROM (SELECT user_id, unnest(string_split(pay_product_ids, ',')) e FROM visit_actions) WHERE trim(e) <> '')
SELECT user_id, product_id, sum(v)::BIGINT AS views, max(c)::INTEGER AS carted, max(b)::INTEGER AS bought,
       least(5.0, (0.5 * sum(v) + 35 * max(c) + 45 * max(b)) / 20.0) AS score
FROM l GROUP BY user_id, product_id
"""


def user_null_fill(spark: SparkSession, base: str) -> DataFrame:
    """Shopper dimension with repeats dropped, missing ages set to the rounded
    mean age and missing genders set to 'unknown'."""
    users = read_table(spark, base, "shop_users").distinct()
    mean_age = users.agg(F.round(F.avg("age").cast("decimal(20,6)"), 0).cast("int")).scalar()
    return users.select(
        "user_id",
        F.coalesce(F.col("age"), mean_age).cast("int").alias("age"),
        F.col("age").isNull().alias("age_filled"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"))


USER_NULL_FILL_SQL = """
WITH u AS (SELECT DISTINCT * FROM shop_users),
m AS (SELECT CAST(round(CAST(avg(age) AS DECIMAL(20,6)), 0) AS INTEGER) AS mean_age FROM u)
SELECT user_id, CAST(coalesce(age, mean_age) AS INTEGER) AS age, age IS NULL AS age_filled,
       coalesce(gender, 'unknown') AS gender
FROM u, m
"""


# ---------------------------------------------------------------- script ETL

def sql_load_export(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Register the clickstream and cities as views `va` and `c`, run one
    statement over them and export the result as tab-separated text."""
    from orchard.sources.files import drop_views, load_as_view, write_files

    statement = """
        SELECT c.area, va.date, count(*) AS actions, count(DISTINCT va.session_id) AS sessions
        FROM va JOIN c ON va.city_id = c.city_id
        GROUP BY c.area, va.date"""
    names = []
    try:
        names.append(load_as_view(spark, "parquet", f"{base.rstrip('/')}/visit_actions.parquet", "va"))
        names.append(load_as_view(spark, "parquet", f"{base.rstrip('/')}/cities.parquet", "c"))
        result = spark.sql(statement)
        output = output or run_folder(spark, "sql_load_export")
        write_files(result, "tsv", output, mode="overwrite")
    finally:
        drop_views(spark, names)
    return (spark.read.schema("area string, date string, actions bigint, sessions bigint")
            .options(sep="\t", header=True).csv(output))


SQL_LOAD_EXPORT_SQL = """
SELECT c.area, va.date, count(*) AS actions, count(DISTINCT va.session_id) AS sessions
FROM visit_actions va JOIN cities c ON va.city_id = c.city_id GROUP BY ALL
"""


# ---------------------------------------------------------------- sales

def annual_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders and order amount per calendar year of the order date, the
    amount summed exactly as decimal cents."""
    orders = read_table(spark, base, "orders")
    return (orders.where(F.col("o_orderdate").isNotNull())
            .groupBy(F.year("o_orderdate").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(20,2)").alias("amount")))


ANNUAL_SALES_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, count(*) AS orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS amount
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1
"""


def visit_skew_profile(spark: SparkSession, base: str, partitions: str | None = None) -> DataFrame:
    """Rows per shopper and the partitions they lie in, to see how a layout
    spreads hot keys. Rows and shoppers per partition go to `partitions`."""
    from orchard.operators.skew import skew_profile

    partitions = partitions or run_folder(spark, "visit_skew_profile")
    cells = skew_profile(read_table(spark, base, "visit_actions"), "user_id")
    (cells.groupBy("partition").agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))
     .write.mode("overwrite").parquet(partitions))
    return cells.groupBy("user_id").agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_partitions"),
                                        F.max("rows").alias("top_rows"))


def visit_habits(spark: SparkSession, base: str) -> DataFrame:
    """Per profession: typical days between visits, hours stayed and hour of
    arrival. Values are counted first, so each group has few rows."""
    visits = user_visit_intervals(spark, base).join(
        read_table(spark, base, "shop_users").select("user_id", "professional").dropDuplicates(["user_id"]), "user_id")
    measures = F.array(F.struct(F.lit("gap_days").alias("measure"), F.expr("nullif(gap_days, 0)").alias("value")),
                       *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
                         for m in ("stay_hours", "in_hour")])
    held = (visits.select("professional", F.explode(measures).alias("m")).where("m.value is not null")
            .groupBy("professional", "m.measure", "m.value").agg(F.count(F.lit(1)).alias("held")))
    upto = held.withColumn("upto", F.expr("sum(held) over (partition by professional, measure order by value)"))
    upto = upto.withColumn("n", F.expr("sum(held) over (partition by professional, measure)"))
    return (upto.groupBy("professional", "measure")
            .agg(F.first("n").alias("n"), F.max_by("value", F.struct("held", -F.col("value"))).alias("mode"),
                 F.min(F.when(F.col("upto") > F.floor(F.col("n") / 2), F.col("value"))).alias("median"),
                 (F.sum(F.col("value") * F.col("held")) / F.first("n")).alias("mean"),
                 F.min("value").alias("lowest"), F.max("value").alias("highest")))


VISIT_HABITS_SQL = "WITH i AS (" + USER_VISIT_INTERVALS_SQL + """),
m AS (SELECT professional, unnest(['gap_days', 'stay_hours', 'in_hour']) AS measure,
             unnest([nullif(gap_days, 0), stay_hours, CAST(in_hour AS BIGINT)]) AS value FROM i JOIN shop_users USING (user_id))
SELECT professional, measure, count(*) AS n, list_sort(list(value))[count(*) // 2 + 1] AS median, avg(value) AS mean,
       min(value) AS lowest, max(value) AS highest,
       (SELECT value FROM m k WHERE k.value IS NOT NULL AND k.measure = m.measure AND k.professional IS NOT DISTINCT FROM m.professional
        GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS mode
FROM m WHERE value IS NOT NULL GROUP BY professional, measure
"""


# The default configured job: actions with a clicked product per area and
# channel, in windows of one hour that start every half hour.
AREA_CHANNEL_JOB = {
    "sources": ["visit_actions", "cities"],
    "keys": [["city_id"]],
    "steps": [
        {"op": "add", "name": "channel", "expr": "'web'"},
        {"op": "filter", "expr": "click_product_id <> -1"},
        {"op": "select", "columns": ["cast(action_time AS timestamp) AS action_time", "area", "channel"]},
        {"op": "count", "keys": ["area", "channel"], "name": "actions",
         "window": {"column": "action_time", "size": "1 hour", "slide": "30 minutes"}},
    ],
}


def configured_stream_counts(spark: SparkSession, base: str, job: dict | None = None,
                             folder: str | None = None) -> DataFrame:
    """A stream job whose sources, joins and steps come from a configuration."""
    return run_configured(spark, base, job or AREA_CHANNEL_JOB, folder or run_folder(spark, "configured_stream"))


CONFIGURED_STREAM_COUNTS_SQL = """
WITH a AS (SELECT CAST(action_time AS TIMESTAMP) AS t, area FROM visit_actions JOIN cities USING (city_id)
           WHERE click_product_id <> -1),
w AS (SELECT time_bucket(INTERVAL 30 MINUTE, t) AS window_start, area FROM a
      UNION ALL SELECT time_bucket(INTERVAL 30 MINUTE, t) - INTERVAL 30 MINUTE, area FROM a)
SELECT window_start, area, 'web' AS channel, count(*) AS actions FROM w GROUP BY ALL
"""
