"""How shoppers behave over time: weekly retention and what follows a search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table


def shopper_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per week of first appearance: how many of its shoppers act again in each
    later week, up to the last week with any action.

    Weeks run from Monday to Sunday. Actions without a shopper or a valid date
    don't count. A shopper is reduced to the set of their weeks, whose size is
    the age of the shop in weeks, before anything is counted."""
    week = F.date_trunc("week", F.col("date").try_cast("date")).cast("date")
    weeks = (read_table(spark, base, "visit_actions").select("user_id", week.alias("week"))
             .where(F.col("user_id").isNotNull() & F.col("week").isNotNull())
             .groupBy("user_id").agg(F.collect_set("week").alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("returned")))
    # From here on there is one row per pair of weeks.
    cohorts = active.groupBy("cohort_week").agg(
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("returned"))).alias("shoppers"))
    last = active.agg(F.max("week")).scalar()
    grid = cohorts.select("cohort_week", "shoppers", F.explode(
        F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    returned = F.coalesce("returned", F.lit(0))
    return (grid.join(active, ["cohort_week", "week"], "left")
            .select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"), "shoppers",
                    returned.alias("returned"), (returned / F.col("shoppers")).alias("share")))


SHOPPER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week FROM visit_actions),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS shoppers FROM f GROUP BY 1),
g AS (SELECT *, CAST(unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM w)) // 7 + 1)) AS INTEGER) AS week_no FROM c),
a AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_no, count(*) AS returned FROM w JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, week_no, shoppers, coalesce(returned, 0) AS returned, coalesce(returned, 0) / shoppers AS share
FROM g LEFT JOIN a USING (cohort_week, week_no)
"""


def search_term(keyword: Column) -> Column:
    """A keyword as typed by anyone: lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(keyword), "[ \\t\\r\\n]+", " "))


def search_term_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per search term: searches, shoppers, sessions, and the sessions that went
    on to a click or a payment after they first searched for the term.

    A session's last click and last payment decide whether one came later, so
    sessions are joined to one row each and never ordered."""
    actions = read_table(spark, base, "visit_actions")
    searches = (actions.select("session_id", "user_id", "action_time", search_term(F.col("search_keyword")).alias("term"))
                .where(F.col("term") != ""))
    in_session = searches.groupBy("session_id", "term").agg(
        F.count(F.lit(1)).alias("searches"), F.min("action_time").alias("searched_at"))
    clicked_at = F.when(F.col("click_product_id") != -1, F.col("action_time"))
    paid_at = F.when(F.col("pay_product_ids").isNotNull(), F.col("action_time"))
    later = (actions.where((F.col("click_product_id") != -1) | F.col("pay_product_ids").isNotNull())
             .groupBy("session_id").agg(F.max(clicked_at).alias("clicked_at"), F.max(paid_at).alias("paid_at")))
    outcomes = (in_session.join(later, "session_id", "left").groupBy("term")
                .agg(F.sum("searches").alias("searches"), F.count("session_id").alias("sessions"),
                     F.count_if(F.col("clicked_at") > F.col("searched_at")).alias("clicked"),
                     F.count_if(F.col("paid_at") > F.col("searched_at")).alias("paid")))
    shoppers = searches.groupBy("term").agg(F.count_distinct("user_id").alias("shoppers"))
    return outcomes.join(shoppers, "term").select("term", "searches", "shoppers", "sessions", "clicked", "paid")


SEARCH_TERM_OUTCOMES_SQL = r"""
WITH s AS (SELECT *, trim(regexp_replace(lower(search_keyword), '[ \t\r\n]+', ' ', 'g')) AS term FROM visit_actions
           WHERE search_keyword IS NOT NULL),
f AS (SELECT term, session_id, min(action_time) AS t FROM s WHERE term <> '' GROUP BY 1, 2),
o AS (SELECT term, count(*) FILTER (EXISTS (SELECT 1 FROM visit_actions a WHERE a.session_id = f.session_id
                                            AND a.action_time > f.t AND a.click_product_id <> -1)) AS clicked,
             count(*) FILTER (EXISTS (SELECT 1 FROM visit_actions a WHERE a.session_id = f.session_id
                                      AND a.action_time > f.t AND a.pay_product_ids IS NOT NULL)) AS paid FROM f GROUP BY 1)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS shoppers, count(DISTINCT session_id) AS sessions,
       any_value(clicked) AS clicked, any_value(paid) AS paid FROM s JOIN o USING (term) GROUP BY 1
"""
