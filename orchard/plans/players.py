"""Composite scores of ball players' seasons, and how they develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

STATISTICS = ("fg", "ft", "threes", "rebounds", "assists", "steals", "blocks", "turnovers", "points")
_COLUMNS = ("fga", "fg_pct", "fta", "ft_pct", "threes", "rebounds", "assists", "steals", "blocks", "turnovers", "points")


def season_scores(seasons: DataFrame) -> DataFrame:
    """Each player's season with its nine z-scores against that season's players,
    their sum z_total, and n_total, the sum after scaling each to at most 1.
    Shooting counts by attempts: (rate − mean rate) × attempts."""
    p = seasons.dropDuplicates(["player_id", "season"]).fillna(0, subset=list(_COLUMNS))

    def with_season(df: DataFrame, *measures) -> DataFrame:
        # One row per season: small, but left to run-time planning.
        return df.join(df.groupBy("season").agg(*measures), "season")

    def shooting(rate: str, attempts: str):
        # A rate that all players share lies at its mean, whatever rounding says.
        return F.when(F.col(f"lo_{rate}") == F.col(f"hi_{rate}"), 0.0).otherwise(F.col(rate) - F.col(f"mean_{rate}")) * F.col(attempts)

    p = with_season(p, *[f(r).alias(f"{n}_{r}") for r in ("fg_pct", "ft_pct") for n, f in (("mean", F.avg), ("lo", F.min), ("hi", F.max))])
    p = p.withColumn("fg", shooting("fg_pct", "fga")).withColumn("ft", shooting("ft_pct", "fta"))
    p = with_season(p, *[f(s).alias(f"{n}_{s}") for s in STATISTICS for n, f in
                         (("mean", F.avg), ("dev", F.stddev_pop), ("lo", F.min), ("hi", F.max))])
    p = p.withColumns({f"z_{s}": F.when(F.col(f"lo_{s}") == F.col(f"hi_{s}"), 0.0).otherwise(
        (F.col(s) - F.col(f"mean_{s}")) / F.col(f"dev_{s}") * (-1 if s == "turnovers" else 1)) for s in STATISTICS})
    p = with_season(p, *[F.max(F.abs(f"z_{s}")).alias(f"most_{s}") for s in STATISTICS])
    z = [F.col(f"z_{s}") for s in STATISTICS]
    scaled = [F.when(F.col(f"most_{s}") == 0, 0.0).otherwise(F.col(f"z_{s}") / F.col(f"most_{s}")) for s in STATISTICS]
    return p.select("player_id", "season", "age", *z, sum(z[1:], z[0]).alias("z_total"), sum(scaled[1:], scaled[0]).alias("n_total"))


def player_season_scores(spark: SparkSession, base: str) -> DataFrame:
    """One composite score per player and season, with its parts."""
    scores = season_scores(read_table(spark, base, "player_seasons"))
    return scores.select("player_id", "season", *[F.round(c, 6).alias(c) for c in scores.columns[3:]])


def player_career_curves(spark: SparkSession, base: str) -> DataFrame:
    """How scores, and their change from season to season, develop with age and
    with experience. Players of the first season on record have no known start
    and count by age only."""
    scores = season_scores(read_table(spark, base, "player_seasons"))
    career = Window.partitionBy("player_id").orderBy("season")
    whole = Window.partitionBy("player_id")
    earliest = scores.agg(F.min("season")).scalar()
    rows = scores.select(
        "age", F.when(F.min("season").over(whole) > earliest, F.col("age") - F.min("age").over(whole)).alias("experience"),
        "z_total", "n_total", (F.col("z_total") - F.lag("z_total").over(career)).alias("z_change"),
        (F.col("n_total") - F.lag("n_total").over(career)).alias("n_change"))
    axes = F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).cast("int").alias("years")) for a in ("age", "experience")]))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                   for m in ("z_total", "n_total", "z_change", "n_change")]))
    return (rows.withColumn("a", axes).withColumn("m", measures).where("m.value is not null")
            .where("a.axis = 'age' or a.years is not null").groupBy("a.axis", "a.years", "m.measure")
            .agg(F.count(F.lit(1)).alias("n"), *[F.round(f("m.value"), 6).alias(n) for n, f in (
                ("mean", F.avg), ("deviation", F.stddev_pop), ("highest", F.max), ("lowest", F.min))]))


def career_averages(seasons: DataFrame) -> DataFrame:
    """Each player's career averages per game. Seasons without a value, such as
    those from before a column was kept, don't count towards its average."""
    def per_game(value: str):
        known = F.when(F.col(value).isNotNull(), F.col("games"))
        return (F.sum(F.col("games") * F.col(value)) / F.nullif(F.sum(known), F.lit(0))).alias(value)

    return (seasons.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("seasons"), F.sum("games").alias("games"), *map(per_game, ("points", "steals", "blocks"))))
