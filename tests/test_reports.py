"""Sales, payment, network, player and survival reports against SQL, pandas
and the laws they must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from orchard.plans import  network, payments, players, shop


def test_payment_totals_survive_a_restart(spark, base, duck, tmp_path):
    for _ in range(2):
        rows = payments.payment_kpis(spark, base, folder=str(tmp_path / "kpis"))
    assert_same_rows(rows, duck, payments.PAYMENT_KPIS_SQL)


def test_player_scores_and_curves_equal_pandas(spark, base):
    p = spark.read.parquet(f"{base}/player_seasons.parquet").toPandas().drop_duplicates(["player_id", "season"])
    num = ["fga", "fg_pct", "fta", "ft_pct", *players.STATISTICS[2:]]
    p[num] = p[num].fillna(0)
    by = p.groupby("season")
    p["fg"] = (p.fg_pct - by.fg_pct.transform("mean")) * p.fga
    p["ft"] = (p.ft_pct - by.ft_pct.transform("mean")) * p.fta
    z = p.groupby("season")[list(players.STATISTICS)].transform(lambda v: (v - v.mean()) / v.std(ddof=0) if v.std(ddof=0) else 0 * v)
    z["turnovers"] *= -1
    p["z_total"] = z.sum(axis=1)
    p["n_total"] = (z / z.abs().groupby(p.season).transform("max")).fillna(0).sum(axis=1)
    got = players.player_season_scores(spark, base).toPandas().merge(p, on=["player_id", "season"], suffixes=("", "_want"))
    assert len(got) == len(p)
    assert np.allclose(got.z_total, got.z_total_want, atol=2e-6) and np.allclose(got.n_total, got.n_total_want, atol=2e-6)
    p = p.sort_values(["player_id", "season"])
    p["z_change"] = p.groupby("player_id").z_total.diff()
    start = p.groupby("player_id").agg(first=("season", "min"), young=("age", "min"))
    p = p.join(start, on="player_id")
    p["experience"] = (p.age - p.young).where(p["first"] > p.season.min())
    curves = players.player_career_curves(spark, base).toPandas().set_index(["axis", "years", "measure"])
    for axis in ("age", "experience"):
        want = p.groupby(axis).z_change.agg(["count", "mean"])
        for years, r in want[want["count"] > 0].iterrows():
            row = curves.loc[(axis, int(years), "z_change")]
            assert row.n == r["count"] and abs(row["mean"] - r["mean"]) < 2e-6


def test_skew_profile_laws(spark, base, tmp_path):
    rows = shop.visit_skew_profile(spark, base, partitions=str(tmp_path / "p")).collect()
    parts = spark.read.parquet(str(tmp_path / "p")).agg(F.sum("n_rows"), F.sum("n_users")).first()
    assert tuple(parts) == (sum(r.n_rows for r in rows), sum(r.n_partitions for r in rows))
    assert all((r.top_rows == r.n_rows) == (r.n_partitions == 1) and r.top_rows * r.n_partitions >= r.n_rows for r in rows)


def test_a_rate_that_all_players_share_scores_zero(spark):
    columns = ["fga", "fg_pct", "fta", "ft_pct", *players.STATISTICS[2:]]
    rows = [(i, 2020, 25, *[0.1 if c.endswith("pct") else float(i * 7 % 5) for c in columns]) for i in range(1, 4)]
    seasons = spark.createDataFrame(rows, "player_id long, season int, age int, " + ", ".join(f"{c} double" for c in columns))
    assert {(r.z_fg, r.z_ft) for r in players.season_scores(seasons).collect()} == {(0.0, 0.0)}
