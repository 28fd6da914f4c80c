"""Neighbour search, forecast scores, latency bands, rhythms, bucketed tables,
changing schemas and the change archive, against plain versions. All values are
made up for the tests or come from the stored tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators import neighbours
from orchard.operators.evaluation import curve_area, label_set_scores, threshold_curve
from orchard.plans import ads, forecasts, network, payments, players
from orchard.sources.archive import ArchiveReader, read_archive, write_archive
from orchard.sources.files import read_versions


# --- neighbours -------------------------------------------------------------

def true_distances(points):
    axes = sorted({a for v in points.values() for a in v})
    m = np.array([[v.get(a, 0) for a in axes] for v in points.values()], float)
    d = np.sqrt(((m[:, None] - m[None]) ** 2).sum(axis=2))
    return dict(zip(points, range(len(points)))), d


def test_neighbours_are_near_and_exactly_measured(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 150)
    monkeypatch.setattr(neighbours, "BUCKET", 60)
    monkeypatch.setattr(neighbours, "PARTS", 3)
    rng = np.random.default_rng(5)
    points = {i: {f"t{a}": int(rng.integers(1, 9)) for a in rng.choice(30, rng.integers(3, 12), replace=False)} for i in range(400)}
    points |= {i: dict(points[7]) for i in range(400, 430)}  # many equal vectors
    entries = spark.createDataFrame([(i, a, n) for i, v in points.items() for a, n in v.items()], "who long, tag string, n long")
    rows = neighbours.nearest_neighbours(entries, 3, "who", "tag", "n").collect()
    place, d = true_distances(points)
    assert sorted((r.who, r["rank"]) for r in rows) == [(i, k) for i in points for k in (1, 2, 3)]
    assert len({(r.who, r.neighbour) for r in rows}) == len(rows) and all(r.who != r.neighbour for r in rows)
    assert all(math.isclose(r.distance, d[place[r.who], place[r.neighbour]], abs_tol=1e-6) for r in rows)
    np.fill_diagonal(d, np.inf)
    d.sort(axis=1)
    assert np.mean([r.distance <= 1.1 * d[place[r.who], r["rank"] - 1] + 1e-9 for r in rows]) >= 0.9
    twins = sorted((r["rank"], r.neighbour) for r in rows if r.who == 420)
    assert twins == [(1, 7), (2, 400), (3, 401)]


def test_vectors_are_sent_to_few_tasks_in_cells_of_full_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 100)
    monkeypatch.setattr(neighbours, "_closest", lambda cell, k: cell.select(["key"]).append_column(
        "other", cell["cell"]).append_column("distance", cell["split"].cast("double")))
    keys = spark.range(1700).select(F.col("id").alias("key"))
    vectors = keys.select("key", F.array(F.lit(1), F.lit(2)).alias("axes"),
                          F.array(F.rand(1), F.rand(2)).alias("values"))
    sizes = neighbours._bucket_pairs(keys, vectors, 1700, 2).groupBy("distance", "other").count().collect()
    assert sum(r["count"] for r in sizes) <= 6 * 1700 and min(r["count"] for r in sizes) >= 40


def test_few_points_have_all_others_as_neighbours(spark):
    entries = spark.createDataFrame([(1, "a", 3), (2, "a", 3), (3, "b", 4)], "who long, tag string, n long")
    got = {(r.who, r["rank"], r.neighbour, r.distance) for r in neighbours.nearest_neighbours(entries, 5, "who", "tag", "n").collect()}
    assert got == {(1, 1, 2, 0.0), (1, 2, 3, 5.0), (2, 1, 1, 0.0), (2, 2, 3, 5.0), (3, 1, 1, 5.0), (3, 2, 2, 5.0)}
    assert neighbours.nearest_neighbours(entries.limit(0), 2, "who", "tag", "n").count() == 0


def test_look_alike_users_are_near(spark, base):
    counts = ads._tag_counts(ads._log(spark, base), F.col("uid")).collect()
    points = {}
    for r in counts:
        points.setdefault(r.user_key, {})[r.tag] = r.n
    place, d = true_distances(points)
    np.fill_diagonal(d, np.inf)
    d.sort(axis=1)
    rows = ads.ad_lsh_neighbours(spark, base).collect()
    assert len(rows) == 2 * len(points)
    assert np.mean([r.distance <= 1.1 * d[place[r.uid], r["rank"] - 1] + 1e-9 for r in rows]) >= 0.9


# --- forecasts --------------------------------------------------------------

def test_threshold_curve_counts_equal_scores_together(spark):
    rng = np.random.default_rng(1)
    rows = [(int(s), bool(rng.random() < s / 40)) for s in rng.integers(0, 40, 3000)]
    curve = threshold_curve(spark.createDataFrame(rows, "score int, hit boolean"), "score", "hit")
    for r in curve.collect():
        above = [h for s, h in rows if s >= r.score]
        assert (r.flagged, r.hits, r.all_hits) == (len(above), sum(above), sum(h for _, h in rows))
    hits, misses = ([s for s, h in rows if h is want] for want in (True, False))
    area = np.mean([(h > np.array(misses)).mean() + (h == np.array(misses)).mean() / 2 for h in hits])
    assert math.isclose(curve_area(curve).first().area, area, rel_tol=1e-9)
    only_hits = threshold_curve(spark.createDataFrame([(1, True)], "score int, hit boolean"), "score", "hit")
    assert curve_area(only_hits).first().area is None


def test_buyer_curve_reports_its_area(spark, base, tmp_path):
    curve = forecasts.buyer_forecast_curve(spark, base, folder=str(tmp_path)).toPandas().sort_values("score", ascending=False)
    area = spark.read.parquet(f"{tmp_path}/area").first().area
    steps = np.diff(np.concatenate([[0], curve.false_alarms])) * (curve.recall + np.concatenate([[0], curve.recall[:-1]])) / 2
    assert math.isclose(area, steps.sum(), rel_tol=1e-9)


def test_perfect_and_absent_label_sets(spark):
    rows = spark.createDataFrame([([1, 2], [2, 1]), ([3], [3]), ([], [1]), ([1], None)], "p array<int>, a array<int>")
    got = {(r.metric, r.label): r.value for r in label_set_scores(rows, "p", "a").collect()}
    assert got.pop(("hamming_loss", None)) == 0 and set(got.values()) == {1.0} and len(got) == 8 + 3 * 3
    assert label_set_scores(rows.where("size(p) = 0"), "p", "a").count() == 0


# --- bands and rhythms ------------------------------------------------------

@pytest.mark.parametrize("n, size", [(3, payments.SUMMARY_SIZE), (7, payments.SUMMARY_SIZE), (4, 8)])
def test_latency_bands_hold_equal_shares(spark, base, monkeypatch, n, size):
    monkeypatch.setattr(payments, "SUMMARY_SIZE", size)
    rows = sorted(payments.payment_latency_bands(spark, base, n).collect())
    p = spark.read.parquet(f"{base}/payments.parquet").where("latency_ms is not null").dropDuplicates(["payment_id"]).toPandas()
    new = p.created_at.dt.date == p.created_at.dt.date.max()
    past = p[~new].latency_ms
    slack = 0.001 if size > 8 else 0.25  # a tiny summary is rough
    assert [r.band for r in rows] == list(range(n)) and rows[0].from_ms is None and rows[-1].below_ms is None
    for i, r in enumerate(rows):
        low, high = r.from_ms or 0, r.below_ms or 1 << 60
        assert r.past_payments == past.between(low, high, inclusive="left").sum()
        assert r.new_payments == p[new].latency_ms.between(low, high, inclusive="left").sum()
        if i:
            assert r.from_ms == rows[i - 1].below_ms
            assert (past < r.from_ms).mean() <= i / n + slack and (past <= r.from_ms).mean() >= i / n - slack


def test_a_daily_cycle_is_the_strongest_rhythm(spark, tmp_path):
    hours = range(24 * 14)
    stamp = lambda h: f"2026/03/{h // 24 + 1:02d} {h % 24:02d}:00 - 2026/03/{h // 24 + 1:02d} {h % 24:02d}:59"
    rows = [("A XN-1", "0/1/1", stamp(h), 50 + 20 * math.cos(2 * math.pi * h / 24)) for h in hours if h % 50]
    rows += [("flat", "0/1/1", stamp(h), 7.1) for h in hours] + [("flat", "0/1/2", stamp(3), None)]
    spark.createDataFrame(rows, "device string, port string, period string, in_mean_mbps double").write.parquet(f"{tmp_path}/port_flows.parquet")
    got = sorted(network.device_traffic_rhythm(spark, str(tmp_path)).collect(), key=lambda r: r["rank"])
    assert [(r.device, r["rank"]) for r in got] == [("AXN-1", 1), ("AXN-1", 2), ("AXN-1", 3)]
    assert abs(got[0].period_hours - 24) < 1
    n, known = len(hours), {h: x for _, _, p, x in rows[:len(hours) - 7] for h in [int(p[8:10]) * 24 - 24 + int(p[11:13])]}
    x = np.array([known.get(h, np.mean(list(known.values()))) for h in hours])
    for r in got:
        want = math.sqrt(2 / n) * (x * np.cos(np.pi * (2 * np.arange(n) + 1) * r.k / (2 * n))).sum()
        assert abs(r.weight - want) < 2e-6 and r.period_hours == 2 * n / r.k


# --- stored tables ----------------------------------------------------------


def test_files_of_several_versions_are_one_table(spark, tmp_path):
    old, new, far = (f"{tmp_path}/{n}" for n in ("old", "new", "none"))
    spark.createDataFrame([(1, 10, 2.0)], "player_id long, games int, points double").write.orc(f"{old}/season=2016")
    spark.createDataFrame([(1, 30, 4.0, 1.0)], "player_id long, games int, points double, steals double").write.parquet(f"{new}/season=2019")
    spark.createDataFrame([(1, None, None, 2.0, 5), (2, 0, 3.0, None, 6)], "player_id long, games int, points double, blocks double, shoe int") \
        .write.parquet(f"{new}/season=2020")
    (tmp_path / "none").mkdir()
    table = read_versions(spark, {"orc": old, "parquet": new}).withColumn("blocks", F.col("blocks"))
    assert set(table.columns) == {"player_id", "games", "points", "steals", "blocks", "shoe", "season"}
    rows = {r.player_id: r for r in players.career_averages(table).collect()}
    assert tuple(rows[1]) == (1, 3, 40, 3.5, 1.0, None) and tuple(rows[2]) == (2, 1, 0, None, None, None)
    assert read_versions(spark, {"orc": far, "parquet": new}).count() == 3
    with pytest.raises(ValueError):
        read_versions(spark, {"orc": far})


def test_archived_records_come_back_unchanged_and_by_range(spark, tmp_path):
    odd = {"a": None, "b": "", "c": "tab\tquote\" \n new \r line   é 😀", "": "no name"}
    rows = [(i, "db", None if i % 7 == 0 else "t", "UPDATE", None if i == 5 else {} if i == 6 else odd if i % 2 else {"x": str(i)}) for i in range(100)]
    changes = spark.createDataFrame(rows, "seq long, db_name string, table_name string, op_type string, data map<string,string>")
    write_archive(changes, str(tmp_path / "archive"), stretch=10)
    got = read_archive(spark, str(tmp_path / "archive"), first=15, last=62).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == rows[15:63]
    assert read_archive(spark, str(tmp_path / "archive")).count() == 100
    files = ArchiveReader({"path": str(tmp_path / "archive"), "first": "15", "last": "29"}).partitions()
    assert files and all("first=10/" in f.value or "first=20/" in f.value for f in files)


def test_cells_are_ranked_without_vectors(spark, monkeypatch):
    ranked, rank = [], neighbours.rank_within_groups
    monkeypatch.setattr(neighbours, "rank_within_groups", lambda df, *a: ranked.append(df.columns) or rank(df, *a))
    monkeypatch.setattr(neighbours, "CELL", 40)
    monkeypatch.setattr(neighbours, "SPLITS", 1)
    points = spark.range(60).selectExpr("id AS p", "'x' AS axis", "double(id + 1) AS v")
    assert neighbours.nearest_neighbours(points, 1, "p", "axis", "v").count() == 60
    assert ranked and all("vector" not in columns for columns in ranked)
