"""Operators against brute-force results on small made-up tables, with
slices and blocks small enough that every stitching path runs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import joins, sequences, stats


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    rows = []
    for key in ["hot", "a", "b"]:
        n = 300 if key == "hot" else rng.randint(1, 12)
        t = 0
        for _ in range(n):
            t += rng.choice([0, 1, 1, 2, 5, 40])
            rows.append((key, t, float(rng.randint(0, 9))))
    return rows, spark.createDataFrame(rows, "k string, t long, v double")


def _by_key(rows):
    out = defaultdict(list)
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out[k].append((t, v))
    return out


def test_prev_and_next_value(series):
    rows, df = series
    distinct = df.dropDuplicates(["k", "t"])
    got = sequences.prev_value(distinct, ["k"], ["t"], "t", F.floor(F.col("t") / 7), out="p").collect()
    nxt = sequences.next_value(distinct, ["k"], ["t"], "t", F.floor(F.col("t") / 7), out="n").collect()
    times = defaultdict(list)
    for r in distinct.collect():
        times[r.k].append(r.t)
    for r in got:
        ts = sorted(times[r.k])
        i = ts.index(r.t)
        assert r.p == (ts[i - 1] if i else None)
    for r in nxt:
        ts = sorted(times[r.k])
        i = ts.index(r.t)
        assert r.n == (ts[i + 1] if i + 1 < len(ts) else None)


def test_running_max(series):
    rows, df = series
    distinct = df.dropDuplicates(["k", "t"]).persist()
    got = sequences.running_max(distinct, ["k"], ["t"],
                                F.when(F.col("v") > 6, F.col("t")), F.floor(F.col("t") / 5), "m").collect()
    full = {(r.k, r.t): r.v for r in distinct.collect()}
    for r in got:
        earlier = [t for (k, t), v in full.items() if k == r.k and t <= r.t and v > 6]
        assert r.m == (max(earlier) if earlier else None)


def test_moving_average_sliced(series):
    rows, df = series
    got = sequences.moving_average_sliced(df, ["k"], ["t", "v"], "v", 4, F.floor(F.col("t") / 3)).collect()
    seqs = _by_key(rows)
    want = defaultdict(list)
    for k, seq in seqs.items():
        vals = [v for _, v in seq]
        for i, (t, v) in enumerate(seq):
            window = vals[max(0, i - 3): i + 1]
            want[(k, t, v)].append(sum(window) / len(window))
    have = defaultdict(list)
    for r in got:
        have[(r.k, r.t, r.v)].append(r.ma)
    assert set(have) == set(want)
    for key in want:
        assert sorted(have[key]) == pytest.approx(sorted(want[key]))


def test_rankings_and_quantiles(spark, series):
    rows, df = series
    ranked = sequences.rank_within_groups(df, ["k"], [F.col("v").asc(), F.col("t").asc()], "r").collect()
    for k in {r.k for r in ranked}:
        rs = sorted((r.v, r.t, r.r) for r in ranked if r.k == k)
        assert [x[2] for x in rs] == list(range(1, len(rs) + 1))
    q = {r.k: r for r in stats.exact_quantiles(df, ["k"], "v", {"q1": 0.25, "med": 0.5}).collect()}
    for k, seq in _by_key(rows).items():
        vals = np.array([v for _, v in seq])
        assert q[k].q1 == pytest.approx(np.quantile(vals, 0.25))
        assert q[k].med == pytest.approx(np.quantile(vals, 0.5))
    ids = sequences.dense_ids(df.select("t").distinct(), "t", "sid").collect()
    assert sorted(r.sid for r in ids) == list(range(1, len(ids) + 1))
    assert [r.t for r in sorted(ids, key=lambda r: r.sid)] == sorted(r.t for r in ids)


def test_range_lookup_edges_and_gaps(spark):
    ranges = spark.createDataFrame([(10, 20, "a"), (21, 21, "b"), (70000, 140000, "c")], "s long, e long, name string")
    values = spark.createDataFrame([(v,) for v in [9, 10, 20, 21, 22, 70000, 100000, 140001, None]], "x long")
    got = {r.x: r.name for r in joins.range_lookup(values, "x", ranges, "s", "e", ["name"]).collect()}
    assert got == {9: None, 10: "a", 20: "a", 21: "b", 22: None, 70000: "c", 100000: "c", 140001: None, None: None}
