"""Retention, searches, account levels, stock outages, pressure spikes and exact
quantiles against SQL, plain Python loops and small made-up rows."""

import json
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators.joins import latest_before
from orchard.operators.stats import exact_quantiles, value_positions
from orchard.plans import sensors, shoppers, stock


def test_search_terms_ignore_case_and_padding(spark):
    df = spark.createDataFrame([(" Red\t\n SHOE ",), ("red shoe",), (" \r\n",), (None,)], "k string")
    assert [r[0] for r in df.select(shoppers.search_term(F.col("k"))).collect()] == ["red shoe", "red shoe", "", None]


def test_latest_before_is_strict_and_keeps_every_row(spark):
    rng = random.Random(3)
    asked = [(rng.choice([1, 1, 1, 2, None]), rng.randint(0, 60), i) for i in range(80)]
    known = [(k, t, t * 10) for k in (1, 2) for t in rng.sample(range(60), 12)] + [(None, 0, 0)]
    got = latest_before(spark.createDataFrame(asked, "k int, t int, i int"), spark.createDataFrame(known, "k int, t int, v int"),
                        "k", "t", ["v"], F.floor(F.col("t") / 7)).collect()
    assert len(got) == len(asked)
    for r in got:
        earlier = [t for k, t, _ in known if k == r.k and k is not None and t < r.t]
        assert (r.latest and tuple(r.latest)) == ((max(earlier), max(earlier) * 10) if earlier else None)


def _event(seq, op="UPDATE", ts=None, **row):
    return json.dumps({"seq": seq, "op_type": op, "change_ts": ts or f"2026-03-01 00:00:{seq:02d}", "row": row})


def test_stock_outages_follow_the_log(spark, tmp_path):
    # Made-up events: `reserved` appears at seq 5, one event comes twice.
    one, two = {"warehouse_id": 1, "product_id": 7}, {"warehouse_id": 1, "product_id": 8}
    events = [_event(1, "INSERT", qty=0, **one), _event(2, qty=-1, **one), _event(3, qty=4, **one), _event(3, qty=4, **one),
              _event(5, qty=1, reserved=1, **one), _event(6, " delete ", qty=1, reserved=1, **one), _event(7, "INSERT", qty=0, **one),
              _event(4, qty=None, **two), _event(8, qty=0, **two), _event(9, **two),
              _event(10, qty=0, product_id=7), _event(11, qty=0, warehouse_id=1, product_id="x"), "{broken", None]
    rng = random.Random(1)
    rng.shuffle(events)
    folder = str(tmp_path / "stock")
    got = stock.stock_outages(spark.createDataFrame([(e,) for e in events], "value string"), folder).collect()
    second = lambda t: t and t.second
    assert sorted((r.product_id, r.outage_no, second(r.started_at), second(r.ended_at) or 0) for r in got) == [
        (7, 1, 1, 3), (7, 2, 5, 6), (7, 3, 7, 0), (8, 1, 8, 9)]
    rejects = spark.read.parquet(f"{folder}/kind=rejects").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejects} == {"no_stock_row": 2, "no_warehouse_id": 1, "no_product_id": 1}


def test_stock_outages_of_an_empty_log(spark, tmp_path):
    assert stock.stock_outages(spark.createDataFrame([], "value string"), str(tmp_path / "none")).count() == 0


def test_spikes_across_midnight_equal_a_loop(spark, tmp_path):
    rng = random.Random(11)
    start, rows = 23 * 60, []
    for minute in range(0, 150, 2):
        day, at = divmod(start + minute, 1440)
        rows.append(("P", f"3/{day + 1}/26", f"{at // 60}:{at % 60:02d}", rng.choice([5.0, 5.1, 5.2, 40.0, 5.0]), float(minute)))
    rows += [("lone", "3/1/26", "0:00", 99.0, 0.0), ("lone", "3/1/26", "9:00", None, 0.0), ("P", "no date", "0:00", 9.0, 0.0)]
    df = spark.createDataFrame(rows, "resid string, date string, time string, psi double, hz double")
    df.unionByName(df.limit(3)).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    want = set()
    series = [(m, p) for r, d, _, p, m in rows if r == "P" and d != "no date"]
    for m, p in series:
        near = [q for n, q in series if m - 60 <= n <= m]
        level = statistics.median(near)
        spread = statistics.median(abs(q - level) for q in near)
        if abs(p - level) > 3 * 1.4826 * spread:
            want.add((int(start + m) % 1440, p, round(level, 9), round(spread, 9)))
    got = sensors.sensor_spikes(spark, str(tmp_path)).collect()
    assert want and {(r.reading_time.hour * 60 + r.reading_time.minute, r.psi, round(r.level, 9), round(r.spread, 9)) for r in got} == want


def test_a_value_that_most_rows_share_is_one_row(spark):
    values = [5.0] * 9000 + [float(i) for i in range(-300, 700)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), ("b", None)], "g string, v double")
    placed = value_positions(df, ["g"], "v")
    assert placed.where("g = 'a' and v = 5.0").collect()[0][2:] == (9001, 305, 10000)
    assert placed.where("g = 'a'").count() == 1000
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"low": 0.02, "mid": 0.5, "top": 0.999}).collect()}
    assert tuple(got["a"])[1:] == pytest.approx(tuple(np.quantile(values, [0.02, 0.5, 0.999])))
    assert tuple(got["b"])[1:] == (1.0, 1.0, 1.0)
