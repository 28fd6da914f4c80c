"""Smaller helpers: lookups, predicates, column functions, windows, files."""

import datetime
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.functions import columns as C
from orchard.operators import joins, sequences, skew
from orchard.plans import sensors
from orchard.sources import files, jdbc
from orchard.streaming.windows import sliding_counts, tumbling_counts


def test_ceiling_lookup_and_skew_profile(spark):
    bounds = spark.createDataFrame([(10, "low"), (100, "mid"), (1000, "high")], "bound long, label string")
    values = spark.createDataFrame([(v,) for v in [-5, 10, 11, 100, 999, 1000, 1001]], "v long")
    got = {r.v: r.label for r in joins.ceiling_lookup(values, "v", bounds, "bound", "label").collect()}
    assert got == {-5: "low", 10: "low", 11: "mid", 100: "mid", 999: "high", 1000: "high", 1001: None}
    prof = skew.skew_profile(spark.createDataFrame([("a",)] * 5 + [("b",)], "k string").repartition(2), "k")
    assert sum(r.rows for r in prof.collect()) == 6


def test_column_helpers(spark):
    df = spark.createDataFrame([(" 1, 2,,x, 3 ", "  ", 2.25, "010.000.000.001")], "ids string, t string, d double, ip string")
    row = df.select(C.id_list("ids").alias("ids"), C.blank_to_null("t").alias("t"),
                    C.round_half_up(F.col("d"), 1).alias("r"), C.ipv4_to_long("ip").alias("ip"),
                    C.ratio_half_up(F.lit(1), F.lit(8), 2).alias("q")).first()
    assert row.ids == [1, 2, 3] and row.t is None and float(row.r) == 2.3 and row.ip == 167772161
    assert row.q == 0.13


def test_jdbc_predicates():
    assert jdbc.value_predicates("k", ["a", 1], include_null=True) == ["k = 'a'", "k = 1", "k IS NULL"]
    assert jdbc.range_predicates("d", ["2026-03-01", "2026-03-02", "2026-03-03"]) == [
        "d >= '2026-03-01' AND d < '2026-03-02'", "d >= '2026-03-02' AND d < '2026-03-03'"]


def test_windows_on_a_table(spark):
    t = datetime.datetime(2026, 3, 1, 0, 0, 5)
    df = spark.createDataFrame([(t,), (t + datetime.timedelta(seconds=12),)], "ts timestamp")
    tumble = sorted((r.window_start.second, r.rows) for r in tumbling_counts(df, "ts", "10 seconds").collect())
    assert tumble == [(0, 1), (10, 1)]
    slide = sliding_counts(df, "ts", "20 seconds", "10 seconds").collect()
    assert sum(r.rows for r in slide) == 4


def test_delimited_query_view_and_moving_average(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "p.csv")
    with open(path, "w") as f:
        f.write("ann;3\nbob;5\n")
    people = files.read_delimited(spark, path, sep=";", names=["name", "age"], schema="a string, b int")
    assert [tuple(r) for r in people.collect()] == [("ann", 3), ("bob", 5)]
    people.createOrReplaceTempView("people_tmp")
    older = files.query_as_view(spark, "SELECT name FROM people_tmp WHERE age > 4", "older_tmp")
    assert [r.name for r in spark.table("older_tmp").collect()] == ["bob"] == [r.name for r in older.collect()]
    files.drop_views(spark, ["people_tmp", "older_tmp"])
    ma = sequences.moving_average(spark.createDataFrame([("k", i, float(i)) for i in range(4)], "k string, t int, v double"),
                                  ["k"], ["t"], "v", 2).orderBy("t").collect()
    assert [r.ma for r in ma] == [0.0, 0.5, 1.5, 2.5]


def test_principal_loadings_orthonormal(spark, base):
    load = np.array(sensors.principal_loadings(spark, base))
    assert load.shape == (6, 6)
    assert np.allclose(load.T @ load, np.eye(6), atol=1e-8)


def test_command_line_runner(spark, base, tmp_path):
    from orchard.__main__ import main
    out = str(tmp_path / "pivot")
    main(["shop.category_area_pivot", base, out, "--format", "csv"])
    back = spark.read.options(header=True).csv(out)
    assert back.columns[0] == "category_id" and back.count() > 0


def test_extract_predicates_cover_every_row_once():
    import duckdb
    from orchard.sources.jdbc import bucket_predicates, value_predicates
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (-7, 'a'), (0, 'it''s'), (5, 'b'), (NULL, NULL)) v(k, s)")
    for predicates in (bucket_predicates("k", 3), value_predicates("s", ["a", "it's", "b"], include_null=True)):
        assert sum(con.sql(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in predicates) == 4


def test_single_best_row_has_the_smallest_other_columns(spark):
    from orchard.operators.relational import argmax_rows
    df = spark.createDataFrame([("a", 2, "y"), ("a", 2, "x"), ("a", 1, "b")], "k string, v int, s string")
    assert [tuple(r) for r in argmax_rows(df, ["k"], "v", ties="one").collect()] == [("a", 2, "x")]
