"""Relational operators on small made-up rows, including NULLs and ties."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orchard.operators import relational as R


def test_lenient_cast(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("null",), ("NULL",), ("x1",), (None,)], "s string")
    assert [r[0] for r in df.select(R.lenient_cast("s", "int")).collect()] == [12, 0, 0, 0, 0, 0]


def test_sanitize_field_names(spark):
    df = spark.sql("SELECT named_struct('$a', 1, 'b', array(named_struct('c$', 2))) AS `x$`")
    out = R.sanitize_field_names(df)
    assert out.schema.simpleString() == "struct<x:struct<a:int,b:array<struct<c:int>>>>"
    assert out.first()[0]["b"][0]["c"] == 2


def test_difference_by_key_keeps_duplicates_and_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z"), (3, "w")], "k int, v string")
    b = spark.createDataFrame([(2,), (None,)], "k int")
    got = sorted(tuple(r) for r in R.difference(a, b, ["k"]).collect())
    assert got == [(1, "x"), (1, "x"), (3, "w")]
    rest = {tuple(r) for r in R.difference(a, a.where("k = 1")).collect()}
    assert rest == {(2, "y"), (3, "w"), (None, "z")}


def test_zip_first_last_argmax(spark):
    a = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    b = spark.createDataFrame([("c",), ("a",), ("b",)], "y string")
    assert sorted(tuple(r) for r in R.zip_rows(a, b, [F.col("x")], [F.col("y")]).collect()) == \
        [(1, "a"), (2, "b"), (3, "c")]
    df = spark.createDataFrame([("g", 1, 5), ("g", 2, 9), ("g", 3, 9), ("h", 1, None)], "k string, t int, v int")
    fl = {r.k: (r.first_v, r.last_v) for r in R.first_last(df, ["k"], ["t"], ["v"]).collect()}
    assert fl == {"g": (5, 9), "h": (None, None)}
    assert sorted(tuple(r) for r in R.argmax_rows(df.where("k = 'g'"), ["k"], "v").collect()) == \
        [("g", 2, 9), ("g", 3, 9)]
    assert [tuple(r) for r in R.argmax_rows(df.where("k = 'g'"), ["k"], "v", ties="one").collect()] == [("g", 2, 9)]


def test_forward_fill_running_total_lag_lead(spark):
    rows = [("s", t, v) for t, v in [(1, None), (2, 10), (3, None), (4, None), (5, 20), (6, None)]]
    rows += [("u", 1, None), ("u", 2, 7)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    piece = F.floor(F.col("t") / 2)
    ff = {(r.k, r.t): r.filled for r in R.forward_fill(df, ["k"], ["t"], "v", piece, out="filled").collect()}
    assert ff == {("s", 1): None, ("s", 2): 10, ("s", 3): 10, ("s", 4): 10, ("s", 5): 20, ("s", 6): 20,
                  ("u", 1): None, ("u", 2): 7}
    tot = {(r.k, r.t): r.running_total for r in
           R.running_total(df.fillna(1, ["v"]), ["k"], ["t"], "v", piece).collect()}
    assert tot[("s", 6)] == 1 + 10 + 1 + 1 + 20 + 1 and tot[("u", 1)] == 1
    ll = {(r.k, r.t): (r.prev_v, r.next_v) for r in R.lag_lead(df, ["k"], ["t"], "v", piece).collect()}
    assert ll[("s", 2)] == (None, None) and ll[("s", 5)] == (None, None) and ll[("u", 2)] == (None, None)
    assert ll[("s", 3)] == (10, None) and ll[("s", 4)] == (None, 20)


def test_array_membership_and_json_shape(spark):
    left = spark.createDataFrame([(1, [1, 2, 2]), (2, None)], "id int, tags array<int>")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "tag int, name string")
    assert sorted(tuple(r) for r in R.array_membership_join(left, "tags", right, "tag")
                  .select("id", "name").collect()) == [(1, "a"), (1, "b")]
    # Made-up JSON texts covering each shape.
    js = spark.createDataFrame([('{"a":[1,2]}',), ('{"a":{"b":1}}',), ('{"a":3}',), ('{"b":1}',), ("bad",)], "j string")
    got = [tuple(r) for r in js.select(*R.json_shape("j", "$.a")).collect()]
    assert got == [("array", 2), ("object", 1), ("atom", 1), (None, 0), (None, 0)]


def test_wide_records_messages_and_cells(spark):
    lines = spark.createDataFrame([("1,a,2.5,x",), ("2,b",), ("z,c,1.0,y",)], "line string")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    rec, rej = R.parse_wide_records(lines, "line", ",", 4, schema)
    assert [tuple(r) for r in rec.collect()] == [(1, "a"), (None, "c")]
    assert [tuple(r) for r in rej.collect()] == [("2,b", 2)]
    df = spark.createDataFrame([(1, "x", None)], "id int, a string, b string")
    msgs = R.encode_messages(df, "id")
    back = R.decode_messages(msgs, "id int, a string, b string").drop("key")
    assert [tuple(r) for r in back.collect()] == [(1, "x", None)]
    cells = R.rows_to_cells(df.withColumnRenamed("id", "rowkey"))
    assert sorted(tuple(r) for r in cells.collect()) == [("1", "info", "a", "x"), ("1", "info", "b", "")]
    rows = R.cells_to_rows(cells, {"a": "string", "b": "int"}, start="0", stop="2")
    assert [tuple(r) for r in rows.collect()] == [("1", "x", None)]
