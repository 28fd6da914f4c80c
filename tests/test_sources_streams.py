"""Sources, sinks and configured step chains on small made-up inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.operators import graphs as G
from orchard.sources import files
from orchard.sources.custom import RaggedRecordSource
from orchard.streaming.keyed_table import KeyedTable
from orchard.streaming.steps import apply_steps, join_sources


def test_ragged_source_with_pushed_filters(spark):
    folder = tempfile.mkdtemp(prefix="ragged-")
    # Made-up ragged records: fields in any order, missing and extra fields.
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("id=1;name=ann;score=2.5\nscore=9;id=2\nname=bob;id=3;extra=x;score=oops\n\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("id=4;score=7.0;name=cy\n")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RaggedRecordSource)
    df = spark.read.format("ragged_records").option("path", folder).load()
    assert sorted(tuple(r) for r in df.collect()) == [(1, "ann", 2.5), (2, None, 9.0), (3, "bob", None),
                                                     (4, "cy", 7.0)]
    assert sorted(r.id for r in df.where((F.col("score") > 5) & F.col("name").isNotNull()).collect()) == [4]
    assert df.rdd.getNumPartitions() == 2


def test_load_view_export_and_partition_replace(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    src = os.path.join(folder, "in.csv")
    with open(src, "w") as f:
        f.write("name;age\nann;3\nbob;\n")
    name = files.load_as_view(spark, "csv", src, "people_view", {"header": "true", "sep": ";", "inferSchema": "true"})
    with pytest.raises(ValueError):
        files.load_as_view(spark, "csv", src, "people_view")
    out = os.path.join(folder, "out")
    files.write_files(spark.sql("SELECT name, age FROM people_view"), "tsv", out)
    back = spark.read.options(sep="\t", header=True).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [("ann", "3"), ("bob", None)]
    files.drop_views(spark, [name])
    parts = os.path.join(folder, "parts")
    days = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, v int")
    files.replace_partitions(days, parts, ["day"])
    files.replace_partitions(spark.createDataFrame([("d2", 5)], "day string, v int"), parts, ["day"])
    assert sorted(tuple(r) for r in spark.read.parquet(parts).select("day", "v").collect()) == [("d1", 1), ("d2", 5)]


def test_keyed_table_replay_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, folder, ["k"])
    b0 = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    b1 = spark.createDataFrame([("a", 5), ("b", 1)], "k string, v int")
    table.upsert(b0, 0)
    table.upsert(b1, 1)
    first = sorted(map(tuple, table.read().collect()), key=str)
    table.upsert(b1, 1)
    assert sorted(map(tuple, table.read().collect()), key=str) == first == sorted(
        [("a", 5), (None, 2), ("b", 1)], key=str)


def test_keyed_table_writes_changed_keys_only(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, folder, ["k"])
    table.upsert(spark.createDataFrame([(i, 0) for i in range(50)], "k int, v int"), 0)
    for batch in range(1, 18):
        table.accumulate(spark.createDataFrame([(batch % 3, 1)], "k int, v int"), batch, ["v"])
    sizes = [spark.read.parquet(f"{folder}/v={b:012d}").count() for b in range(18)]
    assert sizes == [50] + [1] * 14 + [50] + [1] * 2  # the sixteenth batch holds the whole table
    assert {r.k: r.v for r in table.read().collect()} == {i: {0: 5, 1: 6, 2: 6}.get(i, 0) for i in range(50)}


def test_steps_chain_and_unknown_step(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(1, 10), (2, 20)], "id int, w int")
    joined = join_sources([a, b], [["id"]])
    out = apply_steps(joined, [{"op": "add", "name": "w2", "expr": "w * 2"}, {"op": "filter", "expr": "w2 > 20"},
                               {"op": "date"}, {"op": "remove", "columns": ["w"]},
                               {"op": "count", "keys": ["v"]}])
    assert [tuple(r) for r in out.collect()] == [("y", 1)]
    with pytest.raises(ValueError):
        apply_steps(a, [{"op": "explode"}])


def test_graph_triplets_subgraph_messages(spark):
    v = spark.createDataFrame([(1, "a", 30), (2, "b", 40), (3, "c", 20)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 2), (3, 2), (2, 1)], "src long, dst long")
    older = G.aggregate_neighbors(v, e, F.when(F.col("src_attr.age") > F.col("dst_attr.age"),
                                               F.col("src_attr.age")), agg=F.avg, out="avg_older")
    assert {r.id: r.avg_older for r in older.collect()} == {1: 40.0}
    kept, sub = G.subgraph(v, e, vertex_cond=F.col("age") >= 30)
    assert sorted(tuple(r) for r in sub.collect()) == [(1, 2), (2, 1)]


def test_text_encodings_libsvm_sequence_and_insert(spark):
    from pyspark.ml.linalg import Vectors
    folder = tempfile.mkdtemp(prefix="io-")
    gbk = os.path.join(folder, "gbk.txt")
    with open(gbk, "wb") as f:
        f.write("城市=北京\n城市=上海\n".encode("gbk"))
    kv = files.read_text(spark, gbk, encoding="GBK", kv_sep="=")
    assert [tuple(r) for r in kv.collect()] == [("城市", "北京"), ("城市", "上海")]
    whole = files.read_text(spark, gbk, encoding="GBK", whole=True).collect()
    assert len(whole) == 1 and whole[0].value.count("\n") == 2
    vecs = spark.createDataFrame([(1.0, Vectors.sparse(4, [1, 3], [0.5, 2.0])), (0.0, Vectors.sparse(4, [], []))],
                                 ["label", "features"])
    files.write_libsvm(vecs, os.path.join(folder, "svm"))
    back = files.read_libsvm(spark, os.path.join(folder, "svm"), num_features=4).orderBy("label").collect()
    assert back[1].features[3] == 2.0 and back[0].features.numNonzeros() == 0
    pairs = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    files.write_sequence_file(pairs, os.path.join(folder, "seq"))
    assert sorted(tuple(r) for r in files.read_sequence_file(spark, os.path.join(folder, "seq")).collect()) == \
        [("a", "1"), ("b", "2")]
    loc = os.path.join(folder, "tbl")
    spark.sql(f"CREATE TABLE io_days (v INT, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{loc}'")
    try:
        files.load_into_table(spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, day string"), "io_days")
        files.load_into_table(spark.createDataFrame([(9, "d2")], "v int, day string"), "io_days", overwrite=True)
        assert sorted(tuple(r) for r in spark.table("io_days").collect()) == [(1, "d1"), (9, "d2")]
    finally:
        spark.sql("DROP TABLE IF EXISTS io_days")
