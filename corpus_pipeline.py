"""From raw documents to a training corpus, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps; the
last one deals them into shards. `run` writes each stage's result before the next
one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import benchmark_overlap, mixing, sharding, similar_sets, toxicity
from orchard.session import run_folder
from orchard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    rows = _numbered(spark, docs)
    scored = toxicity.score_toxicity(rows.select("row", "doc.doc_id", "doc.text"), read_table(spark, sf_dir, "labels"), row_id="row")
    return _without(rows, scored.where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.
    Documents without words are copies only where whole rows are equal."""
    rows = _numbered(spark, docs)
    linked = similar_sets.link_similar(_by_row(rows), words=5, similarity=(8, 10)).withColumnRenamed("doc_id", "row")
    known = rows.select("row", "doc.doc_id", F.xxhash64("doc").alias("equal"))
    first = (linked.join(known, "row")
             .groupBy((F.col("n_shingles") > 0).alias("words"),
                      F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("equal")).alias("group"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _numbered(spark, docs)
    return _without(rows, benchmark_overlap.find_items(_by_row(rows), read_table(spark, sf_dir, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the repetitions are rows of
    their own, and a document taken only in part is kept whole."""
    rows = _numbered(spark, docs)
    measured = mixing.measure_documents(rows.select("row", "doc.text", F.array("doc.source").alias("sources")), row_id="row")
    targets = mixing.source_targets(measured)
    mixed = mixing.mix_sources(measured, {s: round(t) for s, (_, t) in targets.items()})
    times = mixed.select(F.col("doc_id").alias("row"), F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size")))
                         .otherwise(1).cast("int").alias("times")).where("times > 0")
    return rows.join(times, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and place in it."""
    return sharding.assign_shards(docs, shards=24)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` with a number of its own, ``row``, since ids may be
    missing or repeated. Documents as stored in files are numbered by their places
    there; others are written first, so that all readers see the same numbers."""
    plan = docs._jdf.queryExecution().analyzed().toString().strip().splitlines()
    if all(re.match(r"[\s:+-]*(Project|Relation|SubqueryAlias)\b", node) for node in plan) and len(docs.inputFiles()):
        placed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.row_index").alias("place"))
        # As many names as the driver lists anyway to read the files.
        names = sorted(r["file"] for r in placed.select("file").distinct().collect())
        files = spark.createDataFrame(list(enumerate(names)), "number long, file string")
        return placed.join(F.broadcast(files), "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row"))
    folder = run_folder(spark, "rows")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    return spark.read.parquet(folder)


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts under their row numbers."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """All documents but those whose row numbers are the doc_id of a found one."""
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
