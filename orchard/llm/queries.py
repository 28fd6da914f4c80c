"""The operators of this package over the stored tables: each function takes a
session and the tables' folder and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (benchmark_overlap, dialogue, fill_middle, hard_negatives, inner_products, mixing, pii, quality,
                         sharding, similar_sets, token_counts, token_files, toxicity)
from orchard.session import run_folder
from orchard.sources.tables import read_table


def dialogue_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as each of its speakers sees it."""
    return dialogue.rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words each document gives to a mix with weighted sources."""
    docs = read_table(spark, sf_dir, "documents")
    measured = mixing.measure_documents(docs.withColumn("sources", F.array("source")))
    targets = mixing.source_targets(measured)
    mixed = mixing.mix_sources(measured, {s: round(t) for s, (_, t) in targets.items()})
    known = spark.createDataFrame([(s, *v) for s, v in targets.items()],
                                  "source string, source_size long, target double")
    return (mixed.join(F.broadcast(known), F.get("sources", 0).eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 24 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.ring_place().alias("place"))
    return sharding.assign_shards(docs, shards=24, place="place").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans per kind."""
    found = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*pii.BASE_KINDS))

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, pii.BASE_KINDS),
                        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("found")).alias("spans"), "found")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles."""
    return similar_sets.link_similar(read_table(spark, sf_dir, "documents"), words=3, similarity=(90, 100))


def token_file_round_trip(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum as read back from token
    files. The tokenizer defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder,
                                  tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return inner_products.top_inner_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; 1 from a score of 0.3."""
    scored = quality.score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; 1 from a score of 0.5."""
    scored = toxicity.score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return benchmark_overlap.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def hard_negatives_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector first
    takes the next of the ten labels, so that labels and vectors disagree in places."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 512
    tokens. The tokenizer defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"),
                                     tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def filled_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the
    text rebuilt from that."""
    moved = fill_middle.move_middles(read_table(spark, sf_dir, "documents"))
    rebuilt = fill_middle.original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(rebuilt, 256).alias("restored_sha256"))
