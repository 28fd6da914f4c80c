"""Hard negatives for contrastive training, found through one-bit codes.

Every vector is rotated at random and keeps one bit per axis, its length and how
well the bits align with it. Counting the bits that an anchor's rounded axes share
with a code estimates their inner product. What the code leaves out of a vector is
at right angles to the code, so Cauchy-Schwarz bounds its part, and the product
lies surely within an interval. Only vectors whose interval reaches what an anchor
still looks for are multiplied out, in whole numbers.

Anchors and candidates meet in groups of bounded size: codes never leave out a
result, and no anchor's candidates are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_folder

#: Anchors and candidates that meet in one group, and candidates looked at together.
ANCHORS, LANE, STEP = 1024, 1 << 15, 512
#: Bits that an anchor's rotated axes are rounded to.
PLANES = 6
_FOUND = pa.schema([("anchor_id", pa.int64()), ("band", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other
    labels whose score is ``least`` to ``most`` percent of the positive's score:
    anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score.

    A score is the inner product with the anchor; components count as
    floor(scale × x), so scores are exact. An anchor's positives are the
    highest-scoring other rows of its label. Ties go to the smaller vec_id, and
    fewer rows are returned where there are no more. Rows without an id, a label or
    a vector, and vectors with missing or non-finite components, take no part;
    shorter vectors count as filled up with zeros. Of rows that repeat an id only
    the one with the smallest label and vector counts. Products are exact while
    their parts' sums stay below 2**53.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
     .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("v"),
                                                    F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("row"))
     .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/vectors"))
    v = spark.read.parquet(f"{folder}/vectors")
    size = v.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("v")).alias("d")).first()
    width = max(1, size["d"] or 0)
    lanes, groups = max(1, -(-size["n"] // LANE)), max(1, -(-size["anchors"] // ANCHORS))
    asks = v.where("is_anchor").select("vec_id", "label", "v", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("asked"))
    blocks = _coded(v, width).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))

    def best(wanted: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The first k rows for each anchor and each of its `scores`' bands."""
        asking = wanted.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
        coded = blocks.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

        def search(asked: pa.Table, candidates: pa.Table) -> pa.Table:
            if not len(asked) or not len(candidates):
                return _FOUND.empty_table()
            return _search(asked, candidates, width, same_label, k, least, most)

        found = (asking.groupBy("asked", "lane").cogroup(coded.groupBy("asked", "lane"))
                 .applyInArrow(search, "anchor_id long, band int, vec_id long, score long"))
        order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(asks.withColumn("scores", F.array().cast("array<long>")), True, positives)
    near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    # At most `positives` scores an anchor, in the order of their bands.
    scores = (near.groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(F.struct("band", "positive_score")))["positive_score"].alias("scores")))
    far = best(asks.join(scores, "vec_id"), False, negatives)
    return far.join(near, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def rotation(width: int) -> np.ndarray:
    """The same random rotation for all vectors of a width."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def one_bit_codes(rows: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sign bits of rotated vectors as 64-bit words, the vectors' lengths, and
    the cosines between vectors and their codes."""
    turned = rows @ turn
    length = np.sqrt((turned ** 2).sum(axis=1))
    aligned = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(rows.shape[1])
    return _words(turned > 0), length, np.minimum(aligned, 1)


def product_bounds(anchors: np.ndarray, codes: np.ndarray, length: np.ndarray,
                   aligned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each rotated anchor with each vector
    known by its code."""
    width = anchors.shape[1]
    low = anchors.min(axis=1)
    step = np.maximum((anchors.max(axis=1) - low) / (2 ** PLANES - 1), 1e-300)
    level = np.rint((anchors - low[:, None]) / step[:, None]).astype(np.int64)
    rounded = np.abs(anchors - low[:, None] - level * step[:, None]).sum(axis=1)[:, None]
    shared = np.zeros((len(anchors), len(codes)), np.float32)
    for plane in range(PLANES):
        words = _words(level >> plane & 1 == 1)
        for w in range(codes.shape[1]):
            shared += np.bitwise_count(words[:, w, None] & codes[None, :, w]) * np.float32(1 << plane)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    # The anchor's product with the code's signs, for its rounded axes.
    signs = 2 * (low[:, None] * ones + step[:, None] * shared) - (low * width + step * level.sum(axis=1))[:, None]
    along = np.maximum(np.abs(signs) - rounded, 0)
    across = np.sqrt(np.maximum((anchors ** 2).sum(axis=1)[:, None] - along ** 2 / width, 0))
    share = length * aligned / np.sqrt(width)
    middle = signs * share
    # Whole scores leave room for the rounding of the rotation.
    reach = rounded * share + across * (length * np.sqrt(1 - aligned ** 2)) + 0.5 + 1e-7 * np.abs(middle)
    return middle - reach, middle + reach


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _coded(v: DataFrame, width: int) -> DataFrame:
    """Candidates in packed blocks, with their codes."""
    turn = rotation(width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                rows = _matrix(part["v"], width)
                columns = [part["vec_id"].to_numpy(), part["label"].to_numpy(), rows, *one_bit_codes(rows, turn)]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], _BLOCK)

    return v.select("vec_id", "label", "v").mapInArrow(pack, ", ".join(f"{c} binary" for c in _BLOCK))


_BLOCK = ["ids", "labels", "rows", "codes", "length", "aligned"]


def _search(asked: pa.Table, candidates: pa.Table, width: int, same_label: bool, k: int, least: int,
            most: int) -> pa.Table:
    asked = asked.combine_chunks()
    anchor_ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    anchors = _matrix(asked["v"].combine_chunks(), width)
    turned = anchors @ rotation(width)
    scores = asked["scores"].to_pylist()
    bands = max(1, max(map(len, scores)))
    # Without positives yet, one band takes every score; bands that an anchor lacks take none.
    low, high = np.full((len(scores), bands), np.inf), np.full((len(scores), bands), -np.inf)
    for i, own in enumerate(scores):
        for band, score in enumerate(own):
            low[i, band], high[i, band] = -(-least * score // 100), most * score // 100
        if not own:
            low[i, 0], high[i, 0] = -np.inf, np.inf
    best = np.full((bands, len(scores), k), -np.inf)
    ids = np.full((bands, len(scores), k), np.iinfo(np.int64).max)
    for block in candidates.to_pylist():
        vec_ids, own, rows, codes, length, aligned = (
            np.frombuffer(block[c], kind) for c, kind in zip(_BLOCK, ("i8", "i8", "f8", "u8", "f8", "f8")))
        rows, codes = rows.reshape(-1, width), codes.reshape(len(vec_ids), -1)
        floor, ceiling = product_bounds(turned, codes, length, aligned)
        wanted = np.zeros(floor.shape, bool)
        for band in range(bands):
            enough = np.maximum(low[:, band], best[band, :, -1])
            wanted |= (ceiling >= enough[:, None]) & (floor <= high[:, band, None])
        wanted &= ((labels[:, None] == own) == same_label) & (anchor_ids[:, None] != vec_ids)
        a, c = np.nonzero(wanted)
        score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", anchors[a[i:i + STEP * 64]], rows[c[i:i + STEP * 64]])
                                               for i in range(0, len(a), STEP * 64))])
        for band in range(bands):
            fits = (score >= np.maximum(low[a, band], best[band, a, -1])) & (score <= high[a, band])
            _merge(best[band], ids[band], a[fits], score[fits], vec_ids[c[fits]])
    band, a, place = np.nonzero(np.isfinite(best))
    return pa.table({"anchor_id": anchor_ids[a], "band": band.astype(np.int32), "vec_id": ids[band, a, place],
                     "score": best[band, a, place].astype(np.int64)}, schema=_FOUND)


def _merge(best: np.ndarray, ids: np.ndarray, row: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
    """Put new scores among the k best of their rows."""
    some, k = np.unique(row), best.shape[1]
    who = np.concatenate([np.repeat(some, k), row])
    what, which = np.concatenate([best[some].ravel(), score]), np.concatenate([ids[some].ravel(), vec_id])
    order = np.lexsort((which, -what, who))
    first = np.searchsorted(who[order], some)[:, None] + np.arange(k)
    best[some], ids[some] = what[order][first], which[order][first]
