"""Exact top-k search by inner product, without an index.

Candidates are processed by descending length, so that a query can stop as soon
as length × length falls below its k-th best score. All vectors are rotated onto
the candidates' principal axes: the first few coordinates then hold most of an
inner product, and Cauchy-Schwarz bounds what the others can add. Only candidates
whose bound reaches the k-th best score are multiplied out in full.

Queries and candidates travel in packed blocks. Each block of queries meets every
lane of candidates once; a lane holds every n-th block, long vectors and short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import run_folder

BLOCK = 4096
LANE = 4 * BLOCK
LEADING = 16


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024,
                       vector: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for every query row:
    query_id, rank from 1, vec_id, score.

    Components count as floor(scale × x), so scores are whole numbers and exact;
    ties go to the smaller vec_id. Every row is a candidate, except for queries
    with its own vec_id. Vectors that are missing, or hold missing or non-finite
    components, take no part, nor do rows without a vec_id; shorter vectors count
    as filled up with zeros. Of rows that repeat an id only the one with the smallest
    vector counts. A query with fewer than k candidates returns them
    all. Products are exact while their parts' sums stay below 2**53.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "inner-products")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    v = vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))).select(
        "vec_id", whole.alias("v"), F.coalesce(queries, F.lit(False)).alias("is_query"))
    v = v.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    v = v.groupBy("vec_id").agg(F.min(F.struct("v", "is_query", "length")).alias("row")).select("vec_id", "row.*")
    v.write.parquet(f"{folder}/vectors")
    v = spark.read.parquet(f"{folder}/vectors")
    size = v.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"), F.max(F.size("v")).alias("d")).first()
    width = size["d"] or 1
    lanes, groups = max(1, -(-size["n"] // LANE)), max(1, -(-size["q"] // BLOCK))
    axes = _principal_axes(v, width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["vec_id"].to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]),
                     pa.array([_matrix(part["v"], width).tobytes()]), pa.array([float(np.max(part["length"].to_numpy()))])],
                    ["ids", "rows", "longest"])

    kind = "ids binary, rows binary, longest double"
    # Descending length; candidates of equal length may fill several blocks.
    blocks = (v.repartitionByRange(max(1, -(-size["n"] // BLOCK)), F.desc("length"), "vec_id")
              .sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "v", "length").mapInArrow(pack, kind)
              .select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("ids"), F.lit(lanes)).alias("lane"),
                      F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("asked")))
    asks = (v.where("is_query").withColumn("asked", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
            .select("asked", "vec_id", "v", "length"))

    def pack_queries(table: pa.Table) -> pa.Table:
        packed = pa.Table.from_batches(list(pack(table.combine_chunks().to_batches())))
        return packed.append_column("asked", pa.array([table["asked"][0].as_py()] * len(packed), pa.int32()))

    asks = (asks.groupBy("asked").applyInArrow(pack_queries, kind + ", asked int")
            .select("ids", "rows", "longest", F.lit(True).alias("asks"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), "asked"))

    def search(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: -r["longest"])
        read = lambda r: (np.frombuffer(r["ids"], np.int64), np.frombuffer(r["rows"], np.float64).reshape(-1, width))
        found = [_search(*read(q), (read(c) for c in rows if not c["asks"]), axes, k) for q in rows if q["asks"]]
        return pa.concat_tables(found) if found else _TOP.empty_table()

    best = asks.unionByName(blocks).groupBy("asked", "lane").applyInArrow(
        search, "query_id long, vec_id long, score long")
    return (best.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


_TOP = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _principal_axes(v: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, most important first, from the sum
    of their outer products (width × width numbers)."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch["v"], width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["row", "values"])

    rows = (v.select("v").mapInArrow(outer, "row long, values array<double>")
            .select("row", F.posexplode("values")).groupBy("row", "pos").agg(F.sum("col").alias("x")).collect())
    gram = np.zeros((width, width))
    for r in rows:
        gram[r["row"], r["pos"]] = r["x"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _search(query_ids: np.ndarray, queries: np.ndarray, blocks: Iterator[tuple[np.ndarray, np.ndarray]],
            axes: np.ndarray, k: int) -> pa.Table:
    """The k best candidates per query over blocks of descending length."""
    n = len(query_ids)
    turned = queries @ axes
    length = np.sqrt((queries ** 2).sum(axis=1))
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
    best = np.full((n, k), -np.inf)
    ids = np.full((n, k), np.iinfo(np.int64).max)
    for vec_ids, rows in blocks:
        longest = np.sqrt((rows ** 2).sum(axis=1).max())
        live = np.flatnonzero(length * longest * (1 + 1e-9) + 1e-6 >= best[:, -1])
        if not len(live):
            break  # all further candidates are shorter
        spun = rows @ axes
        tail = np.sqrt((spun[:, LEADING:] ** 2).sum(axis=1))
        for some in np.array_split(live, -(-len(live) // 512)):
            bound = turned[some, :LEADING] @ spun[:, :LEADING].T + rest[some, None] * tail[None, :]
            # Rounding of the rotation is far below one; whole scores leave room for it.
            slack = 0.5 + 1e-9 * length[some, None] * longest
            q, c = np.nonzero((bound + slack >= best[some, -1:]) & (query_ids[some, None] != vec_ids[None, :]))
            score = np.empty(len(q))
            for at in range(0, len(q), 1 << 17):
                part = slice(at, at + (1 << 17))
                score[part] = np.einsum("ij,ij->i", queries[some[q[part]]], rows[c[part]])
            who = np.concatenate([np.repeat(some, k), some[q]])
            what = np.concatenate([best[some].ravel(), score])
            which = np.concatenate([ids[some].ravel(), vec_ids[c]])
            order = np.lexsort((which, -what, who))
            who, what, which = who[order], what[order], which[order]
            first = np.searchsorted(who, some)[:, None] + np.arange(k)
            best[some], ids[some] = what[first], which[first]
    known = np.isfinite(best)
    return pa.table({"query_id": np.repeat(query_ids, known.sum(axis=1)), "vec_id": ids[known],
                     "score": best[known].astype(np.int64)}, schema=_TOP)
