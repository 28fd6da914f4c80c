"""Graph algorithms as DataFrame joins and loops (GraphX has no Python API).

Graphs are `edges(src, dst[, weight])` DataFrames, with an optional
`vertices(id)`. Iterative algorithms checkpoint their state every few
rounds into the session's checkpoint folder, which cuts the lineage and
lets a lost executor recompute from the last checkpoint, and they stop on
convergence or raise after a round limit.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

#: Paths of two edges that a task checks at a time.
PATHS = 1 << 22


def _cut(df: DataFrame, round_no: int, every: int = 3) -> DataFrame:
    if round_no % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In, out and total degree over distinct (src, dst); 0 when absent."""
    e = edges.select("src", "dst").distinct()
    out_d = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (vertices.select("id").join(in_d, "id", "left").join(out_d, "id", "left")
            .fillna(0, subset=["in_degree", "out_degree"])
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 10,
             reset: float = 0.15, damping: float = 0.85) -> DataFrame:
    """r = reset + damping × Σ r(u) / outdeg(u) over in-edges, from r = 1.
    Mass of vertices without out-edges is not redistributed."""
    e = edges.select("src", "dst").distinct()
    out_d = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    links = e.join(out_d, "src").persist()
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        contrib = (links.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") / F.col("outdeg")).alias("c")))
        ranks = (vertices.select("id").join(contrib, "id", "left")
                 .select("id", (F.lit(reset) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        ranks = _cut(ranks, i)
    return ranks


def reachability(edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges, with
    the shortest hop count (semi-naive: each round extends only the pairs
    found in the round before)."""
    e = edges.select("src", "dst").distinct().persist()
    reach = e.select("src", "dst", F.lit(1).alias("hops"))
    frontier = reach
    for i in range(1, max_rounds + 1):
        step = (frontier.select("src", F.col("dst").alias("mid"), "hops")
                .join(e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "nxt"), "mid")
                .select("src", F.col("nxt").alias("dst"), (F.col("hops") + 1).alias("hops"))
                .groupBy("src", "dst").agg(F.min("hops").alias("hops")))
        fresh = step.join(reach.select("src", "dst"), ["src", "dst"], "left_anti")
        fresh = _cut(fresh, 1, 1)
        if fresh.isEmpty():
            return reach
        reach = _cut(reach.unionByName(fresh), i)
        frontier = fresh
    raise RuntimeError("reachability did not converge")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Undirected components labelled by their smallest vertex id, by
    alternating large-star and small-star rounds (Kiveris et al., 2014):
    each round is a group-by and a join over edges, and the number of
    rounds grows with log² of the vertex count rather than the diameter."""
    e = (edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
         .where(F.col("u") != F.col("v")).distinct())
    for i in range(1, max_rounds + 1):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: link every larger neighbour of u to u's smallest neighbour (or u).
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(m, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        large = large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        down = large.select(F.col("v").alias("node"), F.col("u").alias("nb"))
        m2 = down.groupBy("node").agg(F.min("nb").alias("m"))
        small = (down.join(m2, "node").select(F.col("nb").alias("a"), "m")
                 .unionByName(m2.select(F.col("node").alias("a"), "m"))
                 .where(F.col("a") != F.col("m"))
                 .select(F.least("a", "m").alias("u"), F.greatest("a", "m").alias("v")).distinct())
        small = _cut(small, 1, 1)
        if _is_star_forest(small):
            e = small
            break
        e = small
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    labelled = (vertices.select("id").join(label, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex is either a centre (only ever `u`) or a leaf
    with exactly one centre: the large/small-star rounds have converged."""
    roles = (e.select(F.col("v").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(e.select(F.col("u").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
             .groupBy("n").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre")))
    return roles.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))).isEmpty()


def triangle_count(vertices: DataFrame, edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Triangles through each vertex of an undirected simple graph.

    Edges are oriented from lower to higher (degree, id), so every vertex
    keeps at most O(√E) out-neighbours and a triangle is x -> p -> q with x -> q.
    Vertices are hashed into blocks, and each triple of blocks is one task that
    gets the edges between them, about `edges_per_task`. Paths x -> p -> q are
    formed and closed inside the task, so edges are shuffled, never paths."""
    e = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
         .where(F.col("a") != F.col("b")).distinct().persist())
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    deg = both.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = (e.join(deg.withColumnRenamed("id", "a").withColumnRenamed("deg", "da"), "a")
              .join(deg.withColumnRenamed("id", "b").withColumnRenamed("deg", "db"), "b"))
    forward = F.struct("da", "a") < F.struct("db", "b")
    # Three sides of edges between two of `blocks` blocks meet in a task.
    blocks = max(1, math.ceil(math.sqrt(3 * e.count() / edges_per_task)))
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    oriented = (ranked.select(F.when(forward, F.col("a")).otherwise(F.col("b")).alias("u"),
                              F.when(forward, F.col("b")).otherwise(F.col("a")).alias("v"))
                .withColumns({"bu": block("u"), "bv": block("v")}))
    place = lambda side, x, p, q: F.struct(F.lit(side).alias("side"), x.alias("x"), p.alias("p"), q.alias("q"))
    u, v = F.col("bu"), F.col("bv")
    sides = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda o: F.array(
        place("xp", u, v, o), place("xq", u, o, v), place("pq", o, u, v))))
    per_vertex = (oriented.select("u", "v", F.inline(sides)).groupBy("x", "p", "q")
                  .applyInPandas(_closed_paths, f"id {dict(e.dtypes)['a']}, triangles long")
                  .groupBy("id").agg(F.sum("triangles").alias("triangles")))
    return (vertices.select("id").join(deg.withColumnRenamed("deg", "degree"), "id", "left")
            .join(per_vertex, "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).alias("degree"),
                    F.coalesce("triangles", F.lit(0)).alias("triangles")))


def _closed_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """(id, triangles) of the paths u -> v -> w from a side "xp" to a side "pq" that a
    side "xq" closes, about `PATHS` at a time."""
    ids, ends = np.unique(np.r_[edges["u"].to_numpy(), edges["v"].to_numpy()], return_inverse=True)
    n, side = len(ids), edges["side"].to_numpy()
    u, v = ends[:len(edges)], ends[len(edges):]
    closing = np.sort((u * n + v)[side == "xq"])
    after = np.sort((u * n + v)[side == "pq"])
    steps = np.bincount(after // n, minlength=n)
    begin, after = np.cumsum(steps) - steps, after % n
    first = np.sort((u * n + v)[side == "xp"])
    first = first[steps[first % n] > 0]
    found = np.zeros(n, dtype="int64")
    total = np.cumsum(steps[first % n])
    if len(first) and len(closing):
        cuts = np.searchsorted(total, np.arange(PATHS, total[-1], PATHS))
        for part in np.split(first, np.unique(cuts)):
            x, p = np.divmod(part, n)
            count = steps[p]
            path = np.repeat(np.arange(len(part)), count)
            q = after[np.arange(len(path)) + np.repeat(begin[p] - np.cumsum(count) + count, count)]
            wanted = x[path] * n + q
            slot = np.minimum(np.searchsorted(closing, wanted), len(closing) - 1)
            closed = closing[slot] == wanted
            for corner in (x[path[closed]], p[path[closed]], q[closed]):
                found += np.bincount(corner, minlength=n)
    hit = found > 0
    return pd.DataFrame({"id": ids[hit], "triangles": found[hit]})


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, max_rounds: int = 100000) -> DataFrame:
    """Single-source shortest paths over `edges(src, dst, length)` by
    frontier relaxation; ties in distance (to 12 decimals) prefer fewer
    hops. Unreachable vertices get +Infinity and NULL hops."""
    e = edges.select("src", "dst", "length").persist()
    best = vertices.where(F.col("id") == source).select("id", F.lit(0.0).alias("dist"), F.lit(0).alias("hops"))
    frontier = best
    for i in range(1, max_rounds + 1):
        cand = (frontier.withColumnRenamed("id", "src").join(e, "src")
                .select(F.col("dst").alias("id"), (F.col("dist") + F.col("length")).alias("dist"),
                        (F.col("hops") + 1).alias("hops"))
                .groupBy("id").agg(F.min(F.struct(F.round("dist", 12).alias("k"), "hops", "dist")).alias("c"))
                .select("id", F.col("c.dist").alias("dist"), F.col("c.hops").alias("hops")))
        joined = cand.join(best.select("id", F.col("dist").alias("old"), F.col("hops").alias("old_h")), "id", "left")
        better = joined.where(F.col("old").isNull()
                              | (F.round("dist", 12) < F.round("old", 12))
                              | ((F.round("dist", 12) == F.round("old", 12)) & (F.col("hops") < F.col("old_h"))))
        better = _cut(better.select("id", "dist", "hops"), 1, 1)
        if better.isEmpty():
            break
        best = _cut(best.join(better.select("id"), "id", "left_anti").unionByName(better), i)
        frontier = better
    else:
        raise RuntimeError("shortest paths did not converge")
    return (vertices.select("id").join(best, "id", "left")
            .select("id", F.coalesce("dist", F.lit(float("inf"))).alias("distance"),
                    F.col("hops").cast("int").alias("hops")))


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with both endpoints' attributes as `src_attr` and `dst_attr`
    structs (vertices carry `id` plus any attribute columns)."""
    attrs = [c for c in vertices.columns if c != "id"]
    v = vertices.select("id", F.struct(*attrs).alias("attr"))
    return (edges.join(v.select(F.col("id").alias("src"), F.col("attr").alias("src_attr")), "src")
            .join(v.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr")), "dst"))


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_cond=None, edge_cond=None,
             mask: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices passing `vertex_cond`, and the edges passing `edge_cond`
    whose both endpoints survive; with `mask`, only edges also present in
    the mask graph's (src, dst)."""
    kept = vertices.where(vertex_cond) if vertex_cond is not None else vertices
    e = edges.where(edge_cond) if edge_cond is not None else edges
    ids = kept.select("id")
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    if mask is not None:
        e = e.join(mask.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
    return kept, e


def aggregate_neighbors(vertices: DataFrame, edges: DataFrame, message, to: str = "dst",
                        agg=F.sum, out: str = "msg") -> DataFrame:
    """Send `message` (a column over the triplet: src_attr, dst_attr, edge
    columns; NULL sends nothing) along every edge to `to` and reduce the
    messages per receiving vertex with `agg`."""
    t = triplets(vertices, edges)
    sent = t.select(F.col(to).alias("id"), message.alias("_m")).where(F.col("_m").isNotNull())
    return sent.groupBy("id").agg(agg("_m").alias(out))
