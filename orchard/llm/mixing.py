"""Training mixes with set shares per source, from documents that may belong to
several sources.

Documents are summed up by membership pattern, the set of sources a document
belongs to. A min-cost flow sends the patterns' words to the sources' quotas;
each further repetition of a pattern costs more than the one before, so fresh
words are used first and repetitions are spread evenly. Within a pattern, a
seeded order picks the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import run_folder

REPETITION_COSTS = (0, 1, 3)
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Split sum(sizes) by weight so that no target exceeds `most` times its
    source's size; what a capped source cannot take is shared among the others
    by weight, again and again until none is above its cap."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in over:
            targets[i] = most * sizes[i]
            left -= targets[i]
            open_.discard(i)
    return targets


def route_words(patterns: dict[tuple[str | None, ...], int], quotas: dict[str | None, int],
                costs: Sequence[int] = REPETITION_COSTS) -> dict[tuple, dict[str | None, int]]:
    """Words that each pattern gives to each of its sources: a flow of least
    cost that fills the quotas as far as the patterns' words allow, by
    successive cheapest paths. A pattern can give its words len(costs) times;
    the n-th time costs costs[n] a word."""
    sources, groups = list(quotas), list(patterns)
    start, end = 0, 1 + len(groups) + len(sources)
    graph: list[list[list[int]]] = [[] for _ in range(end + 1)]

    def link(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append([b, room, cost, len(graph[b])])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for g, group in enumerate(groups):
        for cost in costs:
            link(start, 1 + g, patterns[group], cost)
        for s in group:
            link(1 + g, 1 + len(groups) + sources.index(s), patterns[group] * len(costs), 0)
    for s, source in enumerate(sources):
        link(1 + len(groups) + s, end, quotas[source], 0)
    height = [0] * len(graph)
    while True:
        far, via = [float("inf")] * len(graph), [None] * len(graph)
        far[start], queue = 0, [(0, start)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for k, (b, room, cost, _) in enumerate(graph[a]):
                if room and d + cost + height[a] - height[b] < far[b]:
                    far[b] = d + cost + height[a] - height[b]
                    via[b] = (a, k)
                    heapq.heappush(queue, (far[b], b))
        if via[end] is None:
            break
        height = [h + (f if f < float("inf") else 0) for h, f in zip(height, far)]
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = via[at][0]
        amount = min(graph[a][k][1] for a, k in path)
        for a, k in path:
            edge = graph[a][k]
            edge[1] -= amount
            graph[edge[0]][edge[3]][1] += amount
    return {group: {sources[b - 1 - len(groups)]: graph[b][back][1]
                    for b, _, _, back in graph[1 + g] if b > len(groups) and graph[b][back][1]}
            for g, group in enumerate(groups)}


def measure_documents(docs: DataFrame, members: str = "sources", seed: int = 17, row_id: str = "doc_id") -> DataFrame:
    """doc_id, ``members``, ``size`` in words and a place in the seeded order,
    written once, so that no later step reads the texts again.

    ``docs`` has doc_id, text and an array column of the sources a document
    belongs to; a missing name is a source of its own. The result's doc_id is the
    column ``row_id``, which can tell apart rows whose ids are missing or repeated.
    """
    folder = run_folder(docs.sparkSession, "mix")
    (docs.select(F.col(row_id).alias("doc_id"), F.array_sort(F.array_distinct(F.coalesce(members, F.array().cast("array<string>")))).alias(members),
                 word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))
     # Cells of the seeded order: enough that one cell's rows sort in one task.
     .withColumn("_cell", F.shiftrightunsigned("_order", 50))
     .write.parquet(f"{folder}/sizes"))
    return docs.sparkSession.read.parquet(f"{folder}/sizes")


def source_targets(measured: DataFrame, members: str = "sources",
                   weights: Sequence[float] = (5, 2, 1)) -> dict[str | None, tuple[int, float]]:
    """Each source's words and its target: the sources in code-point order, the
    missing name last, weigh ``weights``, repeating, and share as many words as
    all documents hold; no target exceeds three times its source's words."""
    sizes = {r["source"]: r["size"] for r in
             measured.select(F.explode(members).alias("source"), "size").groupBy("source")
             .agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    shares = capped_shares([sizes[n] for n in names], [weights[i % len(weights)] for i in range(len(names))])
    return {n: (sizes[n], t) for n, t in zip(names, shares)}


def mix_sources(measured: DataFrame, quotas: dict[str | None, int], members: str = "sources") -> DataFrame:
    """How many words of each measured document go into the mix that fills the
    sources' quotas.

    Returns doc_id; ``members``; ``size``; ``taken``, the words the mix takes,
    repetitions counted; and ``taken_by``, an array of (source, words). In a
    pattern's seeded order, laid end to end once per repetition, each source
    takes one stretch, so every quota within reach is met to the word, at most
    one document is cut at either end of a stretch, and no document is taken
    more often than there are repetition costs.

    Reruns agree. Documents without words or sources take part with 0 words.
    Repeated rows are documents of their own. Sources are named by whoever sets
    up a mix, so their totals and patterns are few and are summed on the driver.
    """
    spark, d = measured.sparkSession, measured
    patterns = {tuple(r[members]): r["size"] for r in
                d.groupBy(members).agg(F.sum("size").alias("size")).collect() if r[members]}
    flows = {p: f for p, f in route_words(patterns, quotas).items() if f}
    stretches = []
    for pattern, flow in flows.items():
        at = 0
        for source in sorted(flow, key=lambda s: (s is None, s)):
            stretches.append((list(pattern), source, at, at + flow[source], patterns[pattern]))
            at += flow[source]
    plan = spark.createDataFrame(stretches, f"{members} array<string>, source string, lo long, hi long, total long")
    plan = plan.groupBy(members).agg(F.first("total").alias("_total"),
                                     F.sort_array(F.collect_list(F.struct("lo", "hi", "source"))).alias("_plan"))

    cells = d.groupBy(members, "_cell").agg(F.sum("size").alias("_words"))
    before = cells.select(members, "_cell", F.expr(
        f"sum(_words) over (partition by {members} order by _cell) - _words").alias("_before"))
    placed = (d.join(before, [members, "_cell"])
              .withColumn("_at", F.col("_before") + F.expr(
                  f"sum(size) over (partition by {members}, _cell order by _order, doc_id rows unbounded preceding) - size"))
              .join(plan, members, "left"))

    def overlap(s: Column) -> Column:
        laps = [F.greatest(F.least(s["hi"], F.col("_at") + F.col("size") + F.col("_total") * lap)
                           - F.greatest(s["lo"], F.col("_at") + F.col("_total") * lap), F.lit(0))
                for lap in range(len(REPETITION_COSTS))]
        return F.struct(s["source"].alias("source"), sum(laps[1:], laps[0]).alias("words"))

    taken_by = F.filter(F.transform(F.coalesce("_plan", F.expr("cast(array() as array<struct<lo: bigint, hi: bigint, source: string>>)")),
                                    overlap), lambda t: t["words"] > 0)
    return (placed.withColumn("taken_by", taken_by)
            .select("doc_id", members, "size",
                    F.aggregate("taken_by", F.lit(0).cast("long"), lambda a, t: a + t["words"]).alias("taken"),
                    "taken_by"))
