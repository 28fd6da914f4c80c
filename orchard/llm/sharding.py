"""Balanced shards by consistent hashing with bounded loads.

Shards own many points (virtual nodes) on a ring, and a document belongs to the
next point clockwise from its own hash. A shard takes documents only up to its
share; what does not fit goes on clockwise to the next shard with room. Row
counts then differ by at most one, while adding a shard moves few documents.

The ring has a fixed number of cells. Only the row count of each cell reaches
the driver, where the overflow is worked out, so that step does not grow with
the data; the documents themselves are numbered in parallel, cell by cell.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RING_CELLS = 1 << 16


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order. The points of one
    shard do not depend on how many other shards there are."""
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") % RING_CELLS, shard))
    return sorted(points)


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of every cell go: (cell, first, last, shard, slot), for
    the rows numbered first..last - 1 in the cell, which take the shard's slots
    from `slot` on. Shares are total / shards, one more for the first
    total % shards shards, so all shards end up full."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    points = ring_points(shards, virtual_nodes)
    cells = [c for c, _ in points]
    onward = list(range(len(points)))

    def with_room(i: int) -> int:
        """The first point from i on whose shard has room. Full shards stay
        full, so what was skipped once is jumped over later."""
        passed = []
        while filled[points[i][1]] >= room[points[i][1]]:
            passed.append(i)
            i = onward[i] if onward[i] != i else (i + 1) % len(points)
        for j in passed:
            onward[j] = i
        return i

    plan = []
    for cell in sorted(counts):
        first, left = 0, counts[cell]
        at = bisect.bisect_left(cells, cell) % len(points)
        while left:
            at = with_room(at)
            shard = points[at][1]
            take = min(left, room[shard] - filled[shard])
            plan.append((cell, first, first + take, shard, filled[shard]))
            filled[shard] += take
            first, left = first + take, left - take
    return plan


def ring_place() -> Column:
    """Where on the ring a document lies: a hash of its id and text."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def assign_shards(docs: DataFrame, shards: int = 24, virtual_nodes: int = 128, place: str | None = None) -> DataFrame:
    """The documents' columns with ``shard`` (0 to shards - 1) and ``slot``, the
    document's place in its shard, without gaps from 0.

    A document's place on the ring is `ring_place`, or the column ``place``, with
    which the texts need not travel along. Exact repeats of a row are separate documents, in any order among themselves. A missing
    id or text is a value like any other. An empty table gives no rows. Columns
    named shard or slot are replaced; all others pass through.
    """
    spark = docs.sparkSession
    # The documents travel as one column, so that theirs can have any names.
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    ring = docs.select(F.struct(*kept).alias("doc"), (F.col(place) if place else ring_place()).alias("place"), "doc_id")
    ring = ring.withColumn("cell", F.pmod("place", F.lit(RING_CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in ring.groupBy("cell").count().collect()}
    plan = spark.createDataFrame(
        place_cells(counts, shards, virtual_nodes),
        "cell int, begins long, ends long, shard int, slots_from long")
    numbered = ring.withColumn("row", F.expr("row_number() over (partition by cell order by place, doc_id) - 1"))
    # At most one plan row per cell and shard boundary: a fixed size.
    return (numbered.join(F.broadcast(plan), "cell").where("row >= begins and row < ends")
            .select("doc.*", "shard", (F.col("slots_from") + F.col("row") - F.col("begins")).alias("slot")))
