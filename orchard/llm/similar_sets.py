"""Groups of documents whose word-shingle sets overlap: a size-aware join.

Two sets link when their Jaccard similarity reaches a threshold. Small sets
enumerate all subsets of the size that a link needs in common, so two linked
sets share a subset. Large sets use inverted lists: the documents of each
shingle. Any two linked sets share one of their few rarest shingles, so only
the lists of those are followed. The size at which one way becomes dearer than
the other is worked out from the number of subsets.

Documents are never paired up row by row. Shingles travel as packed arrays, one
row per block of documents and list range. Documents that meet in a list form
clusters, and a cluster's sets are compared exactly, as matrices, in blocks of
bounded size.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_blocks import SpanHasher, mix, shingle_sets, text_blocks, word_spans
from orchard.operators.graphs import connected_components
from orchard.session import run_folder

#: Shingles whose lists one task holds together.
LIST_RANGE = 4_000_000
#: Sets that are compared in one task.
BLOCK = 1000
#: Broadcast the ids of documents in clusters up to this number.
BROADCAST_IDS = 1_000_000
#: A shingle in a hundredth of all documents counts as common.
COMMON = 0.01


def least_overlap(a: int, b: int, similarity: tuple[int, int]) -> int:
    """Shingles that sets of these sizes must share: the least o with
    o / (a + b − o) ≥ similarity."""
    num, den = similarity
    return -(-num * (a + b) // (num + den))


def subset_sizes(n: int, most: int, similarity: tuple[int, int]) -> list[int]:
    """The overlaps that a set of n can need with another of at most `most`."""
    num, den = similarity
    partners = range(max(1, -(-n * num // den)), min(most, n * den // num) + 1)
    return sorted({o for m in partners if (o := least_overlap(n, m, similarity)) <= min(n, m)})


def small_set_bound(similarity: tuple[int, int]) -> int:
    """The largest size for which a set has at most twice as many subsets to
    enumerate as shingles to list."""
    n = 1
    while sum(math.comb(n + 1, c) for c in subset_sizes(n + 1, 2 * n + 2, similarity)) <= 2 * (n + 1):
        n += 1
    return n


def _packed(a: np.ndarray, kind: type) -> bytes:
    return np.ascontiguousarray(a, kind).tobytes()


def _sets_of(batch: pa.RecordBatch, words: int, hasher: SpanHasher):
    """Per block of texts: first row, and the shingles, owners, set sizes and
    set ids of its rows. Equal sets have equal ids."""
    for first, end, data, offsets in text_blocks(batch.column("text")):
        starts, ends, row = word_spans(data, offsets)
        h, owner = shingle_sets(hasher.load(data).of(starts, ends), row, end - first, words)
        size = np.bincount(owner, minlength=end - first)
        ids = np.zeros(end - first, np.uint64)
        np.add.at(ids, owner, mix(h))
        yield first, h, owner, size, mix(ids + size.astype(np.uint64)).view(np.int64)


def link_similar(docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """One row per document: doc_id; ``n_shingles``, the size of its set of
    shingles of ``words`` words; ``component_id``, the smallest doc_id that links
    lead to, itself included; and ``n_links``, the documents it links with.

    Words are runs of characters other than white space, with A-Z lower-cased. A
    shorter text has one shingle, all its words; a text that is missing or has no
    word has none, links with nothing and is its own component. ``similarity`` is
    a fraction in whole numbers, compared exactly. Shingles and sets are known by
    64-bit hashes. Repeated ids keep a row each. Other columns are ignored.
    """
    spark, num, den = docs.sparkSession, *similarity
    folder = run_folder(spark, "similar")
    docs = docs.select("doc_id", "text")
    small = small_set_bound(similarity)
    listed = -(-(small + 1) * num // den)  # smaller sets never link with large ones

    def profile(batches):
        hasher = SpanHasher()
        for batch in batches:
            for first, h, _, size, ids in _sets_of(batch, words, hasher):
                shingles, seen = np.unique(h, return_counts=True)
                often = seen >= max(3, COMMON * len(size))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(size)), pa.array(size, pa.int64()), pa.array(ids),
                     pa.array([list(zip(shingles[often].view(np.int64).tolist(), seen[often].tolist()))]
                              + [None] * (len(size) - 1),
                              pa.list_(pa.struct([("shingle", pa.int64()), ("seen", pa.int64())])))],
                    ["doc_id", "n_shingles", "set_id", "frequent"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(profile, f"doc_id {kind}, n_shingles long, set_id long, "
                    "frequent array<struct<shingle: long, seen: long>>").write.parquet(f"{folder}/profile")
    profiles = spark.read.parquet(f"{folder}/profile")
    totals = profiles.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).first()
    # Each counts in at least a hundredth of all documents, so they are few.
    common = np.sort(np.array([r[0] for r in (
        profiles.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.seen").alias("seen"))
        .where(F.col("seen") >= COMMON * totals["n"]).select("shingle").collect())], np.int64)).view(np.uint64)
    common.sort()
    ranges = max(1, (totals["shingles"] or 0) // LIST_RANGE)

    def post(batches):
        """Packed lists of a block's shingles by range, and keys that need no
        counting: subsets of small sets, and common shingles where a set has too
        few others."""
        hasher, posted = SpanHasher(), set()
        for batch in batches:
            for _, h, owner, size, ids in _sets_of(batch, words, hasher):
                fresh = np.array([not (i in posted or posted.add(i)) for i in ids.tolist()], bool)
                prefix = size + (-num * size) // den + 1
                keys, key_ids = [], []
                firsts = np.cumsum(size) - size
                for r in np.flatnonzero(fresh & (size > 0) & (size <= small)):
                    own = mix(h[firsts[r]:firsts[r] + size[r]] + np.uint64(1))
                    for c in subset_sizes(int(size[r]), small, similarity):
                        for subset in combinations(own.tolist(), c):
                            keys.append((sum(subset) + c) % (1 << 64))
                            key_ids.append(ids[r])
                keep = (fresh & (size >= listed))[owner]
                h, owner = h[keep], owner[keep]
                at = np.minimum(np.searchsorted(common, h), max(0, len(common) - 1))
                is_common = common[at] == h if len(common) else np.zeros(len(h), bool)
                lacking = prefix - np.bincount(owner[~is_common], minlength=len(size))
                rank = np.cumsum(is_common) - 1
                base = np.zeros(len(size), np.int64)
                own_common = np.bincount(owner[is_common], minlength=len(size))
                base[1:] = np.cumsum(own_common)[:-1]
                more = is_common & (rank - base[owner] < lacking[owner])
                keys = np.concatenate([np.array(keys, np.uint64), h[more]])
                key_ids = np.concatenate([np.array(key_ids, np.int64), ids[owner[more]]])
                if len(keys):
                    yield _row(int(ids[0] % ranges), keys=keys, ids=key_ids)
                h, owner = h[~is_common], owner[~is_common]
                part = (h >> np.uint64(32)) % np.uint64(ranges)
                order = np.argsort(part, kind="stable")
                h, owner, part = h[order], owner[order], part[order]
                edges = np.searchsorted(part, np.arange(ranges + 1))
                for p in range(ranges):
                    own, rows = h[edges[p]:edges[p + 1]], owner[edges[p]:edges[p + 1]]
                    if len(own):
                        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                        yield _row(p, low=own.astype(np.uint32), high=(own >> np.uint64(32)).astype(np.uint16),
                                   ids=ids[rows[starts]], prefix=prefix[rows[starts]].astype(np.uint32),
                                   runs=np.diff(np.append(starts, len(rows))).astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        """How many documents each shingle of a range has; the shingles of more
        than one go back to their documents' range with that number."""
        out, lists = [], []
        for r in table.to_pylist():
            if r["keys"]:
                out += _by_document(ranges, keys=np.frombuffer(r["keys"], np.uint64), ids=np.frombuffer(r["ids"], np.int64))
            else:
                lists.append(r)
        if lists:
            get = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in lists])
            h = get("low", np.uint32).astype(np.uint64) | (get("high", np.uint16).astype(np.uint64) << np.uint64(32))
            ids, prefix, runs = get("ids", np.int64), get("prefix", np.uint32), get("runs", np.uint32)
            owner = np.repeat(np.arange(len(ids)), runs)
            order = np.lexsort((ids[owner], h))  # the same set may come from several blocks
            h, owner = h[order], owner[order]
            new = np.concatenate([[True], h[1:] != h[:-1]])
            other = new | np.concatenate([[True], ids[owner[1:]] != ids[owner[:-1]]])
            group = np.cumsum(new) - 1
            held = np.bincount(group[other])[group]
            h, owner, held = h[other], owner[other], held[other]
            shared = held > 1
            alone = np.bincount(owner[~shared], minlength=len(ids))
            seen = np.bincount(owner, minlength=len(ids)) > 0
            h, owner, held = h[shared], owner[shared], held[shared]
            order = np.argsort(owner, kind="stable")
            h, owner, held = h[order], owner[order], held[order]
            out += _by_document(ranges, ids=ids[seen], prefix=prefix[seen], alone=alone[seen].astype(np.uint32),
                                runs=np.bincount(owner, minlength=len(ids))[seen].astype(np.uint32),
                                _h=h | (np.uint64(table["part"][0].as_py()) << np.uint64(48)),
                                _held=np.minimum(held, 65535).astype(np.uint16))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    def choose(table: pa.Table) -> pa.Table:
        """The lists to follow: each set's rarest shared shingles, as far as the
        prefix reaches beyond those that it has alone."""
        keys, key_ids, lists = [], [], []
        for r in table.to_pylist():
            if r["runs"] is None:
                keys.append(np.frombuffer(r["keys"], np.uint64))
                key_ids.append(np.frombuffer(r["ids"], np.int64))
            else:
                lists.append(r)
        if lists:
            get = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in lists])
            ids, at = np.unique(get("ids", np.int64), return_inverse=True)
            left = np.zeros(len(ids), np.int64)
            left[at] = get("prefix", np.uint32)
            np.subtract.at(left, at, get("alone", np.uint32).astype(np.int64))
            owner = np.repeat(at, get("runs", np.uint32))
            h, held = get("keys", np.uint64), get("held", np.uint16)
            keep = left[owner] > 0
            h, held, owner = h[keep], held[keep], owner[keep]
            order = np.lexsort((h, held, owner))
            h, owner = h[order], owner[order]
            own = np.bincount(owner, minlength=len(ids))
            place = np.arange(len(h)) - (np.cumsum(own) - own)[owner]
            keys.append(h[place < left[owner]])
            key_ids.append(ids[owner[place < left[owner]]])
        flat = lambda parts, kind: np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)
        return pa.table({"key": flat(keys, np.int64), "set_id": flat(key_ids, np.int64)})

    (docs.mapInArrow(post, _DDL).groupBy("part").applyInArrow(count, _DDL)
     .groupBy("part").applyInArrow(choose, "key long, set_id long").write.parquet(f"{folder}/lists"))
    lists = spark.read.parquet(f"{folder}/lists")
    heads = lists.groupBy("key").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last")
    meets = (lists.join(heads, "key").where("set_id > head")
             .select(F.col("head").alias("src"), F.col("set_id").alias("dst")).distinct())
    meets.write.parquet(f"{folder}/meets")
    meets = spark.read.parquet(f"{folder}/meets")
    met = meets.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    clusters = connected_components(met, meets)

    _compare(docs, clusters, profiles, words, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = links.where("root != set_id").select(F.col("root").alias("src"), F.col("set_id").alias("dst"))
    classes = (connected_components(joined.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), joined)
               .select(F.col("id").alias("set_id"), "component"))

    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    partners = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    sets = (sets.join(classes, "set_id", "left").join(partners, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    least = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    sets = sets.join(least, "component").select(
        "set_id", "component_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(sets, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


_FIELDS = ("low", "high", "ids", "prefix", "runs", "alone", "keys", "held")
_SCHEMA = pa.schema([("part", pa.int64()), *((f, pa.binary()) for f in _FIELDS)])
_DDL = "part long, " + ", ".join(f"{f} binary" for f in _FIELDS)


def _row(part: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()),
         *(pa.array([np.ascontiguousarray(arrays[f]).tobytes() if f in arrays else None], pa.binary()) for f in _FIELDS)],
        schema=_SCHEMA)


def _by_document(ranges: int, _h: np.ndarray | None = None, _held: np.ndarray | None = None,
                 **arrays: np.ndarray) -> list[pa.RecordBatch]:
    """The rows of packed arrays, dealt by set id; `_h` and `_held` have as many
    values per row as `runs` says."""
    part = mix(arrays["ids"].view(np.uint64)) % np.uint64(ranges)
    out = []
    for p in np.unique(part).tolist():
        rows = part == p
        own = {f: a[rows] for f, a in arrays.items()}
        if _h is not None:
            values = np.repeat(rows, arrays["runs"])
            own |= {"keys": _h[values], "held": _held[values]}
        out.append(_row(int(p), **own))
    return out


def _compare(docs: DataFrame, clusters: DataFrame, profiles: DataFrame, words: int,
             similarity: tuple[int, int]) -> DataFrame:
    """Exact links within clusters: (set_id, root, partners) with one root per
    linked group of a block pair and the documents that a set links with there.

    A cluster's sets are dealt into blocks, and every pair of blocks is one unit
    of work, so no cluster is too large for a task."""
    num, den = similarity
    spark = docs.sparkSession

    def identify(batches):
        hasher, seen = SpanHasher(), set()
        for batch in batches:
            for first, _, _, size, ids in _sets_of(batch, words, hasher):
                rows = [i for i, x in enumerate(ids.tolist()) if size[i] and not (x in seen or seen.add(x))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), batch.column("text").slice(first, len(size)).take(pa.array(rows, pa.int64()))],
                    ["set_id", "text"])

    copies = profiles.groupBy("set_id").agg(F.count("*").alias("copies"))
    units = (clusters.withColumnRenamed("id", "set_id").join(copies, "set_id")
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")))
    folder = run_folder(spark, "clusters")
    units.write.parquet(folder)
    units = spark.read.parquet(folder)
    n = units.count()
    tasks = max(1, n // BLOCK)
    if n <= BROADCAST_IDS:
        units = F.broadcast(units)
    texts = docs.mapInArrow(identify, "set_id long, text string").join(units, "set_id").dropDuplicates(["set_id"])
    work = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other"))
            .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                        .otherwise(F.xxhash64("component", "a", "b"))))

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        component, a, b = (table[c].to_numpy() for c in ("component", "a", "b"))
        order = np.lexsort((b, a, component))
        table = table.take(pa.array(order))
        new = np.any([np.diff(x[order]) != 0 for x in (component, a, b)], axis=0)
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(order)]])
        hasher, out = SpanHasher(), []
        for lo, hi in zip(edges[:-1], edges[1:]):
            unit = table.slice(lo, hi - lo)
            out.append(_linked(unit, words, num, den, hasher))
        return pa.concat_tables(out)

    return (work.select("task", "component", "a", "b", "block", "set_id", "copies", "text")
            .groupBy("task").applyInArrow(links, "set_id long, root long, partners long"))


def _linked(unit: pa.Table, words: int, num: int, den: int, hasher: SpanHasher) -> pa.Table:
    """All links among the sets of one unit, counted as matrix products over the
    shingles that at least two of them share."""
    n = unit.num_rows
    ids, copies, block = (unit[c].to_numpy() for c in ("set_id", "copies", "block"))
    hashes, owners, size = [], [], np.zeros(n, np.int64)
    for first, end, data, offsets in text_blocks(unit["text"].combine_chunks()):
        starts, ends, row = word_spans(data, offsets)
        h, owner = shingle_sets(hasher.load(data).of(starts, ends), row, end - first, words)
        hashes.append(h)
        owners.append(owner + first)
        size[first:end] = np.bincount(owner, minlength=end - first)
    h, owner = np.concatenate(hashes), np.concatenate(owners)
    _, column, held = np.unique(h, return_inverse=True, return_counts=True)
    column, owner = column[held[column] > 1], owner[held[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, 16_000_000 // n)
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        grid = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        grid[owner[lo:hi], column[lo:hi] - start] = 1
        shared += grid @ grid.T
    shared = shared.astype(np.int64)
    linked = den * shared >= num * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, False)
    # Pairs within one block belong to the unit of that block with itself.
    if unit["a"][0].as_py() != unit["b"][0].as_py():
        counted = linked & (block[:, None] != block[None, :])
    else:
        counted = linked
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        if (least == root).all():
            break
        root = least
    return pa.table({"set_id": ids, "root": ids[root], "partners": counted @ copies})
