"""Fill-in-the-middle training texts, cut between lines.

Two random cuts part a text into prefix, middle and suffix, and the middle moves
to the end behind marks. A cut is drawn as a number of lines but needed in code
points. An indexable skip list over the lines of many texts answers that: each
link of each lane knows how many lines and how many code points it passes, and a
walk down the lanes adds them up until it stands at the cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from orchard.llm.text_blocks import mix, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One in so many nodes of a lane also stands in the lane above.
RISE = np.uint64(8)


class SkipList:
    """Units of given sizes, found by their rank."""

    def __init__(self, sizes: np.ndarray) -> None:
        units, below = np.ones(len(sizes), np.int64), None
        self.lanes = []
        while True:
            # The end closes every lane; no link leads on from it.
            self.lanes.append((np.append(units, np.iinfo(np.int64).max >> 1), np.append(sizes, 0), below))
            towers = mix(np.arange(len(units), dtype=np.uint64) + np.uint64(len(self.lanes) << 40)) % RISE == 0
            towers[:1] = True
            if len(units) <= RISE or towers.all():
                return
            at = np.flatnonzero(towers)
            below = np.append(at, len(units))
            units, sizes = np.add.reduceat(units, at), np.add.reduceat(sizes, at)

    def size_before(self, ranks: np.ndarray) -> np.ndarray:
        """The total size of the units before each rank."""
        node, passed, total = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for units, sizes, below in reversed(self.lanes):
            walking = np.arange(len(ranks))
            while len(walking):
                walking = walking[passed[walking] + units[node[walking]] <= ranks[walking]]
                passed[walking] += units[node[walking]]
                total[walking] += sizes[node[walking]]
                node[walking] += 1
            if below is not None:
                node = below[node]
        return total


def line_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines per text, and the code points before each of two cuts. A text of n
    lines is cut before line ``first`` and line ``second`` modulo n + 1."""
    counts, cuts = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64)
    for lo, hi, data, offsets in text_blocks(texts):
        ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:])
        ends = ends[ends > 0]
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        lines = SkipList(np.diff(points[ends], prepend=0))
        before = np.searchsorted(ends, offsets, "right")
        n = counts[lo:hi] = np.diff(before)
        for cut, drawn in zip(cuts, (first, second)):
            cut[lo:hi] = lines.size_before(before[:-1] + drawn[lo:hi] % (n + 1)) - points[offsets[:-1]]
    return counts, cuts.min(axis=0), cuts.max(axis=0)


@arrow_udf(StructType([StructField(c, LongType()) for c in ("n", "first", "last")]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = line_cuts(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(c) for c in found], ["n", "first", "last"])


def move_middles(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every document with its middle moved to the end: doc_id, ``n`` lines,
    ``form``, ``prefix_chars`` and ``middle_chars`` in code points, and ``output``.

    ``rate`` percent of the documents are transformed; of these, ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle), others ``psm``. The
    rest, empty or missing texts, and texts that hold a mark themselves stay as
    they are: form ``plain``, without lengths. All choices follow from the seed and
    doc_id alone, so rows with equal or missing ids are cut by equal draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    cut = docs.select("doc_id", text.alias("text"), _cuts(text, draws[0], draws[1]).alias("cuts"),
                      *[d.alias(f"draw{i}") for i, d in enumerate(draws)])
    first, last = F.col("cuts.first").cast("int"), F.col("cuts.last").cast("int")
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= rate), "plain")
            .when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm"))
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, last - first)
    suffix = F.substring("text", last + 1, F.char_length("text"))
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cuts.n").alias("n"), "form",
        F.when(F.col("form") != "plain", F.col("cuts.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cuts.last") - F.col("cuts.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text as it was before its middle moved."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
            .otherwise(F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1)))))
