"""A quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.boosted_trees import fit_trees
from orchard.llm.labels import held_out, training_labels
from orchard.llm.text_blocks import NOT_LETTER, SpanHasher, text_blocks, word_spans

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32,), "line": (10, 13),
          "stop": b".,;:", "call": b"!?", "frame": b"|<>{}[]()=/\\_~^", "symbol": b"#$%&*@+", "quote": b"'\"`-",
          "other": range(128, 256)}
_CLASS = np.full(256, len(_KINDS), np.int64)
for _i, _members in enumerate(_KINDS.values()):
    _CLASS[list(_members)] = _i

#: The features of a text, in the order of `text_statistics`.
FEATURES = ("log_bytes", "log_words", *(f"share_{k}" for k in (*_KINDS, "rest")), "word_length", "longest_word",
            "distinct_words", "repeated_neighbours", "unclean_words", "all_capital_words")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty or missing text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    hasher = SpanHasher()
    for first, end, data, offsets in text_blocks(texts):
        n, size = end - first, np.diff(offsets)
        row_of = np.repeat(np.arange(n) * (len(_KINDS) + 1), size)
        kinds = np.bincount(row_of + _CLASS[data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
        starts, ends, row = word_spans(data, offsets)
        words = np.bincount(row, minlength=n)
        some = np.maximum(words, 1)
        mean = lambda per_word: np.bincount(row, weights=per_word, minlength=n) / some
        h = hasher.load(data).of(starts, ends)
        order = np.lexsort((h, row))
        new = np.ones(len(h), bool)
        new[1:] = (np.diff(h[order]) != 0) | (np.diff(row[order]) != 0)
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
        marks = np.concatenate([[0], np.cumsum(NOT_LETTER[data])])
        capitals = np.concatenate([[0], np.cumsum(_CLASS[data] == 0)])
        small = np.concatenate([[0], np.cumsum(_CLASS[data] == 1)])
        longest = np.zeros(n)
        np.maximum.at(longest, row, ends - starts)
        out[first:end] = np.column_stack([
            np.log1p(size), np.log1p(words), kinds / np.maximum(size, 1)[:, None], mean(ends - starts), np.log1p(longest),
            np.bincount(row[order], weights=new, minlength=n) / some, mean(again), mean(marks[ends] - marks[starts] > 1),
            mean((capitals[ends] - capitals[starts] > 1) & (small[ends] == small[starts]))])
    return out


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> DataFrame:
    """doc_id, held_out and ``score``, the probability that a document's label is
    1, for every row, from its whole text alone.

    The trees learn from at most ``sample`` labelled documents outside the
    held-out fifth, whose statistics (a row of numbers each) fit on the driver.
    Without labels every score is one half. Missing and empty texts are scored
    like any other; repeated rows keep a score each.
    """
    known = training_labels(labels, label, sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))], ["label", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
            .mapInArrow(measure, "label int, x array<double>").toArrow())
    x = np.array(rows["x"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    trees = fit_trees(x, rows["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(trees.score(text_statistics(batch["text"])))],
                ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double")
