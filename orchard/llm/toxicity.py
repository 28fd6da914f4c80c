"""Toxicity scores that see through disguised spelling.

A word such as 1d10t, s t u p i d or looooser is taken as the noisy form of a
plain one. Its characters open a lattice of readings (digits and symbols stand
for letters, separators for nothing, a repetition for one or two letters), and
the Viterbi path under a character language model of the corpus restores the
word. Scores then rest on words and word beginnings, plain and restored, that
labelled toxic documents hold much more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.labels import held_out, training_labels
from orchard.llm.text_blocks import LOWER, NOT_LETTER, SpanHasher, mix, text_blocks, word_spans
from orchard.session import run_folder

#: Letters that a digit or symbol can stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Characters in a row, each a word, from which on they may be spaced-out words.
SPACED = 3
#: Lengths of the word beginnings that count besides whole words.
BEGINNINGS = (4, 5, 6)
#: Evidence above this counts as strong.
STRONG = 1.5
SUMMARY = 5

_BYTES = np.arange(256)
_LETTER = np.array([97 <= b <= 122 for b in LOWER])
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_DISGUISE = np.isin(_BYTES, [ord(c) for c in DISGUISES])
_JOINT = np.isin(_BYTES, [ord(c) for c in ".-_*"])
_CLOSING = np.isin(_BYTES, [ord(c) for c in ".,;:!?)\"'"])
#: 0 for what parts words, 1 to 26 for letters, 27 for bytes of other scripts.
_CODE = np.where(_LETTER, LOWER.astype(int) - 96, np.where(_BYTES > 127, 27, 0))


def count_characters(texts: pa.Array) -> np.ndarray:
    """How often each three-character sequence occurs within a text."""
    total = np.zeros(28 ** 3, np.int64)
    for _, _, data, offsets in text_blocks(texts):
        code = _CODE[data]
        triples = code[:-2] * 784 + code[1:-1] * 28 + code[2:]
        inside = np.ones(len(triples), bool)
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        inside[edge[edge <= len(triples)] - 1] = False
        inside[np.maximum(edge - 2, 0)[edge >= 2]] = False
        total += np.bincount(triples[inside], minlength=28 ** 3)
    return total


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a character after two others; sparse contexts lean on
    the one before."""
    c = counts.reshape(28, 28, 28).astype(float)
    pairs = c.sum(axis=0)
    after_one = (pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 14)
    return np.log((c + 5 * after_one[None]) / (c.sum(axis=2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain letters behind a disguised word. In a `spaced` run of
    characters a word may end after each of them."""
    paths, i = {(0, 0): (0.0, None)}, 0
    word = word.lower()
    while i < len(word):
        j = i
        while j < len(word) and word[j] == word[i]:
            j += 1
        letters = word[i] if "a" <= word[i] <= "z" else DISGUISES.get(word[i], "")
        readings = [x * n for x in letters for n in range(1, min(j - i, 2) + 1)] or [""]
        if spaced:
            readings += [f"{x} {x}" for x in letters if j - i > 1]
            readings += [f"{x} " for x in readings if j < len(word)]
        steps: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, before) in paths.items():
            for reading in readings:
                state, total = (a, b), score
                for x in reading:
                    code = 0 if x == " " else ord(x) - 96
                    total += model[state[0], state[1], code]
                    state = (state[1], code)
                if state not in steps or total > steps[state][0]:
                    steps[state] = (total, (before, reading))
        paths, i = steps, j
    path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda p: p[0])[1]
    plain = []
    while path:
        path, reading = path
        plain.append(reading)
    return "".join(reversed(plain))


class Reader:
    """The features of texts: hashes of distinct words and word beginnings, as
    written and as restored."""

    def __init__(self, model: np.ndarray) -> None:
        self.model, self.hasher, self.restored = model, SpanHasher(), {}

    def read(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, features, rows) per block, with repetitions."""
        for first, end, data, offsets in text_blocks(texts):
            own = self._features(data, offsets)
            plain = self._plain(data, offsets, end - first)
            more = [self._features(d, o) for _, _, d, o in text_blocks(pa.array(plain, pa.large_string()), 1 << 60)] \
                if any(plain) else []
            yield first, end, *(np.concatenate(x) for x in zip(own, *more))

    def _features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, row = word_spans(data, offsets, NOT_LETTER)
        self.hasher.load(data)
        hashes, rows = [self.hasher.of(starts, ends)], [row]
        for n in BEGINNINGS:
            long = ends - starts > n
            hashes.append(mix(self.hasher.of(starts[long], starts[long] + n) + np.uint64(n)))
            rows.append(row[long])
        return np.concatenate(hashes), np.concatenate(rows)

    def _plain(self, data: np.ndarray, offsets: np.ndarray, rows: int) -> list[str]:
        """Each text's restored words, found where a lattice has more than one
        path."""
        starts, ends, row = word_spans(data, offsets)
        letter, low = _LETTER[data], LOWER[data]
        odd = np.zeros(len(data), bool)
        odd[:-1] |= _DISGUISE[data[:-1]] & letter[1:]
        odd[1:] |= _DIGIT[data[1:]] & letter[:-1]
        odd[2:] |= letter[2:] & (low[2:] == low[1:-1]) & (low[2:] == low[:-2])
        odd[4:] |= letter[4:] & _JOINT[data[3:-1]] & letter[2:-2] & _JOINT[data[1:-3]] & letter[:-4]
        marks = np.concatenate([[0], np.cumsum(odd)])
        out: list[list[str]] = [[] for _ in range(rows)]
        raw = data.tobytes()

        def add(r: int, word: str, spaced: bool = False) -> None:
            if (word, spaced) not in self.restored:
                if len(self.restored) > 200_000:
                    self.restored.clear()
                self.restored[word, spaced] = restore(word, self.model, spaced)
            out[r].append(self.restored[word, spaced])

        for w in np.flatnonzero(marks[ends] > marks[starts]).tolist():
            add(row[w], raw[starts[w]:ends[w]].decode())
        # Runs of single characters within a text, punctuation aside; those
        # without a letter are numbers.
        single = (_LETTER | _DISGUISE)[data[starts]] & (
            (ends - starts == 1) | (ends - starts == 2) & _CLOSING[data[ends - 1]])
        letters = np.concatenate([[0], np.cumsum(_LETTER[data[starts]])])
        change = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(single, row, -1), [-1]])))
        for a, b in zip(change[:-1].tolist(), change[1:].tolist()):
            if b - a >= SPACED and single[a] and letters[b] > letters[a]:
                add(row[a], "".join(map(chr, data[starts[a:b]])), spaced=True)
        return [" ".join(words) for words in out]


def evidence(toxic: np.ndarray, other: np.ndarray, all_toxic: np.ndarray | int, all_other: np.ndarray | int) -> np.ndarray:
    """How much a feature speaks for toxicity: a cautious log ratio of its shares
    in toxic and in other documents."""
    return (np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((other + 0.5) / (all_other + 1))
            - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)))


class Logistic:
    """Logistic regression by Newton steps on standardised features, with a
    weak pull towards equal odds; few enough numbers for few labels."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.mean, self.spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (0.0, 1.0)
        self.weights = np.zeros(x.shape[1] + 1)
        for _ in range(30 if len(x) else 0):
            design, p = self._design(x), self.score(x)
            slope = design.T @ (y - p) - self.weights
            curve = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(self.weights))
            self.weights = self.weights + np.linalg.solve(curve, slope)

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.mean) / self.spread])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(x) @ self.weights, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 20_000,
                   most_features: int = 100_000, row_id: str = "doc_id") -> DataFrame:
    """doc_id, held_out and ``score``, the probability that a document is toxic,
    for every row, from its whole text alone.

    The character model counts all texts of ``docs``. The features' evidence and
    its translation into a probability are learned from at most ``sample``
    labelled documents outside the held-out fifth; the ``most_features`` most
    frequent features of toxic documents are kept. A document in the sample
    never counts as evidence about itself. Without labels every score is one
    half. Missing and empty texts are scored like any other; repeated rows keep
    a score each. The result's doc_id is the column ``row_id``, which can tell
    apart rows whose ids are missing or repeated.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "toxicity")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count_characters(b["text"]) for b in batches), np.zeros(28 ** 3, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["triple", "seen"])

    counts = np.zeros(28 ** 3, np.int64)
    for r in (docs.select("text").mapInArrow(count, "triple long, seen long")
              .groupBy("triple").agg(F.sum("seen").alias("seen")).collect()):
        counts[r["triple"]] = r["seen"]
    model = character_model(counts)

    known = training_labels(labels, label, sample)
    docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text").write.parquet(f"{folder}/sample")
    learned = spark.read.parquet(f"{folder}/sample")

    def tally(only: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader(model)
            for batch in batches:
                for _, _, h, row in reader.read(batch["text"]):
                    if only is not None:
                        wanted = np.isin(h, only)
                        h, row = h[wanted], row[wanted]
                    order = np.lexsort((row, h))
                    h, row = h[order], row[order]
                    new = np.ones(len(h), bool)
                    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
                    features, seen = np.unique(h[new], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(seen)], ["feature", "seen"])
        return run

    def tallied(value: int, only: np.ndarray | None) -> DataFrame:
        return (learned.where(F.col("label") == value).select("text").mapInArrow(tally(only), "feature long, seen long")
                .groupBy("feature").agg(F.sum("seen").alias("seen")))

    rows = tallied(1, None).where("seen > 1").orderBy(F.desc("seen"), "feature").limit(most_features).toArrow()
    features = rows["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    features, toxic = features[order], rows["seen"].to_numpy()[order]
    other = np.zeros(len(features), np.int64)
    rows = tallied(0, features).toArrow()
    other[np.searchsorted(features, rows["feature"].to_numpy().view(np.uint64))] = rows["seen"].to_numpy()
    sizes = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    telling = evidence(toxic, other, n_toxic, n_other) > 0
    features, toxic, other = features[telling], toxic[telling], other[telling]

    def summarise(reader: Reader, texts: pa.Array, own: np.ndarray | None = None) -> np.ndarray:
        """Per text: the strongest evidence, all of it, how many features speak
        for toxicity, how many do so strongly, and how many were read. `own` are
        the texts' labels where they were counted themselves."""
        out = np.zeros((len(texts), SUMMARY))
        for first, end, h, row in reader.read(texts):
            out[first:end, 4] = np.bincount(row, minlength=end - first)
            if not len(features):
                continue
            at = np.minimum(np.searchsorted(features, h), len(features) - 1)
            hit = features[at] == h
            pairs = np.unique(at[hit] * (end - first) + row[hit])
            at, row = np.divmod(pairs, end - first)
            is_toxic = own[first:end][row] if own is not None else 0
            is_other = 1 - is_toxic if own is not None else 0
            weight = np.maximum(0, evidence(toxic[at] - is_toxic, other[at] - is_other, n_toxic - is_toxic, n_other - is_other))
            np.maximum.at(out[first:end, 0], row, weight)
            out[first:end, 1] = np.bincount(row, weights=weight, minlength=end - first)
            out[first:end, 2] = np.bincount(row, weights=weight > 0, minlength=end - first)
            out[first:end, 3] = np.bincount(row, weights=weight > STRONG, minlength=end - first)
        out[:, 1:] = np.log1p(out[:, 1:])
        return out

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            x = summarise(reader, batch["text"], batch["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    rows = learned.mapInArrow(measure, "label int, x array<double>").toArrow()
    odds = Logistic(np.array(rows["x"].combine_chunks().flatten()).reshape(-1, SUMMARY),
                    rows["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(odds.score(summarise(reader, batch["text"])))],
                ["doc_id", "held_out", "score"])

    kind = docs.schema[row_id].dataType.simpleString()
    return docs.select(F.col(row_id).alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double")
