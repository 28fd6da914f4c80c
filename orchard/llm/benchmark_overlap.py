"""Benchmark items inside documents, also where characters were changed.

A random walk reads a text from some character on: at each step it notes the
character it stands at and stays or moves on, as a random table for that step and
character says. Walks over two texts that differ by an edit soon fall back into
step, so few edits change few of the notes. A key is a sample of a walk's notes, and
an item and a document meet where they have a key in common. Walks start at every
character and are taken with several tables; how long they are follows from an
item's length and the edits accepted.

Candidates pass a bit-parallel edit distance over a piece of the item, many at a
time. The rest are checked with the exact edit distance between the item and the
best-fitting stretch of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_blocks import LOWER, text_blocks

#: Bytes of items looked for in one pass over the documents; more take further passes.
BYTES_PER_PASS = 2_000_000
#: Items of fewer bytes are found as exact phrases only.
SPAN = 12
#: Random walks from every character, with tables of their own.
WALKS = 2
#: Steps of the shortest and the longest walk, and between one length and the next.
SHORTEST, LONGEST, STRIDE = 10, 32, 4
#: Unedited walks that an item should have on average for each table.
WHOLE_WALKS = 1.1
#: Share of a walk's notes that its key samples.
SAMPLED = 2 / 3
#: Bytes of an item that the first distance covers, and the step between pieces.
PIECE, STEP = 64, 32
#: How much denser than in the whole item edits may lie in the piece around a hit.
DENSER = 1.7
#: Windows and candidates handled together, so that they stay in the cache.
CHUNK = 1 << 15
#: From here on (Thai, and later Chinese and Japanese) words are written without spaces.
UNSPACED = "฀"

#: Everything in ASCII but letters and digits; bytes of other characters count as letters.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ODD, _SCRAMBLE = np.uint64(0x9E3779B97F4A7C15), np.uint32(0x9E3779B1)


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of texts in lower case, with one space for whatever
    lies between letters and digits."""
    apart = _SEPARATOR[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(apart[1:] & apart[:-1])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(apart, np.uint8(32), LOWER[data])[keep], kept[offsets]


def walk_steps(length: int, most_edits: float) -> int:
    """How many steps walks take over items of `length` bytes. A walk covers half
    as many bytes; the longer it is, the fewer unlike texts it finds, and the more
    often an edit lies within it."""
    if most_edits <= 0:
        return LONGEST
    spared = math.log((int(length * most_edits) + 1) / WHOLE_WALKS) / -math.log(1 - min(most_edits, 0.99))
    return SHORTEST + min(LONGEST - SHORTEST, max(0, int(2 * spared) - SHORTEST)) // STRIDE * STRIDE


def walk_keys(codes: np.ndarray, walk: int, lengths: set[int],
              reach: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each length the key of the walk from every character. A walk is its
    first step and the walk of one step less from where that leads, so all of them
    are built together, from the last step back. ``reach``, one longer than the
    codes, takes how many characters each walk has read."""
    tables = np.random.default_rng(walk)
    # One bit for each step and character: whether the walk moves on.
    moves, sampled = tables.integers(0, 1 << 32, 32, np.uint32).take(codes), tables.random(32) < SAMPLED
    notes, keys, apart, on = codes.astype(np.uint32), np.zeros(len(codes) + 1, np.uint32), np.empty_like(moves), np.empty_like(moves)
    notes += np.uint32(1)
    here, ahead = keys[:-1], keys[1:]
    for step in range(max(lengths, default=0)):
        np.left_shift(moves, np.uint32(step), out=on)
        np.right_shift(on.view(np.int32), 31, out=on.view(np.int32))
        np.bitwise_xor(here, ahead, out=apart)
        np.bitwise_and(apart, on, out=apart)
        np.bitwise_xor(here, apart, out=here)
        if reach is not None:
            reach[:-1] = np.where(on, reach[1:] + 1, np.maximum(reach[:-1], 1))
        if sampled[step]:
            np.bitwise_xor(here, notes, out=here)
            np.multiply(here, _SCRAMBLE, out=here)
        if step + 1 in lengths:
            yield step + 1, here


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is much faster here than hashing."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def _mask(places: tuple[int, ...] | range) -> np.uint64:
    return np.uint64(sum(31 << 5 * p for p in places))


def windows(data: np.ndarray) -> np.ndarray:
    """The window that begins at each byte, five bits a byte; blanks follow the
    last."""
    one = np.concatenate([data & np.uint8(31), np.zeros(SPAN, np.uint8)]).astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(5)
    four = two[:-2] | two[2:] << np.uint64(10)
    eight = four[:-4] | four[4:] << np.uint64(20)
    return (eight[:len(data)] | four[8:8 + len(data)] << np.uint64(40))


class Keys:
    """The places of items where a key occurs."""

    def __init__(self, keys: np.ndarray, at: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.at = keys[order], at[order]
        bits = min(23, max(16, len(keys).bit_length() + 6))
        self.shift = keys.dtype.type(keys.dtype.itemsize * 8 - bits)
        self.known = np.zeros(1 << bits, bool)
        self.known[keys >> self.shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a key's number and a place in the items."""
        some = np.flatnonzero(self.known.take((keys >> self.shift).astype(np.int64)))
        keys = keys[some]
        lo = np.searchsorted(self.keys, keys)
        same = self.keys[np.minimum(lo, len(self.keys) - 1)] == keys
        some, lo = some[same], lo[same]
        each = np.searchsorted(self.keys, keys[same], "right") - lo
        entry = np.arange(each.sum()) + np.repeat(lo - (np.cumsum(each) - each), each)
        return np.repeat(some, each), self.at[entry]


def piece_distances(masks: np.ndarray, piece: np.ndarray, length: np.ndarray, data: np.ndarray, starts: np.ndarray,
                    steps: int) -> np.ndarray:
    """Least edit distance between each piece and any stretch of the `steps`
    bytes from its start on. `masks` has a row per piece: for each five-bit
    code, the places where the piece has it."""
    one, top = np.uint64(1), (length - 1).astype(np.uint64)
    up, down = np.full(len(starts), ~np.uint64(0)), np.zeros(len(starts), np.uint64)
    score = length.astype(np.int64)
    least = score.copy()
    table, row = masks.ravel(), piece * 32
    for step in range(steps):
        same = table.take(row + (data.take(starts + step, mode="clip") & 31))
        flat = (((same & up) + up) ^ up) | same
        right_up, right_down = down | ~(flat | up), up & flat
        score += (right_up >> top & one).view(np.int64) - (right_down >> top & one).view(np.int64)
        np.minimum(least, score, out=least)
        right_up, right_down, same = right_up << one, right_down << one, same | down
        up, down = right_down | ~(same | right_up), right_up & same
    return least


def holds_phrase(text: str, phrase: str) -> bool:
    """Whether a text has the phrase as words of its own; in scripts without
    spaces, anywhere."""
    at = text.find(phrase)
    while at >= 0:
        edges = ((text[at - 1:at], phrase[0]), (phrase[-1], text[at + len(phrase):at + len(phrase) + 1]))
        if not any(a.strip() and b.strip() and max(a, b) < UNSPACED for a, b in edges):
            return True
        at = text.find(phrase, at + 1)
    return False


def best_fit(item: str, text: str) -> int:
    """Least edit distance between an item and any stretch of a text (Myers'
    bit-parallel form of the dynamic programme)."""
    if item in text:
        return 0
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    whole, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = whole, 0, len(item)
    least = score
    for same in [masks.get(c, 0) for c in text]:
        flat = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (~(flat | up) & whole), up & flat
        score += bool(right_up & top) - bool(right_down & top)
        if score < least:
            least = score
        right_up, right_down = right_up << 1 & whole, right_down << 1 & whole
        up, down = right_down | (~((same | down) | right_up) & whole), right_up & (same | down)
    return least


def find_items(docs: DataFrame, items: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, ``edits``,
    the edit distance in characters, and ``similarity``, one less the edits'
    share of the item.

    Texts count as their letters and digits, A-Z in lower case, with single
    spaces for all between. An item is found where at most ``most_edits`` of its
    characters must be edited. With a tenth or a fifth of the characters replaced,
    inserted or lost at random places, more than nine tenths of the items are found
    at any length, and nearly all from 60 characters on. Items shorter than
    ``SPAN`` bytes are found as exact phrases. Missing texts and items without a letter or digit
    are left out. Repeated documents and items keep rows of their own.
    """
    found = None
    known = items.where(F.col("text").isNotNull()).select("item_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // BYTES_PER_PASS))
    for part in range(passes):
        # A part of the items, of a size that every task can hold.
        own = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        more = _find(docs, own, items.schema["item_id"].dataType.simpleString(), most_edits)
        found = more if found is None else found.unionByName(more)
    return found


class Items:
    """Items ready to be looked for in blocks of plain text."""

    def __init__(self, texts: list[str], most_edits: float) -> None:
        self.texts = texts
        raw = [t.encode() for t in texts]
        self.size = np.array([len(r) for r in raw], np.int64)
        self.base = np.cumsum(self.size) - self.size
        self.exact = self.size < SPAN
        letters = np.array([max(1, len(t)) for t in texts], np.int64)
        #: Bytes that the accepted edits can touch.
        widest = np.array([max((len(c.encode()) for c in set(t)), default=1) for t in texts], np.int64)
        self.reach = (np.floor(most_edits * letters) * widest).astype(np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        self.owner = np.repeat(np.arange(len(raw)), self.size)
        self.offset = np.arange(len(data)) - self.base[self.owner]
        # Exact phrases by their size, and walks by table and length.
        found, self.phrases = windows(data), {}
        for n in set(self.size[self.exact & (self.size > 0)].tolist()):
            at = self.base[self.size == n]
            self.phrases[_mask(range(n))] = Keys((found[at] & _mask(range(n))) * _ODD, at)
        steps = np.array([0 if short else walk_steps(n, most_edits) for n, short in zip(self.size.tolist(), self.exact)], np.int64)
        self.lengths, self.walks = set(steps[steps > 0].tolist()), {}
        steps, left = steps[self.owner], self.size[self.owner] - self.offset
        for walk in range(WALKS):
            reach = np.zeros(len(data) + 1, np.uint8)
            for length, keys in walk_keys(data & 31, walk, self.lengths, reach):
                at = np.flatnonzero((steps == length) & (reach[:-1] <= left))
                self.walks[walk, length] = Keys(keys[at], at)
        # Overlapping pieces of each item, then what whole pieces leave over;
        # and where each piece has which character.
        self.pieces = np.maximum(1, -(-(self.size - PIECE) // STEP) + 1)
        self.first = np.cumsum(self.pieces + 1) - self.pieces - 1
        owner = np.repeat(np.arange(len(raw)), self.pieces + 1)
        number, size = np.arange(len(owner)) - self.first[owner], self.size[owner]
        rest = number == self.pieces[owner]
        self.begin = np.where(rest, size // PIECE * PIECE, np.minimum(number * STEP, np.maximum(0, size - PIECE)))
        self.length = np.where(rest, size % PIECE, np.minimum(size, PIECE))
        self.masks = np.zeros((len(owner), 32), np.uint64)
        for j in range(PIECE):
            has = np.flatnonzero(self.length > j)
            code = data[self.base[owner[has]] + self.begin[has] + j] & 31
            self.masks[has, code] |= np.uint64(1 << j)
        self.allowed = np.where(self.size[owner] <= PIECE, self.reach[owner],
                                np.ceil(DENSER * self.reach[owner] * self.length / np.maximum(1, self.size[owner]))).astype(np.int64)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, item, first, last): where in the data an item may begin."""
        codes, hits = data & 31, []
        for lo in range(0, len(data), CHUNK):
            near, found = codes[lo:lo + CHUNK + LONGEST], []
            for walk in range(WALKS if self.lengths else 0):
                found += [self.walks[walk, length].find(keys[:CHUNK]) for length, keys in walk_keys(near, walk, self.lengths)]
            if self.phrases:
                window = windows(near)[:CHUNK]
                found += [known.find((window & mask) * _ODD) for mask, known in self.phrases.items()]
            for place, at in found:
                i = self.owner[at]
                piece = self.first[i] + np.clip((self.offset[at] - (PIECE - SPAN - STEP) // 2) // STEP, 0, self.pieces[i] - 1)
                # The places where a piece may begin, in steps of eight bytes.
                hits.append(distinct(piece << 40 | (place + lo - self.offset[at] + self.begin[piece] + (1 << 32)) >> 3))
        hits = distinct(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
        piece, start = hits >> 40, ((hits & ((1 << 40) - 1)) << 3) - (1 << 32)
        i = np.searchsorted(self.first, piece, "right") - 1
        near = self.exact[i] | (self._distances(data, piece, start, self.allowed[piece] // 2) <= self.allowed[piece])
        piece, start, i = piece[near], start[near], i[near]
        row = np.searchsorted(offsets, np.clip(start + self.length[piece] // 2, 0, len(data) - 1), "right") - 1
        row, i, begin = np.unique(np.column_stack([row, i, (start - self.begin[piece]) >> 5 << 5]), axis=0).T
        # Edits of pieces that do not overlap add up to no more than the item's.
        edits = np.zeros(len(i), np.int64)
        for part in range(int(self.size[i].max(initial=0)) // PIECE + 1):
            whole = self.size[i] // PIECE
            some = np.flatnonzero(~self.exact[i] & (edits <= self.reach[i])
                                  & ((part < whole) | (part == whole) & (self.size[i] % PIECE > 0)))
            own = i[some]
            piece = self.first[own] + np.where(part < whole[some], part * (PIECE // STEP), self.pieces[own])
            edits[some] += self._distances(data, piece, begin[some] + self.begin[piece], self.reach[own] + 32)
        near = edits <= self.reach[i]
        row, i, begin = row[near], i[near], begin[near]
        # Neighbouring begins are one stretch.
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (np.diff(row) != 0) | (np.diff(i) != 0) | (np.diff(begin) > PIECE)
        return np.column_stack([row[new[:-1]], i[new[:-1]], begin[new[:-1]], begin[new[1:]]])

    def _distances(self, data: np.ndarray, piece: np.ndarray, start: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Edits of pieces that begin within `slack` bytes of their start."""
        out = np.zeros(len(piece), np.int64)
        order = np.argsort(slack, kind="stable")
        for lo in range(0, len(piece), CHUNK // 4):
            some = order[lo:lo + CHUNK // 4]
            p, most = piece[some], int(slack[some].max())
            out[some] = piece_distances(self.masks, p, self.length[p], data, start[some] - most, PIECE + 8 + 2 * most)
        return out

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], int]:
        """The least edits by (text, item)."""
        least: dict[tuple[int, int], int] = {}
        raw = data.tobytes()
        for r, i, at, last in self.candidates(data, offsets).tolist():
            if least.get((r, i)) == 0:
                continue
            slack = int(self.reach[i]) + 32
            a, b = max(at - slack, int(offsets[r])), min(last + int(self.size[i]) + slack, int(offsets[r + 1]))
            near = raw[a:b].decode(errors="ignore")
            if self.exact[i]:
                if holds_phrase(near, self.texts[i]):
                    least[r, i] = 0
            else:
                least[r, i] = min(best_fit(self.texts[i], near), least.get((r, i), len(self.texts[i])))
        return least


def _find(docs: DataFrame, items: pa.Table, item_kind: str, most_edits: float) -> DataFrame:
    ids, texts = items["item_id"].combine_chunks(), []
    for first, end, data, offsets in text_blocks(items["text"].combine_chunks(), 1 << 60):
        data, offsets = plain_text(data, offsets)
        raw = data.tobytes()
        texts += [raw[a:b].decode().strip(" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(texts, most_edits)
        for batch in batches:
            rows, which, edits = [], [], []
            for first, _, data, offsets in text_blocks(batch["text"]):
                for (r, i), n in known.search(*plain_text(data, offsets)).items():
                    if n <= most_edits * len(texts[i]):
                        rows.append(first + r), which.append(i), edits.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), ids.take(pa.array(which, pa.int64())),
                 pa.array(edits, pa.int32()),
                 pa.array([1 - n / len(texts[i]) for i, n in zip(which, edits)], pa.float64())],
                ["doc_id", "item_id", "edits", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, item_id {item_kind}, edits int, similarity double")
