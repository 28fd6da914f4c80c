"""Vectorised views of text columns: words and their hashes for whole Arrow
batches at once, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters; bytes of other characters count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_blocks(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for consecutive rows of at most
    `most_bytes` together, or one longer row. Missing texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else [0]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are no separators."""
    inside = ~separator[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begin[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a block of bytes, A-Z lower-cased.

    With s(i) the sum of value(byte j) · r^j over j < i, a span's hash is
    (s(end) − s(start)) / r^start: one pass over the bytes serves all spans.
    """

    R = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.R))[LOWER]
        self.powers = self.inverses = np.ones(0, np.uint64)

    def load(self, data: np.ndarray) -> SpanHasher:
        if len(self.powers) < len(data) + 1:
            n = max(len(data) + 1, 1 << 16)
            self.powers, self.inverses = np.ones(n, np.uint64), np.ones(n, np.uint64)
            for table, r in ((self.powers, self.R), (self.inverses, pow(self.R, -1, 1 << 64))):
                table[1:] = r
                np.cumprod(table, out=table)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def shingle_sets(hashes: np.ndarray, row: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct k-word shingles of every row, as hashes sorted by (row,
    hash), and their rows. A row of fewer words has one shingle, all its words."""
    step = np.uint64(0xD6E8FEB86659FD93)
    counts = np.bincount(row, minlength=rows)
    firsts = np.cumsum(counts) - counts
    found, owners = [], []
    for length in range(1, k + 1):
        if length == k:
            at = np.flatnonzero(row[:len(row) - k + 1] == row[k - 1:]) if len(row) >= k else np.zeros(0, np.int64)
        else:
            at = firsts[counts == length]
        h = np.full(len(at), length, np.uint64)
        for j in range(length):
            h = mix(h * step + hashes[at + j])
        found.append(h)
        owners.append(row[at])
    h, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], owner[new]
