"""Token ids in compressed files: static asymmetric numeral systems (rANS).

All files share one table of token frequencies. They are Parquet files whose
rows are blocks of consecutive documents, and a block decodes without any other.
Within a block the ids are dealt to many interleaved lanes, which numpy encodes
and decodes together. Every few hundred thousand ids a block keeps a checkpoint
(the lanes' states, the place in the stream and a checksum), from which decoding
can start, so one block can also be decoded by several tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.text_blocks import WHITE_SPACE, SpanHasher, text_blocks
from orchard.session import run_folder

SCALE_BITS = 20
LANES = 2048
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 19
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


class FrequencyTable:
    """Token counts scaled to a power of two; every counted token keeps at
    least one part."""

    def __init__(self, counts: np.ndarray) -> None:
        whole = 1 << SCALE_BITS
        used = counts > 0
        if used.sum() > whole:
            raise ValueError(f"more than {whole} different tokens")
        share = np.where(used, np.maximum(1, counts * (whole / max(1, counts.sum()))), 0).astype(np.int64)
        while used.any() and (over := int(share.sum()) - whole):
            # Rounding is settled on the most frequent tokens, where it costs least.
            top = np.argsort(-share, kind="stable")[:max(1, min(abs(over), int((share > 1).sum())))]
            share[top] -= np.sign(over) * np.minimum(np.maximum(1, abs(over) // len(top)), np.maximum(1, share[top] // 2))
        self.share = share.astype(np.uint64)
        self.first = (np.cumsum(share) - share).astype(np.uint64)
        self.token = np.repeat(np.arange(len(share), dtype=np.uint32), share)


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[tuple[int, int, bytes]]]:
    """The stream of 32-bit words, and checkpoints (place in the stream,
    checksum of the ids up to the next one, lane states)."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOW, np.uint64)
    share, first = table.share[ids], table.first[ids]
    limit = share << np.uint64(63 - SCALE_BITS)
    words, marks = [], []
    for step in range(steps - 1, -1, -1):
        at = slice(step * lanes, (step + 1) * lanes)
        f = share[at]
        x = state[:len(f)]
        full = x >= limit[at]
        words.append(x[full].astype(np.uint32))
        x[full] >>= WORD
        whole, rest = np.divmod(x, f)
        x[:] = (whole << np.uint64(SCALE_BITS)) + rest + first[at]
        if step % CHECKPOINT_STEPS == 0:
            part = ids[step * lanes:(step + CHECKPOINT_STEPS) * lanes]
            marks.append((len(words), zlib.crc32(part.astype("<u4").tobytes()), state.tobytes()))
    before = np.concatenate([[0], np.cumsum([len(w) for w in reversed(words)])])
    stream = np.concatenate([np.zeros(0, np.uint32), *reversed(words)])
    return stream.tobytes(), [(int(before[len(words) - n]), crc, s) for n, crc, s in reversed(marks)]


def decode_ids(stream: bytes, marks: Sequence[tuple[int, int, bytes]], count: int, table: FrequencyTable,
               first_mark: int = 0, end_mark: int | None = None) -> np.ndarray:
    """The ids between two checkpoints, by default all `count` of a block.
    Raises ValueError where they don't agree with their checksum."""
    words = np.frombuffer(stream, np.uint32).astype(np.uint64)
    out = []
    for mark in range(first_mark, len(marks) if end_mark is None else end_mark):
        at, crc, state = marks[mark]
        state = np.frombuffer(state, np.uint64).copy()
        lanes = len(state)
        begin = mark * CHECKPOINT_STEPS * lanes
        ids = np.empty(min(count - begin, CHECKPOINT_STEPS * lanes), np.uint32)
        for lo in range(0, len(ids), lanes):
            x = state[:len(ids) - lo]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            token = table.token[slot]
            ids[lo:lo + lanes] = token
            x[:] = table.share[token] * (x >> np.uint64(SCALE_BITS)) + slot - table.first[token]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | words[at:at + len(low)]
            at += len(low)
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError("a block of tokens does not agree with its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


#: Bytes of text, and texts for the library, that are worked on together.
TEXT_AT_ONCE, ENCODED_AT_ONCE = 1 << 19, 200

_BYTES = np.arange(256)
_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in _BYTES])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_PLAIN


class WordTokenizer:
    """A tokenizer that splits at white space, run once per distinct word.

    Such a tokenizer treats a text as the sequence of its words, and punctuation
    after a plain letter or digit starts a word of its own, so the ids of a text
    are those of these pieces, one after the other. Letters A-Z must count as
    their lower case.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Strings that stand for control tokens wherever a text holds them.
        self.control = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.hasher = SpanHasher()
        self.known = np.zeros(0, np.uint64)  # hashes in order, with places in `ids`
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, ids per row) for blocks of the texts."""
        for first, end, data, offsets in text_blocks(texts, TEXT_AT_ONCE):
            inside = ~WHITE_SPACE[data]
            begin, last = inside.copy(), inside.copy()
            after = _PLAIN[data[:-1]]
            # Two-byte Latin letters end a word like plain ones; × and ÷ do not.
            latin = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
            after[1:] |= latin
            split = after & _MARK[data[1:]]
            begin[1:] &= ~inside[:-1] | split
            last[:-1] &= ~inside[1:] | split
            edge = offsets[(offsets > 0) & (offsets < len(data))]
            begin[edge], last[edge - 1] = inside[edge], inside[edge - 1]
            for a, b in self._control_tokens(data, offsets):
                begin[a:b], last[a:b] = False, False
                begin[a] = last[b - 1] = True
                last[a - 1:a], begin[b:b + 1] = inside[a - 1:a], inside[b:b + 1]
            starts, ends = np.flatnonzero(begin), np.flatnonzero(last) + 1
            h = self.hasher.load(data).of(starts, ends)
            distinct, which = np.unique(h, return_inverse=True)
            at = np.empty(len(distinct), np.int64)
            at[which] = np.arange(len(h))  # any place where the word stands
            new = at[~self._knows(distinct)]
            if len(new):
                raw = data.tobytes()
                self._learn(h[new], [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            place = np.searchsorted(self.known, distinct)[which]
            start, size = self.start[place], self.size[place]
            total = np.cumsum(size)
            ids = self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - size), size)]
            row = np.searchsorted(offsets, starts, "right") - 1
            yield first, end, ids, np.bincount(row, weights=size, minlength=end - first).astype(np.int64)

    def _control_tokens(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where control tokens stand, within one text each."""
        raw = data.tobytes()
        for token in self.control:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right"):
                    yield at, end
                at = raw.find(token, at + 1)

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. The library's own results take many times the
        room of the ids, so only some are held at once."""
        for i in range(0, len(texts), ENCODED_AT_ONCE):
            for e in self.tokenizer.encode_batch(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False):
                yield np.array(e.ids, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new words; their hashes come in order."""
        size, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        letters = np.array([w.isalpha() for w in words])
        plain, alone = np.flatnonzero(letters), [np.flatnonzero(~letters)]
        parts, at = [self.ids], len(self.ids)
        # Plain words are encoded many at a time; the tokens that close a word part them again.
        groups = [plain[i:i + 50] for i in range(0, len(plain), 50)]
        for group, ids in zip(groups, self._encode([" ".join([words[i] for i in group.tolist()]) for group in groups])):
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(group):
                alone.append(group)
                continue
            size[group] = np.diff(ends, prepend=0)
            start[group] = at + ends - size[group]
            parts.append(ids)
            at += len(ids)
        rest = np.concatenate(alone).tolist()
        for i, ids in zip(rest, self._encode([words[i] for i in rest])):
            size[i], start[i] = len(ids), at
            parts.append(ids)
            at += len(ids)
        self.ids = np.concatenate(parts)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.start, self.size = np.insert(self.start, place, start), np.insert(self.size, place, size)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      text_per_task: int = 32 << 20) -> None:
    """Encode every whole text, with `end_id` after each, into `folder`: blocks/
    in ascending doc_id order, and the shared table frequencies/.

    ``tokenizer`` is the path of a tokenizer file whose words end at white space
    (see WordTokenizer); every executor must be able to read it. A missing text
    is empty and has only the end id. Missing ids come first; repeated ids keep a
    row each, ordered by text. An empty table gives files without blocks. Strings of
    control tokens inside a text become those tokens, as the tokenizer has it.
    """
    with _small_batches(docs.sparkSession):
        _write(docs, folder, tokenizer, end_id, text_per_task)


#: Documents that pass between Spark and Python together.
ROWS_PER_BATCH = 4000


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Pass fewer rows at a time, so that batches of long texts stay small."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(ROWS_PER_BATCH, int(before) if int(before) > 0 else ROWS_PER_BATCH)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text_per_task: int) -> None:
    spark = docs.sparkSession
    scratch = run_folder(spark, "tokens")
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = WordTokenizer(tokenizer), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for first, end, ids, counts in encoder.encode(batch.column("text")):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(np.uint32)
                ends = ends + np.arange(1, len(ends) + 1)
                starts = ends - counts - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.full(len(ends), part)),
                     pa.array(starts + at), pa.array([_narrow(ids[a:b]) for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "part", "start", "ids"])
                at += int(ends[-1])

    docs.select("doc_id").limit(0).write.parquet(f"{folder}/ids")  # keeps the ids' type, also without blocks
    (docs.select("doc_id", "text").repartitionByRange(max(1, -(-size // text_per_task)), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(tokenize, f"doc_id {kind}, part long, start long, ids binary")
     .write.option("compression", "zstd").parquet(f"{scratch}/ids"))
    tokens = spark.read.parquet(f"{scratch}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.concatenate([np.zeros(0, np.uint16), *map(_wide, batch.column("ids").to_pylist())]))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[:len(own)] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["token", "seen"])

    (tokens.select("ids").mapInArrow(count, "token long, seen long")
     .groupBy("token").agg(F.sum("seen").alias("seen")).coalesce(1).write.parquet(f"{folder}/frequencies"))
    table = read_frequencies(spark, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ids = _wide(row["ids"])
                if held and (row["part"] != held[0][0]["part"] or size + len(ids) > BLOCK_TOKENS):
                    yield _block(held, table, batch.schema.field("doc_id").type)
                    held, size = [], 0
                held.append((row, ids))
                size += len(ids)
        if held:
            yield _block(held, table, batch.schema.field("doc_id").type)

    (tokens.mapInArrow(encode, _BLOCKS.format(kind))
     .write.partitionBy("part").parquet(f"{folder}/blocks"))


_BLOCKS = ("part long, start long, doc_ids array<{}>, sizes array<long>, stream binary, "
           "marks array<struct<at: long, crc: long, state: binary>>")


def _narrow(ids: np.ndarray) -> bytes:
    """Ids in two bytes each, or four behind a zero byte."""
    return ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 1 << 16 else b"\0" + ids.astype("<u4").tobytes()


def _wide(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u4", offset=1) if len(raw) % 2 else np.frombuffer(raw, "<u2")


def _block(rows: list[tuple[dict, np.ndarray]], table: FrequencyTable, kind: pa.DataType) -> pa.RecordBatch:
    stream, marks = encode_ids(np.concatenate([ids for _, ids in rows]).astype(np.int64), table)
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[0][0]["part"]]), pa.array([rows[0][0]["start"]]),
         pa.array([[row["doc_id"] for row, _ in rows]], pa.list_(kind)), pa.array([[len(ids) for _, ids in rows]]),
         pa.array([stream], pa.binary()),
         pa.array([[{"at": a, "crc": c, "state": s} for a, c, s in marks]],
                  pa.list_(pa.struct([("at", pa.int64()), ("crc", pa.int64()), ("state", pa.binary())])))],
        ["part", "start", "doc_ids", "sizes", "stream", "marks"])


def read_frequencies(spark: SparkSession, folder: str) -> FrequencyTable:
    """The shared table; no larger than the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(max([r["token"] for r in rows], default=0) + 1, np.int64)
    for r in rows:
        counts[r["token"]] = r["seen"]
    return FrequencyTable(counts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id; ``start``, the number of ids before
    the document; and ``ids``, little-endian unsigned 32-bit integers."""
    kind = spark.read.parquet(f"{folder}/ids").schema["doc_id"].dataType.simpleString()
    blocks = spark.read.schema(_BLOCKS.format(kind)).parquet(f"{folder}/blocks")
    table = read_frequencies(spark, folder)
    # One number per file range: where it starts among all ids.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before, total = {}, 0
    for r in sorted(sizes.collect()):
        before[r["part"]] = total
        total += r["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks = [(m["at"], m["crc"], m["state"]) for m in row["marks"]]
                ids = decode_ids(row["stream"], marks, sum(row["sizes"]), table).astype("<u4")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(starts + row["start"] + before[row["part"]]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, ids binary")
