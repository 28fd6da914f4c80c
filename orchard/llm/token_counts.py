"""Token counts without merging most words.

A byte-level tokenizer splits a text into pre-tokens and merges each by itself.
Which vocabulary strings come out of that as one token is proved beforehand, over
the whole vocabulary; a pre-token among them counts one without any merging. Only
the rest are merged, and a task merges each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Code points split at once; longer texts are cut between words.
STRETCH = 1 << 20
#: Merged pre-tokens that a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither cuts nor fills up its output."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one pre-token and one token."""
    vocabulary = range(tokenizer.get_vocab_size())
    texts = tokenizer.decode_batch([[i] for i in vocabulary], skip_special_tokens=True)
    coded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, e in zip(vocabulary, texts, coded) if e.ids == [i] and PRE_TOKEN.findall(text) == [text]]


class TokenCounter(dict):
    """Tokens by pre-token: 1 for proven ones, others merged when first met."""

    def __init__(self, tokenizer: Tokenizer, proven: list[str]) -> None:
        super().__init__(dict.fromkeys(proven, 1))
        self.tokenizer, self.proven = tokenizer, proven
        added = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(added) or r"(?!)")
        self.alike: dict[str, bool] = {}

    def __missing__(self, pre_token: str) -> int:
        if len(self) > len(self.proven) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.proven, 1))
        self[pre_token] = n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        if self.added.search(text) or not (text.isascii() or all(map(self._splits_alike, set(text)))):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total = at = 0
        while at < len(text):
            end = text.find(" ", at + STRETCH)
            while end > 0 and text[end - 1].isspace():
                end = text.find(" ", end + 1)
            end = end if end > 0 else len(text)
            total += sum(map(self.__getitem__, PRE_TOKEN.findall(text, at, end)))
            at = end
        return total

    def _splits_alike(self, c: str) -> bool:
        """Whether the tokenizer takes a character for the same kind of sign as
        the pattern does; they may know different versions of Unicode."""
        if c not in self.alike:
            text = f"a{c}1{c}!{c}x"
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            self.alike[c] = spans == [m.span() for m in PRE_TOKEN.finditer(text)]
        return self.alike[c]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """doc_id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they are
    ``over_limit`` for every document.

    ``tokenizer`` is the path of a byte-level tokenizer file, which every executor
    must be able to read. Counts equal the tokenizer's own over the whole text,
    without begin and end tokens; strings of control tokens inside a text count as
    those tokens. Texts with such strings, or with characters that the tokenizer
    splits in its own way, are merged whole. A missing text is empty and has no
    tokens; repeated rows keep a row each.
    """
    proven = whole_tokens(load_tokenizer(tokenizer))

    @arrow_udf("long")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(load_tokenizer(tokenizer), proven)
        for batch in texts:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
