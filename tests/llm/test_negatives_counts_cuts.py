"""Hard negatives, token counts and moved middles against plain versions. All
texts and vectors here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orchard.llm import fill_middle, hard_negatives, queries, token_counts

DOCS = "doc_id long, text string, source string, n string, form string, output string"
TEXTS = [None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "naïve\ncafé — 你好\n\n😀 end", "holds <S> a mark\nand more",
         "<\nP>\n<", "x" * 70_000 + "\n" + "y\n" * 3000, "I'll say 'tis 42  times\t\n  over!!", "ends <|endoftext|> early <|endoftext|>",
         "new letters ՘ֈౝ⹚ and \x85 odd \x1c spaces　here", " " * 5000 + "far", "日本語のテキスト" * 40, "a b\r\n c"]


def documents(spark, texts):
    """Rows with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# --- hard negatives ---------------------------------------------------------

def plain_negatives(rows, is_anchor, positives, negatives, least, most, scale):
    known = {}
    for i, v, label in rows:
        if i is None or v is None or label is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        row = (label, [int(np.floor(float(x) * scale)) for x in v])
        known[i] = min(row, known.get(i, row))
    out = []
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in known.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == label][:positives]:
            far = [i for i in order if known[i][0] != label and least * score[p] <= 100 * score[i] <= most * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(far[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("width, least, most", [(64, 30, 90), (5, 30, 90), (70, -50, 100)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, width, least, most):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "LANE", 150)
    monkeypatch.setattr(hard_negatives, "STEP", 40)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = [(i, [float(x) for x in centres[rng.integers(4)] * rng.choice([0.1, 1, 3]) + rng.normal(size=width) * 0.5],
             int(rng.integers(3))) for i in range(400)]
    rows += [(i, rows[7][1], 1) for i in range(400, 440)]  # ties
    rows += [rows[10], (20, [0.5] * width, 0), (20, [0.25] * width, 2), (None, [1.0] * width, 1), (500, None, 1), (510, [], 0),
             (520, [1.0, None], 1), (530, [float("nan")] * width, 1), (540, [1.0] * width, None), (550, [2.0], 2), (560, [0.0] * width, 0)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, least, most, 32)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0, 3, 4, least, most, 32)


def test_no_anchors_or_rows_give_no_negatives(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_intervals_hold_every_product_and_are_narrower_than_lengths_allow():
    rng = np.random.default_rng(3)
    rows, anchors = np.rint(rng.normal(size=(500, 64)) * 50), np.rint(rng.normal(size=(40, 64)) * 50)
    turn = hard_negatives.rotation(64)
    low, high = hard_negatives.product_bounds(anchors @ turn, *hard_negatives.one_bit_codes(rows, turn))
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    widest = np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    assert ((high - low) / (2 * widest)).mean() < 0.65


# --- token counts -----------------------------------------------------------

def test_token_counts_equal_the_tokenizer_s(spark, byte_tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    monkeypatch.setattr(token_counts, "REMEMBERED", 20)
    rng = random.Random(2)
    signs = "ab cd  eE\n\t'sll1234 .,!é你😀  ﬁ٣Ⅷ"
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(400))) for _ in range(300)]
    library = token_counts.load_tokenizer(byte_tokenizer)
    rows = token_counts.count_tokens(documents(spark, texts), byte_tokenizer, limit=20).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20), text[:80]
    assert token_counts.count_tokens(documents(spark, TEXTS).limit(0), byte_tokenizer).count() == 0


def test_most_words_need_no_merging(byte_tokenizer):
    library = token_counts.load_tokenizer(byte_tokenizer)
    proven = token_counts.whole_tokens(library)
    assert len(proven) > 40_000 and " the" in proven and "<|endoftext|>" not in proven
    counter = token_counts.TokenCounter(library, proven)
    assert counter.count("The house on the hill is quite old.") == 9
    assert len(counter) == len(proven)


# --- moved middles ----------------------------------------------------------

def plain_middle(doc_id, text, seed, rate, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed, rate, suffix_first", [(7, 100, 50), (1, 60, 0), (2, 60, 100)])
def test_middles_move_as_in_a_plain_version_and_move_back(spark, seed, rate, suffix_first):
    texts = TEXTS * 3 + ["\n".join("w" * (i % 5) for i in range(n)) for n in range(60)]
    docs = documents(spark, texts).unionByName(spark.createDataFrame([(None, "a\nb\nc", "", "", "", "")], DOCS))
    moved = fill_middle.move_middles(docs, seed, rate, suffix_first)
    rows = moved.withColumn("back", fill_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "a\nb\nc" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.doc_id, text, seed, rate, suffix_first)
        assert r.back == text
    assert fill_middle.move_middles(docs.limit(0)).count() == 0


def test_skip_lists_add_up_sizes_before_every_rank():
    rng = np.random.default_rng(4)
    for n in (0, 1, 9, 10_000):
        sizes = rng.integers(0, 50, n)
        want = np.concatenate([[0], np.cumsum(sizes)])
        assert (fill_middle.SkipList(sizes).size_before(np.arange(n + 1)) == want).all()
    assert fill_middle.line_cuts(pa.array(["a\nb", None]), np.array([1, 5]), np.array([2, 5]))[1].tolist() == [2, 0]


# --- over the stored tables -------------------------------------------------

def test_stored_documents_have_checksums_of_their_moved_and_rebuilt_texts(spark, base):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    for r in queries.filled_middles(spark, base).collect():
        n, form, prefix, middle, output = plain_middle(r.doc_id, texts[r.doc_id], 7, 100, 50)
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                            hashlib.sha256(texts[r.doc_id].encode()).hexdigest())


def test_stored_vectors_change_every_seventh_label_first(spark, base):
    rows = [(r.vec_id, r.embedding, (r.label + (r.vec_id % 7 == 0)) % 10)
            for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    got = queries.hard_negatives_by_label(spark, base).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 100 == 0, 5, 10, 30, 90, 256)
