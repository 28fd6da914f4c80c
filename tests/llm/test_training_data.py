"""The training-data operators against brute force, round trips and held-out
labels. All texts, turns and personal data here are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import (benchmark_overlap, dialogue, inner_products, mixing, pii, quality, sharding, similar_sets,
                         token_files, toxicity)

DOCS = "doc_id long, text string, source string, shard string, size string, label string"
WORDS = "alpha beta gamma delta omega sigma kappa lambda theta zeta iota rho tau phi chi psi".split()


def documents(spark, texts, source="web"):
    """Rows with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, source, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def odd_texts(seed=1):
    rng = random.Random(seed)
    base = " ".join(rng.choices(WORDS, k=60))
    near = [" ".join(w if j != i else "changed" for j, w in enumerate(base.split())) for i in (3, 30, 31)]
    return ([None, "", "   \n", "one", "one", "One two", "naïve café — 你好", "a" * 5000, " ".join(rng.choices(WORDS, k=20_000))]
            + [base] * 3 + near + [" ".join(rng.choices(WORDS, k=n)) for n in (3, 9, 10, 11, 18, 19, 20, 21, 40)])


# --- dialogue ---------------------------------------------------------------

def test_every_speaker_gets_a_view_with_its_own_turns_trained(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "eve", None),
         (1, 3, "eve", None), (1, 200, "ann", "Bye"), (1, None, None, "?"), (None, 1, "ann", "lost"), (2, 0, "ann", "alone")],
        "conv_id long, turn long, role string, text string").withColumn("speaker", F.lit("clash"))
    rows = dialogue.rotate_perspectives(turns).collect()
    assert sorted((r.conv_id, r.speaker, r.part) for r in rows) == [
        (1, s, p) for s in ("ann", "bob", "eve") for p in (0, 1)] + [(2, "ann", 0)]
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.trained_spans] == [m.content for m in r.messages if m.mask]
        assert all((m.role == "assistant") == (m.name == r.speaker) == bool(m.mask) for m in r.messages)
    bob = next(r for r in rows if r.speaker == "bob" and r.part == 0)
    assert bob.text == ("<|im_start|>user\n?<|im_end|>\n<|im_start|>system\nBe kind.<|im_end|>\n"
                        "<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                        "<|im_start|>user name=eve\n<|im_end|>\n")
    assert dialogue.rotate_perspectives(turns.limit(0)).count() == 0


# --- toxicity and quality ---------------------------------------------------

def test_disguised_words_are_restored():
    import pyarrow as pa
    plain = ["the idiot is a loser and stupid", "a moron and an idiot", "such a stupid loser", "the clown"] * 20
    model = toxicity.character_model(toxicity.count_characters(pa.array(plain + [None, ""])))
    assert [toxicity.restore(w, model) for w in ("1d10t", "$tup1d", "looooser", "m0r0n", "i.d.i.o.t", "cl0wn")] == [
        "idiot", "stupid", "loser", "moron", "idiot", "clown"]
    data = np.frombuffer(b"so s t u p i d and 1d10t", np.uint8)
    assert toxicity.Reader(model)._plain(data, np.array([0, len(data)]), 1) == ["idiot stupid"]


def test_spaced_out_words_are_restored_one_by_one():
    import pyarrow as pa
    plain = ["the idiot is a loser and stupid", "what a stupid idea", "such a stupid idiot", "a bad ass", "an idiot"] * 20
    reader = toxicity.Reader(toxicity.character_model(toxicity.count_characters(pa.array(plain))))
    # Spellings made up for the test.
    for text, want in (("what a s t u p i d idea", "a stupid"), ("s t u p i d i d i o t", "stupid idiot"),
                       ("so 1 d 1 0 t", "idiot"), ("$ t u p 1 d, yes", "stupid"), ("bad a s s.", "ass"), ("1 2 3 4", "")):
        data = np.frombuffer(text.encode(), np.uint8)
        assert reader._plain(data, np.array([0, len(data)]), 1) == [want]


def test_character_counts_do_not_cross_texts():
    import pyarrow as pa
    counts = toxicity.count_characters(pa.array(["abc", "de", "f", "", "xyzw"]))
    code = lambda s: sum((ord(c) - 96) * 28 ** (2 - i) for i, c in enumerate(s))
    assert {i: int(counts[i]) for i in np.flatnonzero(counts)} == {code(s): 1 for s in ("abc", "xyz", "yzw")}


def test_classifiers_learn_from_labels_and_score_odd_rows(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic, poor = rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices(WORDS, k=60)
        if toxic:
            words[::20] = rng.choices(["vilegrub", "v1legrub", "nastyoaf"], k=3)
        texts.append(" ".join([w + "$$$" for w in words] if poor else words))
        labels.append((i, int(toxic), int(not poor)))
    docs = documents(spark, texts + [None, ""]).unionByName(documents(spark, [None]).withColumn("doc_id", F.lit(None).cast("long")))
    known = spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    truth = {i: (t, q) for i, t, q in labels}
    for score, at in ((toxicity.score_toxicity, 0), (quality.score_quality, 1)):
        rows = score(docs, known).collect()
        assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id in truth]
        assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held) and len(held) > 80
        assert np.mean([(r.score >= 0.5) == truth[r.doc_id][at] for r in held]) > 0.95
        assert {r.score for r in score(docs.limit(3), known.limit(0)).collect()} == {0.5}
        assert score(docs.limit(0), known).count() == 0


# --- token files ------------------------------------------------------------

@pytest.mark.parametrize("count", [0, 1, 63, 64, 5000, 1_300_000])
def test_coded_ids_come_back_also_from_a_checkpoint(count):
    ids = np.random.default_rng(count).zipf(1.3, count).astype(np.int64) % 50_000
    table = token_files.FrequencyTable(np.bincount(ids, minlength=50_000))
    stream, marks = token_files.encode_ids(ids, table)
    assert (token_files.decode_ids(stream, marks, count, table) == ids).all()
    if len(marks) > 1:
        lanes = len(marks[1][2]) // 8
        begin = token_files.CHECKPOINT_STEPS * lanes
        assert (token_files.decode_ids(stream, marks, count, table, 1, 2) == ids[begin:2 * begin]).all()
        broken = bytearray(stream)
        broken[marks[1][0] * 4 + 40] ^= 1  # damaged on purpose
        with pytest.raises(ValueError):
            token_files.decode_ids(bytes(broken), marks, count, table, 1, 2)


def test_token_files_hold_the_tokenizer_s_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + ["It's don't 'tis x's, a--b … «é!» 3.14 ×÷ É.È", "ǅ İstanbul ΑΣ", "a<|endoftext|>b<|startoftext|><|endoftext|>!", "<|ENDOFTEXT|> x<|endof", "text|> <|endoftext|",
                           "<|endoftext|> é"]
    docs = documents(spark, texts).orderBy(F.rand(3))
    token_files.write_token_files(docs, str(tmp_path / "a"), path, text_per_task=20_000)
    rows = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


# --- top-k search -----------------------------------------------------------

def test_top_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 64)
    monkeypatch.setattr(inner_products, "LANE", 200)
    rng = np.random.default_rng(2)
    v = rng.normal(size=(700, 24)) * rng.gamma(1, 1, (700, 1)) * np.linspace(2, 0.1, 24)
    v[100:200] = v[100]  # many equal scores
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(1000, None), (1010, [None] * 24), (1020, [float("nan")] * 24), (1030, [float("inf")] * 24), (None, [1.0] * 24)]
    odd += [(i, [float(x) + 5 for x in v[i]]) for i in (0, 3, 110)] + rows[:40:10]  # repeated ids: the smaller vector counts
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("length", F.lit("clash"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in
           inner_products.top_inner_products(df, F.col("vec_id") % 10 == 0, k=7).collect()}
    whole, want = np.floor(v * 1024).astype(np.int64), {}
    for q in range(0, 700, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:7]
        want |= {(q, n + 1): (i, score[i]) for n, i in enumerate(best)}
    assert got == want
    assert inner_products.top_inner_products(df.limit(3), F.col("vec_id") == 0).count() == 2
    assert inner_products.top_inner_products(df.limit(0), F.col("vec_id") == 0).count() == 0


# --- mixing -----------------------------------------------------------------

def test_targets_stop_at_three_times_the_source():
    assert mixing.capped_shares([10, 1000, 10], [5, 2, 1]) == [30, 960, 30]
    assert mixing.capped_shares([], []) == []
    assert mixing.capped_shares([0, 8], [5, 2]) == [0, 8]


def test_overlapping_sources_meet_their_quotas_at_least_cost(spark):
    docs = documents(spark, [" ".join(["w"] * (1 + i % 37)) for i in range(900)] + [None, "", "w"]).withColumn(
        "sources", F.expr("case doc_id % 3 when 0 then array('a') when 1 then array('b', 'a') else array('b', null) end"))
    measured = mixing.measure_documents(docs)
    quotas = {"a": 9000, "b": 2500, None: 7000}
    rows = mixing.mix_sources(measured, quotas).collect()
    assert len(rows) == 903 and all(0 <= r.taken <= 3 * r.size for r in rows)
    by = Counter()
    for r in rows:
        assert r.taken == sum(t.words for t in r.taken_by)
        for t in r.taken_by:
            assert t.source in r.sources
            by[t.source] += t.words
    assert by == quotas
    # 18,500 words from 16,000 or so: every word once before any comes twice.
    assert all(r.taken >= r.size for r in rows)
    again = mixing.mix_sources(mixing.measure_documents(docs), quotas).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    empty = mixing.measure_documents(docs.limit(0))
    assert mixing.source_targets(empty) == {} and mixing.mix_sources(empty, {}).count() == 0


# --- sharding ---------------------------------------------------------------

def test_shards_are_level_and_move_few_documents(spark):
    docs = documents(spark, [str(i % 50) for i in range(5000)] + [None])
    placed = {n: {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, n).collect()} for n in (10, 11)}
    for n, rows in placed.items():
        sizes = Counter(s for s, _ in rows.values())
        assert len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == 5001
        assert all(sorted(x for s, x in rows.values() if s == shard) == list(range(k)) for shard, k in sizes.items())
    moved = sum(placed[10][i][0] != placed[11][i][0] for i in placed[10])
    assert moved < 0.4 * 5001  # dealing by remainder would move nine tenths
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0


# --- benchmark overlap ------------------------------------------------------

def test_items_are_found_exactly_and_with_edits(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in [5, 8, 13, 14, 15, 20, 30, 60] * 5]
    texts, truth = [None, "", "too short"], set()
    for i, item in enumerate(items):
        for change in (0, 0.08):
            words = [w if rng.random() > change else w[:3] for w in item.split()]
            truth.add((len(texts), i))
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 300))) + " " + " ".join(words).upper()
                         + ", " + " ".join(rng.choices(vocabulary, k=rng.randint(0, 300))))
    texts += [" ".join(rng.choices(vocabulary, k=300)) for _ in range(100)]
    known = spark.createDataFrame([*enumerate(items), (98, None), (99, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_overlap.find_items(documents(spark, texts), known).collect()}
    assert set(got) <= truth and len(truth - set(got)) <= 1
    assert all(got[d, i] == 0 for d, i in truth if d % 2)
    assert benchmark_overlap.find_items(documents(spark, texts), known.limit(0)).count() == 0


def test_items_with_all_accepted_edits_are_found(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(3000)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 20))) for _ in range(150)]

    def misspelt(item):  # typos made up for the test: one in every second word
        return " ".join(w if i % 2 else w[:1] + "#é"[i % 4 // 2].replace("#", "q") + w[2:] for i, w in enumerate(item.split()))

    def scattered(item):
        places = set(rng.sample(range(len(item)), int(0.19 * len(item))))
        return "".join(rng.choice("abcdefgh") if i in places else c for i, c in enumerate(item))

    texts = [" ".join(rng.choices(vocabulary, k=40)) + " " + change(item) + " " + " ".join(rng.choices(vocabulary, k=40))
             for change in (misspelt, scattered) for item in items]
    known = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlap.find_items(documents(spark, texts), known).collect()}
    truth = {(i, i % len(items)) for i in range(len(texts))}
    assert got <= truth and len(truth - got) <= 3


def test_short_items_digits_and_unspaced_scripts_are_found(spark):
    items = ["What is 3847 + 2931?", "数学题目：一个长方形的长是八厘米，宽是五厘米，面积是多少平方厘米？", "Who am I?", "2+2", "北京", "?!", "ภาษาไทยเขียนติดกัน"]
    texts = ["Q: what is 3847 + 2931? A: 6778", "前言。数学题目：一个长方形的长是九厘米，宽是五厘米，面积是多少平方厘米？答案", "He asked: who am I?",
             "so 2 + 2 is 4", "我在北京工作", "who am in 12+23 ?!", "นี่คือภาษาไทยเขียนติดกันนะ", "What is 1111 + 5555?"]
    known = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_overlap.find_items(documents(spark, texts), known).collect()}
    assert got == {(0, 0): 0, (1, 1): 1, (2, 2): 0, (3, 3): 0, (4, 4): 0, (6, 6): 0}


def test_best_fit_equals_the_full_dynamic_programme():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(lo, 14))) for lo in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        assert benchmark_overlap.best_fit(item, text) == min(row)


# --- personal data ----------------------------------------------------------

def test_spans_equal_a_plain_search(spark):
    texts = ["mail a.b+c@x-y.co.uk, or q@b.c_x@d.e..f", "ip 10.0.0.255 999.1.1.1 1.2.3.4.5.6.7.8 010.000.1.2",
             "card 4111 1111 1111 1111, 4111-1111-1111-1112, 5500005555555559 1", "call +49 (30) 1234-5678. or +1 2",
             "é你 4111111111111111 a@b.c", "DE89 3704 0044 0532 0130 00 and DE88370400440532013000", None, "", "1 " * 20_000,
             "a." * 20_000 + "@b.c", "9" * 50_000, "x@" + "y." * 9000 + "z", "+" * 9000 + "1"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    found = pii.find_personal_data(documents(spark, texts))
    for r in found.withColumn("list", pii.span_list(F.filter("found", lambda s: s["kind"] != "iban"))).collect():
        want, text = [], texts[r.doc_id] or ""
        if len(text) < 9000 or r.doc_id == 8:
            for rank, (kind, pattern) in enumerate(patterns.items()):
                for m in re.finditer(pattern, text):
                    digits = re.sub("[^0-9]", "", m[0])
                    if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                        "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                        want.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
            assert r.list == ",".join(x for *_, x in sorted(want)), text[:80]
    ibans = [s for s in found.where("doc_id = 5").first().found if s.kind == "iban"]
    assert [(s.start, s.end) for s in ibans] == [(0, 27)]


# --- near copies ------------------------------------------------------------

def brute_links(texts, words, num, den):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for a, x in enumerate(sets):
        for b in range(a):
            if x and den * len(x & sets[b]) >= num * len(x | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return [(i, len(s), root[i], links[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words,similarity", [(3, (90, 100)), (1, (5, 10))])
def test_links_equal_all_pairs(spark, monkeypatch, words, similarity):
    monkeypatch.setattr(similar_sets, "LIST_RANGE", 700)
    monkeypatch.setattr(similar_sets, "BLOCK", 7)
    monkeypatch.setattr(similar_sets, "COMMON", 0.1)
    rng = random.Random(8)
    texts = odd_texts()
    passage = " ".join(rng.choices(WORDS, k=50))
    texts = [t for t in texts if t is None or len(t) < 9000]
    for size in (8, 15, 30, 60):
        base = rng.choices([*WORDS, *map(str, range(200))], k=size)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy) + (f" {passage}" if rng.random() < 0.3 else ""))
    got = similar_sets.link_similar(documents(spark, texts), words, similarity).collect()
    assert sorted(map(tuple, got)) == brute_links(texts, words, *similarity)
    assert similar_sets.link_similar(documents(spark, []), words, similarity).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, base):
    import corpus_pipeline as pipeline
    docs = spark.read.parquet(f"{base}/documents.parquet")
    leaked = spark.read.parquet(f"{base}/benchmark.parquet").first().text
    extra = spark.createDataFrame([(10_000_001, "Some new words here. " + leaked, "en", "s", 1)], docs.schema)
    kept = pipeline.drop_benchmark_leaks(spark, docs.unionByName(extra), base)
    assert kept.columns == docs.columns and kept.where("doc_id = 10000001").count() == 0 and kept.count() > 900
    alone = pipeline.drop_near_copies(spark, docs, base)
    assert alone.groupBy("text").count().where("count > 1 and trim(text) != ''").count() == 0


def test_pipeline_tells_rows_apart_whose_ids_are_missing_or_repeated(spark, base):
    import corpus_pipeline as pipeline
    docs = spark.read.parquet(f"{base}/documents.parquet")
    leaked = spark.read.parquet(f"{base}/benchmark.parquet").first().text
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(6)]
    rows = [(None, t, "en", "s", 1) for t in texts[:3]] + [(7, t, "en", "s", 1) for t in texts[3:]]
    own = spark.createDataFrame(rows + rows[:1] + rows[3:4] + [(8, None, "en", "s", 1)] * 2, docs.schema)
    kept = pipeline.drop_near_copies(spark, own, base)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows + [(8, None, "en", "s", 1)], docs.schema).collect()))
    assert {r.text for r in pipeline.mix_by_source(spark, kept, base).collect()} == {*texts, None}
    held = own.unionByName(spark.createDataFrame([(None, leaked, "en", "s", 1), (7, leaked, "en", "s", 1)], docs.schema))
    assert pipeline.drop_benchmark_leaks(spark, held, base).count() == own.count()
    labels = {r.doc_id for r in spark.read.parquet(f"{base}/labels.parquet").where("toxic = 1").collect()}
    unnamed = docs.where(F.col("doc_id").isin(labels)).withColumn("doc_id", F.lit(None).cast("long"))
    kept = [r.doc_id for r in pipeline.drop_toxic(spark, docs.unionByName(unnamed), base).collect()]
    assert kept.count(None) == sum(i in labels for i in kept if i is not None) < len(labels) / 2


def test_pipeline_keeps_columns_of_any_name_and_takes_empty_tables(spark, base, tmp_path):
    import corpus_pipeline as pipeline
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(WORDS, k=30)), "s", i, str(i), i) for i in range(30)] + [(None, None, None, 0, "", 0)],
                                 "doc_id long, text string, source string, _row int, doc string, row long")
    docs.write.parquet(str(tmp_path / "docs"))
    for given in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        whole = sorted(map(str, given.collect()))
        for _, stage in pipeline.STAGES[:3]:
            assert sorted(map(str, stage(spark, given, base).collect())) == whole
        assert pipeline.mix_by_source(spark, given, base).columns == docs.columns
        dealt = pipeline.deal_into_shards(spark, given, base)
        assert dealt.columns == [*docs.columns, "shard", "slot"] and sorted(map(str, dealt.drop("shard", "slot").collect())) == whole
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0


def test_repeated_copies_of_stored_documents_are_told_apart(spark, base):
    import corpus_pipeline as pipeline
    docs = spark.read.parquet(f"{base}/documents.parquet")
    twice = docs.withColumn("again", F.explode(F.array(F.lit(1), F.lit(2)))).drop("again")
    assert pipeline._numbered(spark, twice).select("row").distinct().count() == 2 * docs.count()


@pytest.mark.parametrize("length", [13, 16, 20, 30, 50, 81, 140])
def test_items_of_any_length_are_found_with_replaced_inserted_and_lost_characters(length):
    import pyarrow as pa
    rng = random.Random(length)
    letters = "etaoinshrdlucmfwypvbgkjqxz"
    items = ["".join(rng.choices(letters + "   ", k=length - 2)).strip().replace("  ", " e") + "en" for _ in range(120)]
    search, texts = benchmark_overlap.Items(items, 0.2), []
    for item in items:
        signs = list(item)
        for place in sorted(rng.sample(range(len(item)), int(0.2 * len(item))), reverse=True):
            change = rng.randrange(3)
            signs[place:place + (change < 2)] = [] if change == 0 else [rng.choice(letters)]
        texts.append("some words before " + "".join(signs) + " and after")
    found = set()
    for first, _, data, offsets in benchmark_overlap.text_blocks(pa.array(texts)):
        found |= {(first + r, i) for r, i in search.search(*benchmark_overlap.plain_text(data, offsets))}
    assert sum((i, i) in found for i in range(len(items))) >= 0.9 * len(items)
