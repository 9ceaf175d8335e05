"""Text operators against plain brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castgraph.llm import bpe, cross_entropy, decontamination, passages, quality, repetition, similar, token_counts, toxicity, urls
from castgraph.llm.labels import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a", "\n", "a\na\na", "é" * 50, "Ab cD", "x " * 3000, "<|endoftext|> it's 12½  \n\n ok"]


def frame(spark, texts, repeated=0):
    """Rows with ids from 0 on, the last ones ``repeated``, and columns whose names operators use inside."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    rows += rows[len(rows) - repeated :]
    return spark.createDataFrame(rows, "doc_id long, text string, class int, block string")


def near_copies(seed, n=300):
    rng = random.Random(seed)
    bases = [[rng.choice("ABcdef") + str(rng.randrange(50)) for _ in range(k)] for k in (3, 5, 20, 60, 60, 150)]
    texts = list(ODD)
    while len(texts) < n:
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(1 + len(words) // 30)):
            words[rng.randrange(len(words))] = rng.choice("xyz") + str(rng.randrange(99))
        texts.append(" ".join(words))
    return texts


def test_repetition_rules_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a", "b", "é", "#|", " ", " ", "\n", "c d e f g h ", "\t", "\x0b", "\x1c"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(120))) for _ in range(300)]
    texts = [t for t in texts if len(t or "") < 2000]
    for row in repetition.repetition_rules(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        longest = 0
        while any(n > 1 for n in Counter(tuple(words[i : i + longest + 1]) for i in range(len(words) - longest)).values()):
            longest += 1
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert (row.n_repeat_words, row.longest_repeat) == (len(again), longest)
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_short_repeats_count_only_nearby(spark):
    plain = [f"w{i}" for i in range(40)]
    phrases = " ".join(f"one of {' '.join(f'x{i}y{k}' for k in range(1200))}" for i in range(3))
    stuck = [" ".join(w for w in plain for _ in range(n)) for n in (3, 5)]  # made up for the test
    texts = [*stuck, " ".join(plain), phrases, "one of the best and one of us all here today"]
    found = {r.doc_id: r for r in repetition.repetition_rules(frame(spark, texts)).collect()}
    assert [found[i].base_failed for i in range(5)] == [False] * 5
    assert [found[i].kept for i in range(5)] == [False, False, True, True, True]
    assert [found[i].covered_fraction for i in range(4)] == [1.0, 1.0, 0.0, 0.0]


def test_near_repeats_count_wherever_they_stand(spark):
    words = [f"w{i}" for i in range(5000)]
    for at in (998, 3000, 3999):
        words[at : at + 2] = words[at + 3 : at + 5] = ["one", "of"]
    found = repetition.repetition_rules(frame(spark, [" ".join(words)])).first()
    assert found.covered_fraction == 12 / 5000


def test_bpe_matches_the_tokenizers_library_and_round_trips(spark):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rng = random.Random(5)
    parts = ["'s", "'re", "'", "the", "ing", " ", "  ", "\n", "<|endoftext|>", "é", "½", "_", "!!", "\x1c", "\xa0", "X", "=" * 40, "漢字", "😀"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    encoded = bpe.encode_texts(frame(spark, texts)).cache()
    for row in encoded.collect():
        assert row.token_ids == known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(row.token_ids)
    assert {r.doc_id: r.text for r in bpe.decode_tokens(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 1500, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).cache()
    for row in histogram.collect():
        assert row.docs_longer == sum(n > row.n_tokens for n in lengths)
        assert row.truncated_total == sum(min(n, row.n_tokens) for n in lengths)
        assert math.isclose(row.share_within, sum(n <= row.n_tokens for n in lengths) / len(lengths))
    limits = spark.createDataFrame([(5,), (2048,)], "max_tokens long")
    found = {r.max_tokens: r.tokens for r in token_counts.truncated_totals(histogram, limits).collect()}
    assert found == {m: sum(min(n, m) for n in lengths) for m in (5, 2048)}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    pool = [[rng.choice("ab cé d\x1c e".split(" ")) for _ in range(40)] for _ in range(12)]
    cut = lambda: " ".join(rng.choice(pool)[rng.randrange(20) :][: rng.randrange(30)])
    texts = ODD + [rng.choice([" ", "\n ", "\t"]).join(cut() for _ in range(rng.randrange(8))) for _ in range(200)]
    words, first = [WORD.findall(t or "") for t in texts], {}
    for i, ws in enumerate(words):
        for k in range(len(ws) - 12):
            first.setdefault(tuple(ws[k : k + 13]), i)
    for row in passages.remove_repeats(frame(spark, texts)).collect():
        ws = words[row.doc_id]
        gone = {j for k in range(len(ws) - 12) if first[tuple(ws[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(ws), len(gone))
        assert row.kept == " ".join(w for j, w in enumerate(ws) if j not in gone)


@pytest.mark.parametrize("chunk", [20, 1000])
def test_similar_documents_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(similar, "CHUNK", chunk)
    texts = near_copies(4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        ws = WORD.findall((t or "").translate(lower))
        sets.append({tuple(ws[k : k + 4]) for k in range(max(len(ws) - 3, 1))} if ws else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(frame(spark, texts), 4, 85).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_benchmark_items_are_found_by_exact_containment(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.sample(words, n)) for n in (1, 3, 5, 12, 30, 60)] + [None, "", "..."]
    texts = list(ODD)
    for item in items[:6]:
        parts = item.split(" ")
        filler = lambda: " ".join(f"q{rng.randrange(900)}" for _ in range(300))
        for keep in (len(parts), len(parts) - 1, max(1, len(parts) * 9 // 10), len(parts) // 2):
            texts.append(f"{filler()} {' '.join(parts[:keep]).upper()}, {filler()}")
    grams = lambda ws, n: {tuple(ws[k : k + n]) for k in range(len(ws) - n + 1)}
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    expected = set()
    for i, item in enumerate(items):
        if ws := split(item):
            n = min(5, len(ws))
            expected |= {(d, i) for d, t in enumerate(texts) if len(grams(split(t), n) & grams(ws, n)) >= 0.8 * len(grams(ws, n))}
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(frame(spark, texts), known).collect()} == expected


def test_url_rules_and_regression(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "example.com", "/de/")]
    labelled = [(f"http://{a}{b}.example.org/x", a == "casino") for a in ("casino", "library") for b in range(40)]
    pages = ["HTTP://WWW.Example.NET/en/1?x", "http://example.net?/en/", "https://notexample.com/de/", "x://a.example.com/de/#y", None, "no scheme", "http://casino-9.org/"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    known = spark.createDataFrame(labelled, "url string, blocked boolean").withColumn("blocked", F.col("blocked").cast("int"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, rules, known).collect()}
    assert found[0] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.net", "", None, found[1][3])
    assert found[2][:3] == ("notexample.com", "/de/", None)
    assert found[3] == ("a.example.com", "/de/", "example.com/de/", "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][3] == "block"


def test_entropy_difference_prefers_the_target(spark):
    rng = random.Random(6)
    plain, other = "the cat sat on a mat by the door".split(), "stock fell as bond rate rose again today".split()
    make = lambda ws: " ".join(rng.choice(ws) for _ in range(60))
    docs = ODD + [make(plain) for _ in range(30)] + [make(other) for _ in range(30)]
    target = spark.createDataFrame([(make(plain),) for _ in range(30)], "text string")
    found = {r.doc_id: r for r in cross_entropy.entropy_difference(frame(spark, docs), target).collect()}
    assert found[0].n_tokens == found[1].n_tokens == 0 and found[0].score is None
    assert max(found[i].score for i in range(10, 40)) < min(found[i].score for i in range(40, 70))


@pytest.mark.parametrize("frequent", [0, 5, 65_000])
def test_entropy_difference_matches_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(cross_entropy, "FREQUENT", frequent)
    rng = random.Random(8)
    make = lambda k: " ".join(f"w{int(rng.paretovariate(0.7)) % k}" for _ in range(rng.randrange(40)))
    corpora = [[t or "" for t in ODD] + [make(300) for _ in range(60)], [make(90) for _ in range(40)]]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [[ws for t in texts if (ws := WORD.findall(t.translate(lower)))] for texts in corpora]
    words = [Counter(w for ws in texts for w in ws) for texts in split]
    pairs = [Counter(p for ws in texts for p in zip([None, *ws], ws)) for texts in split]
    every = words[0] + words[1]

    def loss(k, before, word, own):
        room = len(words[k]) + 1
        single = (words[k][word] + room * every[word] / every.total()) / (words[k].total() + room)
        context = len(split[k]) if before is None else words[k][before]
        return -math.log((pairs[k][before, word] - own[before, word] + 100 * single) / (context + 100))

    target = spark.createDataFrame([(t,) for t in corpora[1]], "text string")
    for row in cross_entropy.entropy_difference(frame(spark, corpora[0]), target).collect():
        ws = WORD.findall(corpora[0][row.doc_id].translate(lower))
        assert row.n_tokens == len(ws)
        if ws:
            own = Counter(zip([None, *ws], ws))
            expected = sum(loss(1, b, w, Counter()) - loss(0, b, w, own) for b, w in zip([None, *ws], ws)) / len(ws)
            assert math.isclose(row.score, expected, abs_tol=1e-4)


def test_repeated_rows_score_alike_and_keep_their_length(spark):
    texts = ["a b c a b", "a b d", "", "e f g e"]
    target = spark.createDataFrame([("a b c",)], "text string")
    found = cross_entropy.entropy_difference(frame(spark, texts, repeated=2), target).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == [(0, 5), (1, 3), (2, 0), (2, 0), (3, 4), (3, 4)]
    assert len({r.score for r in found if r.doc_id == 3}) == 1


def test_own_names_do_not_make_a_text_foreign(spark):
    rng = random.Random(9)
    plain, foreign = [f"p{i}" for i in range(40)], [f"f{i}" for i in range(40)]
    draw = lambda words, n: [rng.choice(words) for _ in range(n)]
    named = [" ".join(f"name{i}x{k % 3}" if k % 6 == 0 else w for k, w in enumerate(draw(plain, 120))) for i in range(20)]
    mixed = [" ".join(rng.sample(draw(plain, 60) + draw(foreign, 60), 120)) for _ in range(20)]
    rest = [" ".join(draw(foreign, 120)) for _ in range(60)]
    target = spark.createDataFrame([(" ".join(draw(plain, 120)),) for _ in range(60)], "text string")
    found = {r.doc_id: r.score for r in cross_entropy.entropy_difference(frame(spark, named + mixed + rest), target).collect()}
    assert max(found[i] for i in range(20)) < min(found[i] for i in range(20, 40))


def test_rare_words_tell_texts_apart(spark):
    many = [" ".join(f"w{i}" for i in range(k, k + 1000)) for k in range(0, 70_000, 1000)] * 4
    ours, theirs = (" ".join(f"{name}{i}" for i in range(50)) for name in ("ours", "theirs"))
    target = spark.createDataFrame([(ours,)], "text string")
    found = {r.doc_id: r.score for r in cross_entropy.entropy_difference(frame(spark, [ours, theirs, *many]), target).collect()}
    assert found[0] < found[1] - 0.5


def test_lexicon_catches_misspellings_and_knows_quotation():
    automaton = toxicity.TermAutomaton(["idiot$", "lowei", "scum$"])
    edits = {w: automaton.match(w) for w in ("idiot", "idot", "idiiot", "1diot", "idioten", "loweiabc", "lowe", "lowex", "scun", "")}
    assert edits == {"idiot": 0, "idot": 1, "idiiot": 1, "1diot": 1, "idioten": None, "loweiabc": 0, "lowe": None, "lowex": None, "scun": None, "": None}
    abuse, quoted = (toxicity.context_features(t, {"idiot": 0}) for t in ("you are an idiot and always were", 'she said "idiot" is a rude word'))
    assert abuse[0] > 0 == abuse[-1] and quoted[-1] > 0 == quoted[0]


def test_stem_counts_only_where_repeated():
    automaton = toxicity.TermAutomaton(["lowei", "scum$"])
    filler = " word" * 250  # made up for the test, like the stems
    texts = ["loweia then loweib", "loweia once", "loweia and loweib" + filler, "one scum" + filler, "", None]
    assert [bool(row.any()) for row in toxicity.text_features(automaton, texts)] == [True, False, False, True, False, False]
    assert toxicity.repeated_stems(["loweia", "loweib", "low"], {"lowei", "low"}) == {"lowei"}


@pytest.mark.parametrize("module, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_on_held_out_rows_and_without_labels(spark, module, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = module(docs, labels).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.94
    few = module(frame(spark, ODD), labels.limit(0)).collect()
    assert len(few) == len(ODD) and all(0 <= r.score <= 1 for r in few)
    assert spark.range(1).select(held_out(F.lit(7))).first()[0] in (True, False)


@pytest.mark.parametrize("module, score, label", [(quality, quality.quality_scores, "quality"), (toxicity, toxicity.toxicity_scores, "toxic")])
def test_scores_follow_the_share_of_each_class_and_not_the_sample(spark, monkeypatch, module, score, label):
    monkeypatch.setattr(module, "TRAINING_TEXTS", 500)
    docs = frame(spark, ["nothing here tells the classes apart"] * 4000)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias(label))
    assert all(0.75 < row.score < 0.85 for row in score(docs, labels).limit(5).collect())


def test_quality_learns_from_every_passage(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality.AttentionModel, "fit", lambda self, x, first, *rest: seen.extend(np.diff(first)))
    docs = frame(spark, ["word " * 64 * 100] * 40)
    quality.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    assert seen and set(seen) == {100}


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_empty_tables_and_texts(spark, texts):
    docs = frame(spark, texts)
    assert passages.remove_repeats(docs).count() == len(texts)
    assert similar.similar_documents(docs).count() == len(texts)
    assert repetition.repetition_rules(docs).count() == len(texts)
    assert bpe.encode_texts(docs).count() == len(texts)
    assert cross_entropy.entropy_difference(docs, docs).count() == len(texts)
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.contained_items(docs, items).count() == 0
