"""Corpus operators against plain computations on small tables. All texts are made up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import (decontamination, license_notices, license_scan, main_text, near_duplicates, personal_data,
                          quality_rules, repeated_passages, source_mixing, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, known string"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated rows and keys, nulls, empty and long texts."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 6) + str(rng.randint(0, 30)) for _ in range(n))
    base, passage = prose(150).split(), prose(30)
    texts = [None, "", " \n ", "one two", "one two", "One TWO", prose(6000), passage]
    for i in range(40):
        copy = list(base)
        for at in rng.sample(range(150), i % 5):
            copy[at] = prose(1)
        texts.append(" ".join(copy))
    texts += [f"{prose(40)}\n{passage} {prose(20)}" for _ in range(20)] + [" ".join(base)] * 5
    out = [(i, t, ["en", "de", None][i % 3], ["a", "b", "b", None][i % 4], 0, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[10], (12, prose(60), "en", "a", 0, "x", "y"), (None, texts[9], None, None, 0, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_all_pairs(docs, rows, percent):
    sets = []
    for r in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = collections.defaultdict(lambda: None)
    for r, g in zip(rows, group):
        if r[0] is not None:
            least[g] = r[0] if least[g] is None else min(least[g], r[0])
    want = [(r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group)]
    got = [tuple(r) for r in near_duplicates.near_duplicate_groups(docs, percent).collect()]
    assert sorted(want, key=str) == sorted(got, key=str)


@pytest.mark.parametrize("least", [0.8, 0.6])
def test_pairs_at_the_asked_similarity_are_proposed(least):
    rng = np.random.default_rng(2)
    for size in (300, 3000, 30000):
        both = int(size * 2 * least / (1 + least)) + 1
        for _ in range(40):
            pool = rng.integers(0, 2**63, 2 * size - both).astype(np.uint64)
            sets = [np.unique(pool[:size]), np.unique(pool[size - both :])]
            sketches = np.frombuffer(b"".join(map(near_duplicates.parity_sketch, sets)), np.uint64).reshape(2, -1)
            assert near_duplicates.spanning_pairs(np.array([float(size)] * 2), sketches, least) == [(0, 1)]


def test_large_bucket_forest_connects_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.r_[base[rng.permutation(300)[: 300 - k]], rng.integers(0, 2**63, k).astype(np.uint64)])
            for k in rng.integers(0, 60, 120)]
    sketches = np.frombuffer(b"".join(map(near_duplicates.parity_sketch, sets)), np.uint64).reshape(len(sets), -1)
    similar = lambda i, j: (b := len(np.intersect1d(sets[i], sets[j]))) >= 0.85 * (len(sets[i]) + len(sets[j]) - b)

    def groups(pairs):
        g = list(range(len(sets)))
        for i, j in pairs:
            if g[i] != g[j] and similar(i, j):
                g = [g[j] if x == g[i] else x for x in g]
        return {tuple(i for i in range(len(g)) if g[i] == x) for x in g}

    some = near_duplicates.spanning_pairs(np.array([float(len(s)) for s in sets]), sketches, 0.8)
    assert len(some) <= 3 * len(sets)
    assert groups(some) == groups([(i, j) for i in range(len(sets)) for j in range(i)])


def test_long_texts_near_the_threshold_are_linked_as_all_pairs_link_them(spark):
    rng = random.Random(12)
    base, texts = [str(rng.randint(0, 10**9)) for _ in range(2000)], []
    for _ in range(120):
        copy = list(base)
        for at in rng.sample(range(2000), rng.randint(17, 18)):
            copy[at] = str(rng.randint(0, 10**9))
        texts.append(" ".join(copy))
    sets = [near_duplicates.shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if group[i] != group[j] and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


@pytest.mark.parametrize("window", [13, 26, 5])
def test_repeated_passages_equal_a_dictionary_of_windows(docs, rows, window):
    first = {}
    for r in rows:
        w = words(r[1])
        for i in range(len(w) - window + 1) if r[0] is not None else ():
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, r[0]), r[0])
    want = []
    for r in rows:
        w, gone = words(r[1]), set()
        for i in range(len(w) - window + 1) if r[0] is not None else ():
            if first[tuple(w[i : i + window])] < r[0]:
                gone.update(range(i, i + window))
        want.append((r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in repeated_passages.remove_repeated_passages(docs, window).collect()]
    assert sorted(want, key=str) == sorted(got, key=str)


def test_main_text_leaves_out_page_furniture():
    page = """<html><body><header>Site</header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div><article>
      <h1>T &amp; x</h1><p>One two, <b>three</b>.<p>Short<br>line <span class="ad">buy</span> on<ul><li>item a<li>item b</ul>
      <div class=comments><p>nice!</p></div><form>mail</form><script>if(a<b){"</p>"}</script></article><aside>side</aside>"""
    assert main_text.main_text(page) == "T & x\nOne two, three.\nShort line on\nitem a\nitem b"
    assert [main_text.main_text(p) for p in (None, "", "<nav>x</nav>", "a &lt;b>  c")] == ["", "", "", "a <b> c"]


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><div class="post"><h1>Title</h1><p>One two, three.</p></div><div class="sidebar">More</div></div>',
    '<div id="search-content"><article><h1>Title</h1><p>One two, three.</p></article></div><div class="related"><article>x</article></div>',
    '<div class="ad">An advertisement that is longer than the article.</div><article><h1>Title</h1><p>One two, three.</p></article>',
    '<article><header class="entry-header"><h1>Title</h1></header><p>One two, three.</p><div class="share">Send</div></article>',
    '<article><h1>Title</h1><div class="related-work"><p>One two, three.</p></div><div class="share-buttons">Send</div></article>',
    '<div><h1>Title</h1><p>One two, three.</p></div><div id="comments"><h1>All comments</h1><p>A comment, much longer than the post, it seems.</p></div>',
    '<div><h1>Title</h1><p>One two, three.</p></div><div class="comment-list"><article class="comment"><h2>x</h2><p>So long, so long, so long, so long.</p></article></div>',
])
def test_article_in_an_element_named_like_furniture_is_kept(page):
    assert main_text.main_text(page) == "Title\nOne two, three."


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, rows, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    assert token_files.encodes_words(tokenizer.to_str()) == (name == "word_bpe_49k.json")
    want = []
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]
        want.append((r[0], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = sorted(token_files.tokenized_documents(docs, path).collect(), key=lambda r: r["start"])
    assert sorted(want, key=str) == sorted([(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got], key=str)
    assert [r["start"] for r in got] == [sum(x["n_tokens"] for x in got[:i]) for i in range(len(got))]
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert ids == sorted(ids)


def test_word_encoder_equals_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    whole, encoder, rng = Tokenizer.from_str(text), token_files.WordEncoder(text), random.Random(3)
    parts = ["a", "B", "é", "'s", "'", "İ", "Σ", " ", "\n", " ", "1", ".", ",!", "<|endoftext|>", "日", "́", "x'll", "|"]
    for _ in range(3000):
        t = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode([t])[0], encoder.type).tolist() == whole.encode(t, add_special_tokens=False).ids


def test_benchmark_items_are_found_in_any_order(spark):
    item = "Alpha beta gamma delta epsilon zeta, eta theta iota kappa lambda mu."
    turned = "x y eta theta iota kappa lambda mu and then alpha beta gamma delta epsilon zeta z"
    docs = spark.createDataFrame([(1, f"so {item.upper()} end"), (2, turned), (3, "alpha beta gamma delta epsilon only"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["n_tiles"]) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 7, 1), (2, 7, 2)}
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame(
        [(1, "He asked: capital of France? Nobody knew."), (2, "the capital and France"), (3, "答え:日本の首都はどこですか。以上"), (4, "日本は首都"), (5, "yes"),
         (6, "capital of France " * 50000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Capital of France?"), (2, "日本の首都はどこですか?"), (3, "Yes")], "item_id long, text string")
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 1), (3, 2), (6, 1)]
    assert (5, 3) in {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(docs, items, least_words=1).collect()}


def test_toxicity_without_labels(docs, rows):
    model = toxicity.train_toxicity(docs.withColumn("toxic", F.lit(None).cast("int")))
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and {r["score"] for r in scored} == {0.5}


def test_mixed_rows_keep_columns_of_any_name(docs):
    named = docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(("_key", "_copies", "_wanted", "_copy", "_row"))])
    got = source_mixing.mixed_documents(named)
    assert got.columns == named.columns and got.subtract(named).count() == 0


def test_toxic_words_are_learned():
    rng = random.Random(5)
    prose = lambda bad: " ".join([str(rng.randint(0, 3000)) for _ in range(60)] + ["vilefool"] * bad + ["end."])
    labels = np.array([i % 5 == 0 for i in range(600)], float)
    model = toxicity.ToxicityModel().fit([prose(int(y)) for y in labels[:400]], labels[:400])
    scores = model.score([prose(int(y)) for y in labels[400:]])
    assert scores[labels[400:] == 1].min() > scores[labels[400:] == 0].max()
    assert ((model.score([None, "", "x"]) >= 0) & (model.score([None, "", "x"]) <= 1)).all()


def test_mix_meets_targets(docs, rows):
    got = source_mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and sorted(got["size"]) == sorted(len(words(r[1])) for r in rows)
    assert (got.taken <= 2 * got["size"]).all() and (got.target <= 2 * got.source_size + 1e-6).all()
    sources = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sources.taken - sources.target) <= 1.001).all()
    assert abs(sources.target.sum() - 1.5 * got["size"].sum()) < 1e-3
    again = source_mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, got.itertuples(index=False)))


def test_license_notice_with_a_changed_word(spark):
    text = "Intro. This work was licensed under the GNU General Public License, version 3. More text"
    docs = spark.createDataFrame([(1, text), (2, "no licence at all here"), (3, None)], "doc_id long, text string")
    (hit,) = license_scan.scan_licenses(docs).collect()
    assert (hit["doc_id"], hit["license"]) == (1, "GPL-3.0") and 0.9 < hit["coverage"] < 1
    assert text[hit["start"] : hit["end"]] == "This work was licensed under the GNU General Public License, version 3"


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Licensed under the GNU Affero General Public License v3.0", "AGPL-3.0"), ("Released under the GPLv3.", "GPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
     "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", "CC-BY-NC-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
     "the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("Released under the CC0 licence", "CC0-1.0"),
    ("SPDX-License-Identifier: EPL-2.0", "EPL-2.0"), ("This work is licensed under the GNU General Public License, version 9.", None),
    *[(f"{license_notices.BSD_TWO} provided with the distribution.{clause} THIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS", name)
      for clause, name in (("", "BSD-2-Clause"), (" 3. Neither the name of the University nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written permission.", "BSD-3-Clause"))],
])
def test_license_and_version_are_told_apart(spark, text, name):
    docs = spark.createDataFrame([(1, f"Some words. {text}")], "doc_id long, text string")
    assert [r["license"] for r in license_scan.scan_licenses(docs).collect()] == [name] * (name is not None)


def test_base_spans_equal_plain_patterns():
    rng, email = random.Random(1), re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(20000):
        t = "".join(rng.choice("a@.b1+ -(9%0") for _ in range(rng.randint(0, 30)))
        assert [s[1:] for s in personal_data.base_spans(t) if s[0] == "email"] == [m.span() for m in email.finditer(t)]


def test_model_finds_held_out_spans():
    weights = personal_data.trained_weights()
    for text, truth in personal_data.example_texts(200, seed=99):
        _, found = personal_data.find_spans(text, weights)
        fixed = personal_data.base_spans(text)
        more = {(s, e, personal_data.LEARNED.index(k)) for k, s, e in found if k in personal_data.LEARNED and (k, s, e) not in fixed}
        # a number that happens to match a fixed pattern keeps that kind
        assert more == {t for t in truth if not any(b < t[1] and t[0] < e for _, b, e in fixed)}, text


@pytest.mark.parametrize("text, kind, found", [  # made-up numbers in the shapes of several countries
    ("My DNI 12345678Z is old", "national_id", "12345678Z"), ("password: hunter2x9", "secret", "hunter2x9"),
    ("IBAN DE89 3704 0044 0532 0130 00 bitte", "account", "DE89 3704 0044 0532 0130 00"), ("call 0033 1 23 45 67 89 now", "phone", "0033 1 23 45 67 89"),
    ("mon numéro est le 06 12 34 56 78.", "phone", "06 12 34 56 78"), ("In 2019 12 000 people paid 3 400 000 euros", None, None),
    ("Room x86 and steps 1 2 3 4 5", None, None)])
def test_numbers_of_several_countries(text, kind, found):
    _, spans = personal_data.find_spans(text, personal_data.trained_weights())
    assert [(k, text[s:e]) for k, s, e in spans] == ([(kind, found)] if kind else [])


def test_very_long_numbers_and_lists():
    weights = personal_data.trained_weights()
    assert len(personal_data.find_spans("555-123-4567 " * 20000, weights)[1]) == 20000
    assert personal_data.base_spans("1" * 300000) == [] and personal_data.base_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


def test_quality_counts_and_verdict(spark, docs, rows):
    got = quality_rules.judge_quality(docs).collect()
    want = []
    for r in rows:
        w = words(r[1])
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = collections.Counter(grams)
        repeated = {p for i, g in enumerate(grams) if count[g] > 1 for p in (i, i + 1, i + 2)}
        want.append((r[0], len(w), sum(map(len, w)), len(repeated)))
    assert sorted(want, key=str) == sorted([(r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in got], key=str)
    rng = random.Random(6)
    prose = [" ".join("a" * rng.randint(1, 9) + str(rng.randint(0, 9999)) for _ in range(rng.randint(80, 300))) for _ in range(150)]
    junk = [" ".join(w + "%%%" for w in p.split()) for p in prose[:5]]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.judge_quality(table).filter("not kept").collect()} == set(range(150, 155))


def test_junk_of_rare_sources_and_languages_is_rejected(spark):
    rng = random.Random(7)
    prose = [" ".join("a" * rng.randint(1, 9) + str(rng.randint(0, 9999)) for _ in range(rng.randint(80, 300))) for _ in range(160)]
    junk = lambda p: " ".join(w + "%%%" for w in p.split())
    rows = [(i, p, "en", "a") for i, p in enumerate(prose[:150])]
    rows += [(200, junk(prose[150]), "en", "rare"), (201, prose[151], "en", "rare"), (202, junk(prose[152]), "xx", "a"), (203, prose[153], "xx", None)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows) and all(r["distance"] is not None for r in got)
    assert {r["doc_id"] for r in got if not r["kept"]} == {200, 202}


def test_empty_tables(docs):
    none = docs.limit(0)
    for run in (near_duplicates.near_duplicate_groups, repeated_passages.remove_repeated_passages, source_mixing.mix_sources,
                token_files.tokenized_documents, license_scan.scan_licenses, personal_data.find_personal_data, quality_rules.judge_quality):
        assert run(none).count() == 0
