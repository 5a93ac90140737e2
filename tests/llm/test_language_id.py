"""Language names on held-out texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from riskloom.llm import language_id as L

WORDS = {
    "en": "the and of to in that with which from this there were have would their when people over after house river morning through",
    "de": "der die und das nicht mit ein sich auf für über nach durch zwischen straße schön haus wasser morgen leute immer wieder",
    "nl": "het een van en niet met zich voor over tussen straat mooi huis water ochtend mensen altijd weer naar door zij hebben",
    "el": "και το της από για με που είναι στην δεν σπίτι νερό πρωί άνθρωποι πάντα δρόμος όμορφο μετά μέσα όταν",
    "ja": "これ は 日本語 の 文章 です 私 たち は 学校 に 行き ます 今日 の 天気 は とても いい です ね",
}


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)) + f", {rng.randint(1, 99)}!"
    rows = [(i, prose(lang, rng.randint(4, 60)), lang, 1.0, 2) for i, lang in enumerate(list(WORDS) * 60)]
    return spark.createDataFrame([*rows, (None, "the house", None, 1.0, 2), (7, None, "en", 1.0, 2)], "doc_id long, text string, lang string, score double, number int")


@pytest.fixture(scope="module")
def filters(texts):
    return L.train_filters(texts.filter("doc_id % 3 != 0"))


def test_held_out_texts(texts, filters):
    held_out = texts.filter("doc_id % 3 = 0")
    found = {r["doc_id"]: r["lang_pred"] for r in L.identify_languages(held_out, filters).collect()}
    right = [found[r["doc_id"]] == r["lang"] for r in held_out.collect()]
    assert np.mean(right) >= 0.97


def test_odd_texts(spark, texts, filters):
    long = "die straße und das haus " * 120_000
    odd = [(1, None), (2, ""), (3, "12 + 7 = 19 !!"), (4, long), (None, "the river and the people"), (6, "ξ"), (6, "ξ"), (7, "THE PEOPLE WERE THERE")]
    got = L.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), filters).collect()
    named = [(r["doc_id"], r["lang_pred"]) for r in got]
    assert sorted(named[:5], key=str) == sorted([(1, "und"), (2, "und"), (3, "und"), (4, "de"), (None, "en")], key=str)
    assert named[5] == named[6] and named[5][1] in WORDS and named[7] == (7, "en")
    assert all(0 <= r["score"] <= 1 for r in got) and [r["score"] for r in got[:3]] == [0, 0, 0]
    assert L.identify_languages(texts.filter("false"), filters).count() == 0


def test_without_labelled_texts(texts):
    filters = L.train_filters(texts.filter("lang is null"))
    assert {r["lang_pred"] for r in L.identify_languages(texts.limit(5), filters).collect()} == {"und"}


def test_more_languages_than_one_word_of_bits(spark):
    alphabet = [chr(c) for c in range(0x4E00, 0x4E00 + 700)]
    names = [f"l{i:02d}" for i in range(70)]
    rows = [("".join(alphabet[10 * i : 10 * i + 10]) * 3, name) for i, name in enumerate(names)]
    filters = L.train_filters(spark.createDataFrame(rows, "text string, lang string"))
    chance = filters.chance()
    assert [filters.predict(text, chance)[0] for text, _ in rows] == names


def test_filters_hold_every_ngram_of_their_language():
    grams = np.concatenate(list(L._grams("Über die Straße")))
    bits = np.zeros((1, 1 << L.SLOT_BITS), dtype=np.uint64)
    for slots in L._slots(grams):
        bits[0, slots] |= np.uint64(1)
    filters = L.LanguageFilters(["de"], bits)
    assert filters.predict("über die straße", filters.chance()) == ("de", 1.0)
