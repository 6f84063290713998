"""Models learned from the corpus: languages and text likelihoods."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from netpulse.llm import language, language_model


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]", lower) if w]


def test_base_scores_equal_the_formula(spark, docs, texts, no_docs):
    training = {k for k in texts if k % 4}
    counts = Counter(w for k in training for w in [*words(texts[k]), None])
    total, distinct = counts.total(), len(counts)
    found = {r["doc_id"]: r for r in language_model.score_texts(docs.selectExpr("*", "doc_id % 4 != 0 as t"), "t").collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        tokens = [*words(text), None]
        row = found[key]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert row["train_tokens"] == total
        expected = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert row["score"] < 0
    assert language_model.score_texts(no_docs.selectExpr("*", "true as t"), "t").count() == 0


def test_filter_returns_counts_within_a_level():
    rnd = np.random.default_rng(1)
    grams, counts = np.arange(0, 200_000, 2), rnd.integers(1, 10_000, 100_000)
    known = language_model.LogCountFilter()
    known.add(grams, counts)
    found = known.counts(grams)
    assert (found <= counts * 1.0001).mean() > 0.999 and (found * language_model.LEVEL > counts * 0.999).all()
    assert (known.counts(grams + 1) > 0).mean() < 0.001


def plain_score(text: str, counts: Counter) -> float:
    """The n-gram model's score with counts from a dictionary, rounded like the filter's."""
    rounded = lambda gram: language_model.LEVEL ** math.floor(math.log(counts[gram], language_model.LEVEL) + 1e-9) if counts[gram] else 0
    symbols, total = [*text, None], 0.0
    for end in range(1, len(symbols) + 1):
        chance = 1 / (0x110000 + 1)
        for order in range(1, min(end, language_model.ORDER) + 1):
            gram = tuple(symbols[end - order : end])
            around = rounded(gram[:-1])
            chance = (min(rounded(gram), around) + language_model.PRIOR * chance) / (around + language_model.PRIOR)
        total += math.log10(chance)
    return total


def test_scores_equal_a_plain_model(docs, texts):
    lower = {k: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for k, t in texts.items()}
    counts = Counter()
    for key, text in lower.items():
        symbols = [*text, None]
        if key % 4:
            for order in range(language_model.ORDER + 1):
                first = max(order, 1)
                counts.update(tuple(symbols[end - order : end]) for end in range(first, len(symbols) + 1))
    found = language_model.score_texts(docs.selectExpr("*", "doc_id % 4 != 0 as t"), "t").collect()
    short = [r for r in found if len(lower[r["doc_id"]]) < 2000]
    assert len(short) > 70
    for row in short:
        # The filter takes a few n-grams for ones that occurred.
        assert row["score"] == pytest.approx(plain_score(lower[row["doc_id"]], counts), rel=0.01)


def test_pieces_of_texts_give_the_same_n_grams(monkeypatch):
    texts = [b"abcabcabd ", " été été ".encode(), b" ", "漢字漢字漢 ".encode()]
    joined, sizes = b"".join(texts), np.array([len(t) for t in texts])
    whole = next(language_model.text_grams(joined, sizes))
    expected = dict(zip(*(c.tolist() for c in whole.counts(np.ones(4, bool)))))
    monkeypatch.setattr(language_model, "PIECE_BYTES", 3)
    found = Counter()
    for part in language_model.text_grams(joined, sizes):
        found.update(dict(zip(*(c.tolist() for c in part.counts(np.ones(4, bool))))))
    assert found == expected


def test_phrases_seen_in_training_score_higher_in_any_script(spark):
    # Made-up phrases: the first of each pair is learned, the second has other characters of its script.
    pairs = [("red stone river", "quick jumpy fox"), ("漢字文章例", "日本語入力"), ("мир труд май", "щёголь съел"), ("😀😁😂", "🚀🚁🚂")]
    rows = [(0, seen, True) for seen, _ in pairs for _ in range(100)]
    rows += [(1 + 2 * i + k, text, False) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, t boolean")
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, "t").collect()}
    for i, (seen, unseen) in enumerate(pairs):
        assert found[1 + 2 * i] / len(seen) > found[2 + 2 * i] / len(unseen) + 1


# Made-up languages: words drawn from different letters.
ALPHABETS = {"aa": "etaoin ", "bb": "rstlne ", "cc": "éàôèu "}


def made_up(lang: str, rnd: random.Random, size: int) -> str:
    return "".join(rnd.choices(ALPHABETS[lang], k=size))


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    rows = [(lang, made_up(lang, rnd, 400)) for lang in ALPHABETS for _ in range(30)] + [(None, "x"), ("aa", None)]
    references = language.sample_references(spark.createDataFrame(rows, "lang string, text string"))
    assert references.keys() == ALPHABETS.keys()
    held_out = [(i, made_up(list(ALPHABETS)[i % 3], rnd, 20 + 40 * i)) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "12 !? \n"), (103, "e")]
    docs = spark.createDataFrame([*held_out, *odd], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, references).collect()}
    assert sum(found[i]["lang_pred"] == list(ALPHABETS)[i % 3] for i, _ in held_out) >= 57
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (100, 101, 102))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.sample_references(spark.createDataFrame([], "lang string, text string")) == {}


def test_languages_of_several_scripts_are_told_apart():
    rnd = random.Random(8)
    letters = lambda first, n: [chr(first + k) for k in range(n)]
    # Made-up languages of made-up words; the last three have most of their letters in common.
    scripts = {"latin": letters(0x61, 26), "cyrillic": letters(0x430, 32), "greek": letters(0x3B1, 17)}
    scripts |= {f"han{k}": letters(0x4E00 + 50 * k, 300) for k in range(3)}
    words = {lang: ["".join(rnd.choices(own, k=rnd.randint(2, 4))) for _ in range(200)] for lang, own in scripts.items()}
    made = lambda lang, n: "".join(rnd.choices(words[lang], k=n // 3))
    parser = language.Parser({lang: made(lang, 6000) for lang in scripts})
    held_out = [lang for lang in scripts for _ in range(20)]
    found = parser.predict([made(lang, 200) for lang in held_out])
    assert [lang for lang, _ in found] == held_out


def test_suffix_automaton_accepts_exactly_the_substrings():
    rnd = random.Random(6)
    symbols = rnd.choices(range(3), k=60)
    automaton = language.suffix_automaton(symbols)

    def accepts(part: list[int]) -> bool:
        state = 0
        for symbol in part:
            if symbol not in automaton[state]:
                return False
            state = automaton[state][symbol]
        return True

    inside = {tuple(symbols[i:j]) for i in range(60) for j in range(i + 1, 61)}
    assert all(accepts(list(p)) for p in inside)
    for _ in range(2000):
        part = rnd.choices(range(3), k=rnd.randint(1, 9))
        assert accepts(part) == (tuple(part) in inside)
