"""Spelling variants against a comparison of all word pairs.  The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from netpulse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        good = near and -near[0][0] >= 2 * n
        forms[word] = near[0][1] if good else None
        found[word] = (n, len(near), -near[0][0] if good else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, *found[word])
    return found


def made_up_words(rnd: random.Random) -> dict[str, int]:
    """Words of few letters, so that many are near, some anagrams and some very long."""
    words = {"".join(rnd.choices("abcé", k=rnd.randint(5, 7))) for _ in range(700)}
    words |= {"".join(rnd.choices("abcdefghijklmnopqrstuvwxyzàÿ", k=9)) for _ in range(200)}
    words |= {"y" * 3000, "y" * 2999, "y" * 1500 + "z" + "y" * 1499, "漢字かな交"}
    return {word: rnd.choice([3, 3, 6, 12, 24, 50, 100]) for word in sorted(words)}


def found_groups(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling.Cells.__init__, "__defaults__", (cell_words,))
    words = made_up_words(random.Random(5))
    table = spark.createDataFrame([(w, n, "own") for w, n in words.items()], "word string, n long, form string")
    assert found_groups(spelling.group_variants(table)) == expected(words)


def test_words_are_counted_over_all_texts(spark, docs, texts):
    import re

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = {i: (t or "").translate(str.maketrans(upper, upper.lower())) for i, t in texts.items()}
    counts = Counter(w for t in lower.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    found = {r["word"]: r["n"] for r in spelling.count_words(spelling.letter_runs(docs)).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark, no_docs):
    assert spelling.group_variants(spelling.count_words(spelling.letter_runs(no_docs))).count() == 0
