"""Texts connected by common n-grams, against a comparison of all pairs.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netpulse.llm import ngram_join


def grams(text: str | None, size: int = 4) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]", lower) if w]
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1))


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: grams(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def near_copies(rnd: random.Random) -> dict[int, str]:
    """Families of texts a few words apart, some just within and some just beyond the limit, that share a passage."""
    words = [f"w{k}" for k in range(3000)]
    passage = rnd.choices(words, k=40)
    texts = []
    for size in (1, 3, 4, 5, 12, 30, 60, 120, 400):
        first = rnd.choices(words, k=size) + (passage if size > 20 else [])
        for _ in range(22):
            copy = list(first)
            for _ in range(rnd.choice([0, 1, 1, 2, size // 40, size // 25, size // 12])):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    return {(k * 53 + 7) % 1999: t for k, t in enumerate(texts)}


def found_components(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r["doc_id"]: (r["n_grams"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("block_grams", [ngram_join.BLOCK_GRAMS, 900])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_grams):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", block_grams)
    texts = near_copies(random.Random(9))
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, node int")
    assert found_components(ngram_join.connected_texts(table.repartition(6))) == expected(texts)


def test_odd_texts(spark, docs, texts, no_docs):
    assert found_components(ngram_join.connected_texts(docs)) == expected(texts)
    assert ngram_join.connected_texts(no_docs).count() == 0
    repeated = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (1, "A B C D"), (3, None)], "doc_id long, text string")
    rows = sorted(tuple(r) for r in ngram_join.connected_texts(repeated).collect())
    assert rows == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_texts_are_moved_once_however_many_groups_they_share(spark, monkeypatch):
    rnd, moved, links = random.Random(4), [], ngram_join._links

    def counted(rows, sets, percent):
        moved.append(rows.select("node").join(sets.select("node", "grams"), "node").agg(F.sum(F.length("grams"))).first()[0] // 8)
        return links(rows, sets, percent)

    monkeypatch.setattr(ngram_join, "_links", counted)
    # As in a large table, where all buckets are full and rare n-grams aren't told apart.
    monkeypatch.setattr(ngram_join, "_gram_levels", lambda docs, size: np.zeros(1 << ngram_join.BUCKET_BITS, np.uint64))
    words = [f"w{k}" for k in range(9000)]
    # Near copies that form several components, and long texts that have half in common.
    first, passage, near, long = rnd.choices(words, k=300), rnd.choices(words, k=3000), [], []
    for _ in range(5):
        version = list(first)
        for k in rnd.sample(range(300), 3):
            version[k] = rnd.choice(words)
        for _ in range(6):
            copy = list(version)
            copy[rnd.randrange(300)] = rnd.choice(words)
            near.append(" ".join(copy))
    for _ in range(12):
        long.append(" ".join(passage + rnd.choices(words, k=3000)))
    texts = dict(enumerate(near + long))
    found = found_components(ngram_join.connected_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert found == expected(texts)
    assert 2 < len({component for _, component in found.values()}) - len(long) < 30
    assert sum(moved) <= sum(len(grams(text)) for text in near)


@pytest.mark.parametrize("least, most", [(ngram_join.LEAST_PARTS, ngram_join.MOST_PARTS), (2, 4)])
def test_profiles_rule_out_no_link(monkeypatch, least, most):
    monkeypatch.setattr(ngram_join, "LEAST_PARTS", least)
    monkeypatch.setattr(ngram_join, "MOST_PARTS", most)
    rnd = np.random.default_rng(3)
    core = rnd.integers(0, 1 << 56, 1150, np.uint64)
    # Sizes on both sides of 1024, from which on profiles have more parts.
    sets = [np.unique(np.append(rnd.choice(core, rnd.integers(950, 1150), False), rnd.integers(0, 1 << 56, 20, np.uint64))) for _ in range(40)]
    sizes, profiles, tables, linked = np.array([len(s) for s in sets]), [ngram_join._profile(s) for s in sets], {}, 0
    for k, asked in enumerate(sets):
        may = set(ngram_join._may_link(sizes, profiles, k, np.arange(40), 85, tables).tolist())
        near = {j for j, s in enumerate(sets) if 100 * len(np.intersect1d(s, asked)) >= 85 * len(np.union1d(s, asked))}
        assert near <= may
        linked += len(near)
    assert 40 < linked < 1600


def test_tree_finds_every_link():
    rnd = random.Random(2)
    for _ in range(60):
        core = rnd.sample(range(400), 40)
        sets = [sorted(set(rnd.sample(core, rnd.randint(30, 40)) + rnd.sample(range(400), rnd.randint(0, 5)))) for _ in range(40)]
        for asked in sets:
            tree = ngram_join.PrefixTree()
            for k, grams_ in enumerate(sets):
                tree.add(grams_, k, k)
            near = {k for k, s in enumerate(sets) if 100 * len(set(s) & set(asked)) >= 85 * len(set(s) | set(asked))}
            assert {b for _, b in tree.connect(asked, -1, -1)} == near


def test_wanted_texts_are_picked_in_the_step_that_reads_them(spark, capsys):
    docs = spark.createDataFrame([(i, f"a b c d {i}") for i in range(200)], "id long, text string")
    wanted = ngram_join._wanted_table(docs.where("id % 50 = 7").withColumnRenamed("id", "first_id"))
    levels = np.zeros(1 << ngram_join.BUCKET_BITS, np.uint64)
    found = ngram_join._map_grams(docs, levels, 4, lambda grams: (len(grams),), "n_grams long", wanted)
    assert sorted(tuple(r) for r in found.collect()) == [(7, 2), (57, 2), (107, 2), (157, 2)]
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
