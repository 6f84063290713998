"""Small documents that exercise every operator's edge cases.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def made_up_texts() -> list[str | None]:
    rnd = random.Random(7)
    words = ["red", "Blue", "green", "été", "漢字", "a", "of", "the", "x1", "##", "b.", "river", "stone"]
    prose = [" ".join(rnd.choices(words, k=rnd.randint(1, 160))) for _ in range(60)]
    lines = ["\n".join(rnd.choices(["one line here", "another", " ", "third one is longer"], k=30)) for _ in range(4)]
    odd = [None, "", " ", "\n\n", "word", "one two three", "<s> <|endoftext|> </s>", "\x0b\x0c tab\tend \r\n", "𝕏 😀 é"]
    personal = ["Mail jo.doe@mail.example.org or call +1 (555) 010-9999, server 10.0.0.1, card 4111 1111 1111 1111."]
    long = [" ".join(rnd.choices(words, k=30_000)), "y" * 50_000]
    return [*prose, *prose[:9], *lines, *odd, *personal, *long]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id; ids are neither dense nor ordered like the rows."""
    found = made_up_texts()
    return {(i * 37 + 11) % 1009: text for i, text in enumerate(found)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with a column whose name clashes with ones the operators compute."""
    rows = [
        (i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3 * (i % 5)}", None if t is None else len(t), "own")
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
