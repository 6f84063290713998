"""Language identification by cross-parsing.

For each language a reference of labelled passages is held in a suffix
automaton.  A text is parsed greedily into the longest phrases that occur in
the reference; the language that needs the fewest phrases, normalised by the
length of its reference, is the text's.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.texts import map_texts, strings

PASSAGES = 80
PASSAGE_CHARS = 400
TOTAL_CHARS = 200_000
UNKNOWN = "und"
LANE = 256
# Classes of characters: padding, anything but a letter, a letter foreign to all references, then the letters.
_PAD, _GAP, _FOREIGN, _FIRST = 0, 1, 2, 3


def sample_references(labelled: DataFrame) -> dict[str, str]:
    """Up to ``PASSAGES`` passages of ``PASSAGE_CHARS`` characters of each language, joined, from ``(lang, text)``.

    The sample is chosen by hash and bounded: with very many languages the
    references get shorter, ``TOTAL_CHARS`` together.
    """
    rows = labelled.where("lang is not null and text rlike '[^\\\\x00-@]'").withColumn("h", F.xxhash64("text", "lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 3 * PASSAGES / n))])
    chosen = rows.where(F.pmod("h", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    begin = F.pmod(F.shiftright("h", 20), F.greatest(F.lit(1), F.char_length("text") - PASSAGE_CHARS)) + 1
    passages = chosen.select("lang", "h", F.substring("text", begin.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"))
    found: dict[str, list[str]] = {}
    for row in sorted(passages.distinct().collect()):
        found.setdefault(row["lang"], []).append(row["passage"])
    chars = TOTAL_CHARS // len(found)
    return {lang: " ".join(own[:PASSAGES])[:chars] for lang, own in found.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 is the start."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        reached = following[at][symbol]
        if length[reached] == length[at] + 1:
            link[new] = reached
            continue
        copy = len(following)
        following.append(dict(following[reached]))
        link.append(link[reached])
        length.append(length[at] + 1)
        link[reached] = link[new] = copy
        while at >= 0 and following[at].get(symbol) == reached:
            following[at][symbol] = copy
            at = link[at]
    return following


def place_rows(rows: list[dict[int, int]]) -> list[int]:
    """A different place for each row so that no two rows have an entry at the same place plus key.

    Row 0, which must have every key, gets place 0.
    """
    places, used, taken, at = [0] * len(rows), set(), set(), 0
    by_size = sorted(range(len(rows)), key=lambda r: -len(rows[r]))
    by_size.remove(0)
    single = False
    for row in [0, *by_size]:
        if len(rows[row]) < 2 and not single:
            single, at = True, 0  # Rows of one entry fill the gaps.
        while at in used or any(at + key in taken for key in rows[row]):
            at += 1
        places[row] = at
        used.add(at)
        taken.update(at + key for key in rows[row])
    return places


class Reference(NamedTuple):
    lang: str
    steps: np.ndarray  # By state plus class: the state it belongs to in the upper half, twice the next one in the lower.
    restart: np.ndarray  # By class, where a state has no step: twice the next state, plus one for the new phrase.
    cost: float  # Bits to name a phrase: the logarithm of the reference's length.


class Parser:
    """Parses texts against all references at once."""

    def __init__(self, references: dict[str, str]):
        folded = {lang: "".join(c.lower() if c.isalpha() else " " for c in text) for lang, text in references.items()}
        counts: dict[str, int] = {}
        for text in folded.values():
            for char in text.replace(" ", ""):
                counts[char] = counts.get(char, 0) + 1
        letters = sorted(counts, key=lambda c: (-counts[c], c))
        known = {c: i for i, c in enumerate(letters, _FIRST)}
        self.width = _FIRST + len(letters)
        self.classes = np.array(
            [known.get(c.lower(), _FOREIGN) if (c := chr(n)).isalpha() else _GAP for n in range(0x110000)], np.int32
        )
        self.references = [self._compile(lang, text) for lang, text in sorted(folded.items())]

    def _compile(self, lang: str, text: str) -> Reference:
        symbols = self._symbols(text).tolist()
        automaton = suffix_automaton(symbols)
        states = place_rows(automaton)
        restart = np.ones(self.width, np.int64)
        for symbol, target in automaton[0].items():
            restart[symbol] = 2 * states[target] + 1
        restart[_PAD] = 0
        steps = np.full(max(states) + self.width, -1, np.int64)
        for state, known in zip(states, automaton, strict=True):
            for symbol, target in known.items():
                steps[state + symbol] = state << 32 | 2 * states[target]
        return Reference(lang, steps, restart, math.log2(len(symbols) + 2))

    def _symbols(self, text: str) -> np.ndarray:
        """Classes of the characters; a run of others than letters is one gap."""
        found = self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        gap = found == _GAP
        return found[~(gap & np.append(False, gap[:-1]))]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text, and by which share its best parse is shorter than the second best.

        Texts are read whole, in lanes of ``LANE`` characters side by side.
        """
        symbols = [self._symbols(t) if t else np.zeros(0, np.int32) for t in texts]
        lanes = np.array([-(-len(s) // LANE) for s in symbols])
        ends = np.cumsum(lanes)
        table = np.zeros(int(ends[-1]) * LANE, np.int32)
        for s, end, n in zip(symbols, ends, lanes, strict=True):
            table[(end - n) * LANE : (end - n) * LANE + len(s)] = s
        table = np.ascontiguousarray(table.reshape(-1, LANE).T)
        bits = np.empty((len(self.references), len(texts)))
        for row, (_, steps, restart, cost) in enumerate(self.references):
            state, phrases = np.zeros(table.shape[1], np.int64), np.ones(table.shape[1], np.int64)
            for column in table:
                step = steps[state + column]
                step = np.where(step >> 32 == state, step & 0xFFFFFFFF, restart[column])
                phrases += step & 1
                state = step >> 1
            total = np.append(0, np.cumsum(phrases))
            bits[row] = (total[ends] - total[ends - lanes]) * cost
        out = []
        for own, costs in zip(symbols, bits.T, strict=True):
            if not len(costs) or not (own > _GAP).any():
                out.append((UNKNOWN, 0.0))
                continue
            best, second = (*np.sort(costs)[:2], math.inf)[:2]
            out.append((self.references[int(np.argmin(costs))].lang, 1.0 - float(best / second)))
        return out


_parsers: dict[int, Parser] = {}


def _parser(references: dict[str, str]) -> Parser:
    key = hash(tuple(references.items()))
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = Parser(references)
    return _parsers[key]


def identify_languages(
    docs: DataFrame, references: dict[str, str], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).

    Texts without a letter, NULL included, are ``und`` with score 0; so are
    all texts when there is no reference.  On a tie the first language by name
    wins, with score 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _parser(references).predict(strings(batch, "text"))
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, "text", run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
