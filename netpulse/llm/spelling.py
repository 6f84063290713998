"""Groups spelling variants: words one inserted, deleted or replaced letter apart.

A word is placed in space by how often it holds each letter.  One edit moves
it by 2 at most (in the sum of absolute differences): by 2 if a letter is
replaced, by 1 if one is added or dropped.  So the words near a given one lie
in a small box around it, in the space of its own length or of the next one.

The words of each length are dealt into cells by a k-d tree fitted on a bounded
sample.  A word is indexed in its own cell and searched for in all cells within
its reach.  A task holds one cell: it builds a k-d tree over its words, skips
the boxes out of a word's reach and compares the letters' order in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.graph import stored
from netpulse.llm.shipping import ship_package
from netpulse.session import run_dir

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word's form must be this many times as frequent as the word.
MIN_RATIO = 2
# Words the tree's upper part is fitted on, and the words it aims at per cell.
SAMPLE_WORDS = 50_000
CELL_WORDS = 4096
_LEAF_WORDS = 32
_COMPARED = 1 << 22
# Letters are told apart by their code modulo this, which keeps Latin ones separate.
_DIMENSIONS = 160
_FAR = 1 << 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``word`` of every run of Latin letters, A-Z in lower case, as often as it occurs."""
    lower = F.translate(F.col(text_column), _UPPER, _LOWER)
    runs = F.explode(F.regexp_extract_all(lower, F.lit(LETTER_RUN), F.lit(0)))
    return docs.select(F.col(id_column).alias("id"), runs.alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words long and frequent enough, from a column ``word``."""
    long = words.where(F.char_length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    rows = np.arange(len(codes))[:, None] * _DIMENSIONS
    counts = np.bincount((rows + codes % _DIMENSIONS).ravel(), minlength=len(codes) * _DIMENSIONS)
    return counts.reshape(len(codes), _DIMENSIONS).astype(np.int16 if codes.shape[1] < 1 << 15 else np.int64)


def _best_split(points: np.ndarray) -> tuple[int, int] | None:
    """Dimension and value that divide the points most evenly into those up to the value and those above it."""
    if len(points) < 2 or points.shape[1] == 0:
        return None
    axis = int(points.var(axis=0).argmax())
    values, counts = np.unique(points[:, axis], return_counts=True)
    if len(values) == 1:
        return None
    below = counts.cumsum()[:-1]
    return axis, int(values[np.abs(2 * below - len(points)).argmin()])


@dataclass
class Box:
    """A box of the k-d tree: the bounds of its points, and two smaller boxes or the points' row numbers."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    parts: tuple[Box, Box] | None

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray) -> Box:
        inside = points[rows]
        split = _best_split(inside) if len(rows) > _LEAF_WORDS else None
        parts = None
        if split:
            below = inside[:, split[0]] <= split[1]
            parts = cls.around(points, rows[below]), cls.around(points, rows[~below])
        return cls(inside.min(axis=0), inside.max(axis=0), rows, parts)

    def within(self, points: np.ndarray, asking: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The rows of each smallest box, with those of ``points[asking]`` that reach it (``reach`` is given by point)."""
        near = points[asking]
        away = np.maximum(self.low - near, 0) + np.maximum(near - self.high, 0)
        asking = asking[away.sum(axis=1) <= reach[asking]]
        if len(asking) == 0:
            return
        if self.parts is None:
            yield asking, self.rows
            return
        for part in self.parts:
            yield from part.within(points, asking, reach)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``short`` are one edit away from which rows of ``long``, equally long or one letter longer."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short[:, None] != long[None]).sum(axis=2) == 1
    head = np.logical_and.accumulate(short[:, None] == long[None, :, :length], axis=2).sum(axis=2)
    tail = np.logical_and.accumulate((short[:, None] == long[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return head + tail >= length


def near_words(asking: list[str], indexed: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of word pairs one edit apart; the words of each list are equally long, ``indexed`` by 0 or 1 letters longer."""
    lengths = len(asking[0]), len(indexed[0])
    short, long = _codes(asking, lengths[0]), _codes(indexed, lengths[1])
    points, stored_points = _letter_counts(short), _letter_counts(long)
    # Letters that all indexed words hold equally often are compared once, the others in every box.
    varying = (stored_points != stored_points[0]).any(axis=0)
    spent = np.abs(points[:, ~varying] - stored_points[0, ~varying]).sum(axis=1)
    reach = (2 if lengths[0] == lengths[1] else 1) - spent
    tree = Box.around(stored_points[:, varying], np.arange(len(long)))
    step = max(1, _COMPARED // (_LEAF_WORDS * lengths[0]))
    for some, rows in tree.within(points[:, varying], np.flatnonzero(reach >= 0), reach):
        for k in range(0, len(some), step):
            a, b = np.nonzero(_one_edit(short[some[k : k + step]], long[rows]))
            yield some[k : k + step][a], rows[b]


class Cells:
    """The upper part of the k-d tree: deals the words of each length into cells."""

    def __init__(self, sample: list[str], share: float, cell_words: int = CELL_WORDS):
        """``share`` is the sample's share of all words."""
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        limit = cell_words * share
        self.splits = {n: self._fit(_letter_counts(_codes(words, n)), limit) for n, words in by_length.items()}

    def _fit(self, points: np.ndarray, limit: float) -> tuple | None:
        split = _best_split(points) if len(points) > limit else None
        if split is None:
            return None
        below = points[:, split[0]] <= split[1]
        return *split, self._fit(points[below], limit), self._fit(points[~below], limit)

    def reached(self, points: np.ndarray, length: int, drops: int, adds: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell of a length with the rows of ``points`` that dropping and adding so many letters can move into it."""

        def walk(node, cell: int, rows: np.ndarray, dropped: np.ndarray, added: np.ndarray, bounds: dict):
            if len(rows) == 0:
                return
            if node is None:
                yield cell, rows
                return
            axis, value, below, above = node
            low, high = bounds.get(axis, (0, _FAR))
            place = points[rows, axis].astype(np.int64)
            over = lambda bound: np.maximum(place - bound, 0)
            under = lambda bound: np.maximum(bound - place, 0)
            more = dropped + over(value) - over(high)
            near = more <= drops
            inner = bounds | {axis: (low, value)}
            yield from walk(below, 2 * cell, rows[near], more[near], added[near], inner)
            more = added + under(value + 1) - under(low)
            near = more <= adds
            inner = bounds | {axis: (value + 1, high)}
            yield from walk(above, 2 * cell + 1, rows[near], dropped[near], more[near], inner)

        none = np.zeros(len(points), np.int64)
        yield from walk(self.splits.get(length), 1, np.arange(len(points)), none, none, {})


def _fit_cells(words: DataFrame) -> Cells:
    total = words.count()
    parts = -(-total // SAMPLE_WORDS)
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(max(parts, 1))) == 0) if parts > 1 else words
    sample = [row["word"] for row in chosen.select("word").limit(2 * SAMPLE_WORDS).collect()]
    return Cells(sample, len(sample) / max(total, 1))


def _dealt(words: DataFrame, cells: Cells) -> DataFrame:
    """A row for each word in its own cell (``indexed``), and one for each cell to search for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column("word").to_pylist()], np.int64)
            for size in np.unique(sizes).tolist():
                same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                points = _letter_counts(_codes(same.column("word").to_pylist(), size))
                for length, drops, adds, indexed in ((size, 0, 0, True), (size, 1, 1, False), (size + 1, 0, 1, False)):
                    for cell, rows in cells.reached(points, length, drops, adds):
                        found = same.take(pa.array(rows))
                        whole = lambda value, kind: pa.array([value] * len(rows), kind)
                        yield pa.RecordBatch.from_arrays(
                            [whole(length, pa.int32()), whole(cell, pa.int64()), whole(indexed, pa.bool_()), *found.columns],
                            ["length", "cell", "indexed", "word", "n"],
                        )

    ship_package(words.sparkSession)
    return words.select("word", "n").mapInArrow(run, "length int, cell long, indexed boolean, word string, n long")


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near words within a cell: their number and the best one for each word, as far as this cell knows."""
    rows = cell.select(["indexed", "word", "n"]).to_pandas()
    indexed = rows[rows["indexed"]].reset_index(drop=True)
    parts = []
    for size, asking in rows[~rows["indexed"]].groupby(rows["word"].str.len()):
        if indexed.empty:
            break
        asking, same = asking.reset_index(drop=True), size == len(indexed["word"][0])
        for a, b in near_words(asking["word"].tolist(), indexed["word"].tolist()):
            pairs = [(asking, a, indexed, b)] if same else [(asking, a, indexed, b), (indexed, b, asking, a)]
            for x, i, y, j in pairs:
                found = {"word": x["word"].to_numpy()[i], "near": y["word"].to_numpy()[j], "near_n": y["n"].to_numpy()[j]}
                parts.append(pd.DataFrame(found))
    schema = pa.schema({"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()})
    if not parts:
        return schema.empty_table()
    pairs = pd.concat(parts).sort_values(["near_n", "near"], ascending=[False, True])
    best = pairs.groupby("word", sort=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))
    return pa.Table.from_pandas(best.reset_index(), schema, preserve_index=False)


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so chains have no circles and are short.
    """
    links, turn = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), f"{folder}/0"), 0
    while not links.where("moved").isEmpty():
        turn += 1
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        steps = links.select("word", "root").join(ahead, "root", "left")
        steps = steps.select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved"))
        links = stored(steps, f"{folder}/{turn}")
    return links.select("word", "root")


def group_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Every word of ``words(word, n)`` with its near words, its form and its root.

    Words are near if they differ by one inserted, deleted or replaced code
    point; ``n_near`` counts them.  A word's ``form`` is its most frequent near
    word (of equal ones the first in code-point order), if that is at least
    ``min_ratio`` (2 or more) times as frequent; ``root`` is the last of the forms reached
    from the word, or the word itself.  Words must be distinct and not NULL;
    other columns are ignored, and without words the result is empty.
    """
    folder = run_dir(words.sparkSession, "spelling")
    words = stored(words.select("word", "n"), f"{folder}/words")
    cells = _dealt(words, _fit_cells(words)).groupBy("length", "cell")
    found = cells.applyInArrow(_search_cell, "word string, n_near long, near string, near_n long")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    good = -F.col("best.less") >= min_ratio * F.col("n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(good, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(good, -F.col("best.less")).alias("form_n"),
    )
    known = stored(known, f"{folder}/known")
    roots = _roots(known.where(F.col("form").isNotNull()), f"{folder}/roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
