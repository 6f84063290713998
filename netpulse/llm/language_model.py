"""Log probabilities of texts under a character n-gram model kept in a Bloom filter, and under word frequencies.

The filter holds each n-gram once per level of its quantised log count; the
count is read back by probing level after level until one is missing
(Talbot and Osborne, "Randomised Language Modelling for Statistical Machine
Translation", 2007).  N-grams are known by hashes of their characters, of any
script.  Spark counts them, and tasks fill the filter part by part: only the
filter itself, sized by the number of n-grams up to ``MAX_PARTS``, is gathered
and sent to every worker.

Word frequencies are exact and as many as the corpus has distinct words, so
they are joined, not sent around: the corpus is stored in blocks of documents,
and each block gets the counts of just the words that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.graph import stored
from netpulse.llm.shipping import ship_package
from netpulse.llm.texts import slices
from netpulse.session import run_dir

ORDER = 5
PART_BITS = 1 << 23
MAX_PARTS = 256
BITS_PER_ENTRY = 16
PROBES = 3
LEVEL = 1.5
PRIOR = 2.0
BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 21
_CODE_POINTS = 0x110000
_END = _CODE_POINTS
_POWERS = np.multiply.accumulate(np.array([1] + [0x9E3779B97F4A7C15] * ORDER, np.uint64))


class LogCountFilter:
    """A Bloom filter of n-grams with counts in steps of the factor ``LEVEL``.

    It consists of ``parts`` of ``PART_BITS``; the n-grams of a part, those
    with its number as remainder, can be added to a filter of one part.
    """

    def __init__(self, parts: int = 32):
        self.parts = parts
        self.bytes = np.zeros(parts * PART_BITS // 8, np.uint8)

    def _starts(self, grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.int64) % self.parts).astype(np.uint64) * np.uint64(PART_BITS)

    def _places(self, grams: np.ndarray, starts: np.ndarray, level: int) -> Iterator[np.ndarray]:
        x = grams.astype(np.uint64)
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + np.uint64(level)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        step = x >> np.uint64(32) | np.uint64(1)
        for k in range(PROBES):
            yield starts + (x + np.uint64(k) * step & np.uint64(PART_BITS - 1))

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        levels = 1 + np.floor(np.log(counts) / np.log(LEVEL) + 1e-9).astype(np.int64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            own = grams[levels >= level]
            for place in self._places(own, self._starts(own), level):
                np.bitwise_or.at(self.bytes, place >> np.uint64(3), (1 << (place & np.uint64(7))).astype(np.uint8))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts: the least of the highest level present, 0 for n-grams never added."""
        found, left, level = np.zeros(len(grams), np.float32), np.arange(len(grams)), 0
        starts = self._starts(grams)
        while len(left):
            level += 1
            present = np.ones(len(left), bool)
            for place in self._places(grams[left], starts[left], level):
                present &= (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[present]
            found[left] = LEVEL ** (level - 1)
        return found


class Grams:
    """The different n-grams of a piece of text, one for each character or end, as long as the text before it allows.

    ``which`` gives the n-gram of each character, ``owner`` its text's number.
    The first ``skip`` symbols only precede the others; ``begins`` are the
    places where texts begin, the first of them number ``text``.
    """

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, skip: int, text: int):
        keys = symbols.copy()
        for back in range(1, ORDER):
            keys[back:] += symbols[:-back] * _POWERS[back]
        near = np.unique(np.add.outer(begins, np.arange(ORDER - 1)))
        near = near[near < len(symbols)]
        length = self._lengths(near, begins)
        keys[near] = 0
        for back in range(ORDER):
            own = near[length > back]
            keys[own] += symbols[own - back] * _POWERS[back]
        self.which, different = pd.factorize(keys[skip:])
        self.owner = np.repeat(np.arange(text, text + len(begins)), np.diff(begins, append=len(symbols)))[skip:]
        at = np.empty(len(different), np.int64)
        at[self.which] = np.arange(skip, len(symbols))
        self.lengths = self._lengths(at, begins)
        # By order: the last characters of each n-gram, and what precedes the very last one.
        self.hashes, self.contexts = ([np.zeros(len(at), np.uint64)] for _ in range(2))
        for back in range(ORDER):
            part = np.where(self.lengths > back, symbols[np.maximum(at - back, 0)], np.uint64(0))
            self.hashes.append(self.hashes[-1] + part * _POWERS[back])
            if back:
                self.contexts.append(self.contexts[-1] + part * _POWERS[back - 1])
        self.hashes, self.contexts = ([h.view(np.int64) for h in own] for own in (self.hashes, self.contexts))

    @staticmethod
    def _lengths(at: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return np.minimum(at - begins[np.searchsorted(begins, at, "right") - 1] + 1, ORDER)

    def counts(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams up to the highest order in the texts marked as used, and how often each occurs.

        The empty n-gram, 0, occurs before every character.
        """
        n = np.bincount(self.which[used[self.owner]], minlength=len(self.lengths))
        own = [(n > 0) & (self.lengths >= order) for order in range(ORDER + 1)]
        return add_up(
            np.concatenate([h[o] for h, o in zip(self.hashes, own, strict=True)]), np.concatenate([n[o] for o in own])
        )

    def log_chances(self, known: LogCountFilter) -> np.ndarray:
        """log10 of the probability of each character, or end, after those before it.

        Counts from the filter are smoothed with ``PRIOR`` times the
        probability after one character less, down to equal chances.
        """

        def count(grams: np.ndarray) -> np.ndarray:
            which, different = pd.factorize(grams)
            return known.counts(different)[which]

        chance = np.full(len(self.lengths), 1 / (_CODE_POINTS + 1))
        for order in range(1, ORDER + 1):
            own = np.flatnonzero(self.lengths >= order)
            around = count(self.contexts[order - 1][own])
            seen = np.minimum(count(self.hashes[order][own]), around)
            chance[own] = (seen + PRIOR * chance[own]) / (around + PRIOR)
        return np.log10(chance)[self.which]


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    which, different = pd.factorize(keys)
    return different, np.bincount(which, counts, len(different)).astype(np.int64)


def text_grams(texts: bytes, sizes: np.ndarray) -> Iterator[Grams]:
    """N-grams of joined texts, each with one more byte for its end, in pieces of bounded size."""
    data, last, start = np.frombuffer(texts, np.uint8), np.cumsum(sizes) - 1, 0
    is_first = lambda part: (part & 0xC0) != 0x80
    while start < len(data):
        stop, lead, skip = min(start + PIECE_BYTES, len(data)), start, 0
        while stop < len(data) and not is_first(data[stop]):
            stop += 1
        while lead > 0 and skip < ORDER:
            lead -= 1
            skip += int(is_first(data[lead]))
        text, beyond = np.searchsorted(last, [lead, stop])
        ends = np.cumsum(is_first(data[lead:stop]), dtype=np.int32)[last[text:beyond] - lead].astype(np.int64) - 1
        symbols = np.frombuffer(texts[lead:stop].decode().encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        symbols[ends] = _END + 1
        begins = np.append(0, ends + 1)
        yield Grams(symbols, begins[begins < len(symbols)], skip, int(text))
        start = stop


class WordHashes:
    """64-bit hashes of all words of a long text at once.

    A word's hash is a polynomial in a fixed odd number whose coefficients
    stand for its bytes, taken from sums over the text.
    """

    PART = 1 << 17

    def __init__(self):
        draw = np.random.default_rng(20).integers(0, 1 << 64, 258, np.uint64)
        self.coefficients, self.base = draw[:256], int(draw[256]) | 5
        self._powers(self.PART)
        self.space = np.zeros(256, bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True

    def _powers(self, size: int) -> None:
        up, down = np.full(size, self.base, np.uint64), np.full(size, pow(self.base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word and where it starts."""
        data, hashes, places, at = np.frombuffer(text, np.uint8), [], [], 0
        while at < len(data):
            end = min(at + self.PART, len(data))
            while end < len(data) and not self.space[data[end]]:
                end += 1
            part = data[at:end]
            if len(part) > len(self.up):
                self._powers(2 * len(part))
            gap = self.space[part]
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
            starts, ends = edges[::2], edges[1::2]
            sums = np.append(np.uint64(0), np.cumsum(self.coefficients[part] * self.up[: len(part)]))
            hashes.append((sums[ends] - sums[starts]) * self.down[starts])
            places.append(starts + at)
            at = end
        if not hashes:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(hashes).view(np.int64), np.concatenate(places)


_word_hashes = WordHashes()


def _block_words(texts: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the joined texts, each followed by a space, and its text's number."""
    hashes, places = _word_hashes(texts)
    return hashes, np.searchsorted(np.cumsum(sizes), places, "right")


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of bounded size, with the block's distinct words and their counts in training texts.

    Texts are lower-cased (A-Z), joined with a space after each, and compressed.
    """
    kinds = {"block": pa.int64(), "ids": pa.list_(pa.int64()), "train": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64())}
    schema = pa.schema(kinds | {"texts": pa.binary(), "words": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                ids, texts, train = (c.to_pylist() for c in part.columns)
                texts = [(t or "").encode().lower() + b" " for t in texts]
                sizes, joined = [len(t) for t in texts], b"".join(texts)
                hashes, owner = _block_words(joined, np.array(sizes))
                words, which = np.unique(hashes, return_inverse=True)
                counts = np.bincount(which, np.array(train)[owner], len(words)).astype(np.int64)
                row = {"block": block, "ids": ids, "train": train, "sizes": sizes}
                row |= {"texts": pa.compress(joined, "zstd", asbytes=True), "words": words, "counts": counts}
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                block += 1

    ship_package(docs.sparkSession)
    return docs.mapInArrow(
        run,
        "block long, ids array<long>, train array<boolean>, sizes array<long>, texts binary, "
        "words array<long>, counts array<long>",
    )


def _gram_counts(blocks: DataFrame) -> DataFrame:
    """``gram`` and ``n`` of every n-gram of the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                train, sizes, packed = (column[i].as_py() for column in batch.columns)
                texts, keys, counts = pa.decompress(packed, sum(sizes), "zstd", asbytes=True), [], []
                for grams in text_grams(texts, np.array(sizes)):
                    own, n = grams.counts(np.array(train))
                    keys.append(own)
                    counts.append(n)
                columns = add_up(np.concatenate(keys), np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "n"])

    counted = blocks.select("train", "sizes", "texts").mapInArrow(run, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def fill_filter(counts: DataFrame) -> LogCountFilter:
    """The filter of n-grams, from ``gram`` and ``n``; each of its parts is filled by one task.

    Its size follows the number of entries.  Beyond ``MAX_PARTS`` (256 MB) it
    stays the same and more n-grams that never occurred seem to have.
    """
    level = F.floor(F.log("n") / F.log(F.lit(LEVEL)) + 1e-9) + 1
    entries = counts.agg(F.coalesce(F.sum(level), F.lit(0))).first()[0]
    parts = min(MAX_PARTS, 1 + entries * BITS_PER_ENTRY // PART_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, LogCountFilter] = {}
        for batch in batches:
            grams, n = (c.to_numpy() for c in batch.columns)
            numbers = grams % parts
            for part in np.unique(numbers).tolist():
                made.setdefault(part, LogCountFilter(1)).add(grams[numbers == part], n[numbers == part])
        for part, one in made.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [one.bytes.tobytes()]})

    ship_package(counts.sparkSession)
    whole = LogCountFilter(parts)
    spread = counts.select("gram", "n").repartition(parts, F.pmod("gram", F.lit(parts)))
    for row in spread.mapInArrow(run, "part long, bits binary").toLocalIterator():
        start = row["part"] * PART_BITS // 8
        whole.bytes[start : start + PART_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return whole


def score_texts(
    docs: DataFrame, train_column: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its tokens and two log10 probabilities, learned from rows where ``train_column`` is true.

    Tokens are the words and one end per text, A-Z lower-cased; a NULL text is
    its end alone.  ``base_score`` sums log10((c + 1) / (N + V + 1)) over the
    tokens, with a token's count ``c``, ``N`` training tokens (``train_tokens``)
    and ``V`` different ones; ``n_known`` tokens have a count.  ``score`` is
    the n-gram model's, over the text's characters and its end; as the filter
    rounds counts, the chances of all characters add up to one only roughly.
    Words and n-grams are told apart by 64-bit hashes.  Ids are whole
    numbers.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(train_column), F.lit(False)).alias("train"),
    )
    blocks = stored(_blocks(rows), f"{folder}/blocks")

    own = blocks.select("block", F.inline(F.arrays_zip("words", "counts")).alias("word", "n"))
    totals = stored(own.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), f"{folder}/words")
    ends = rows.where("train").count()
    words, distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, denominator = words + ends, words + ends + distinct + (ends > 0) + 1
    places = blocks.select("block", F.posexplode("words").alias("place", "word"))
    counted = places.join(totals, "word").groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("known"))

    model = spark.sparkContext.broadcast(fill_filter(stored(_gram_counts(blocks), f"{folder}/grams")))
    names = [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes = (batch.column(k)[i].values.to_numpy() for k in range(2))
                texts = pa.decompress(batch.column(2)[i].as_py(), int(sizes.sum()), "zstd", asbytes=True)
                hashes, owner = _block_words(texts, sizes)
                words, which = np.unique(hashes, return_inverse=True)
                count = np.zeros(len(words), np.int64)
                if (found := batch.column(3)[i].values) is not None:
                    count[found.field(0).to_numpy()] = found.field(1).to_numpy()
                count = count[which]
                total = lambda values, owner=owner, n=len(ids): np.bincount(owner, values, n)
                n = total(np.ones(len(owner))) + 1
                base = total(np.log10(count + 1.0)) + np.log10(ends + 1.0) - n * np.log10(float(denominator))
                score = np.zeros(len(ids))
                for grams in text_grams(texts, sizes):
                    score += np.bincount(grams.owner, grams.log_chances(model.value), len(ids))
                columns = [ids, n.astype(np.int64), (total(count > 0) + (ends > 0)).astype(np.int64)]
                columns += [np.full(len(ids), tokens, np.int64), base, score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    joined = blocks.select("block", "ids", "sizes", "texts").join(counted, "block", "left").drop("block")
    return joined.mapInArrow(
        run, f"{id_column} long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
