"""Packs tokenised documents into sequences of fixed length with little padding.

Documents are packed in stretches that follow each other in the order of the
input, and so do the numbers of their sequences: a mixture of sources stays
one.  Every full window of a document is a sequence of its own.  What remains of
each document is shorter than a window, and only the counts of these lengths
matter.  For the longest remaining length, subset-sum dynamic programming
over a bitset finds the multiset of other lengths that fills its window
closest to capacity, and the same filling is used as often as the counts
allow.  Lengths that no multiset completes within ``MAX_SLACK`` tokens are cut
into powers of two, which fill windows exactly.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from netpulse.llm.byte_bpe import ByteBpe
from netpulse.llm.graph import stored
from netpulse.llm.texts import map_texts
from netpulse.session import run_dir

CAPACITY = 2048
END_ID = 1
MAX_SLACK = 8
STRETCH = 512
# The order of rows in a table that is read from files.
FILE_ORDER = ("_metadata.file_path", "_metadata.row_index")
_ID_BYTES = 4
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fill_window(counts: list[int], target: int) -> dict[int, int]:
    """Lengths, with their numbers, whose sum comes closest to ``target`` without exceeding it.

    ``counts[n]`` is how many remainders of length ``n`` are left.
    """
    inside, sums, steps = (1 << target + 1) - 1, 1, []
    for length in range(target, 0, -1):
        left, copies = min(counts[length], target // length), 1
        while left and not sums >> target & 1:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & inside
            left, copies = left - copies, 2 * copies
        if sums >> target & 1:
            break
    total, used = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + copies
            total -= length * copies
    return used


class Run(NamedTuple):
    """Remainders of one length, by rank from ``first`` on: ``each`` of them in every window from ``window`` on."""

    first: int
    each: int
    window: int
    offset: int
    parts: tuple[int, ...] = ()  # For lengths that are cut: where the part of each power of two begins.


class Plan:
    """Where every remainder goes, from the counts of their lengths alone."""

    def __init__(self, counts: list[int], capacity: int = CAPACITY, max_slack: int = MAX_SLACK):
        self.capacity = capacity
        self.runs: dict[int, list[Run]] = {n: [] for n, count in enumerate(counts) if n and count}
        left, taken, windows, cut = list(counts), [0] * len(counts), 0, []
        for longest in range(capacity - 1, 0, -1):
            while left[longest]:
                left[longest] -= 1
                used = fill_window(left, capacity - longest)
                left[longest] += 1
                used[longest] = used.get(longest, 0) + 1
                slack = capacity - sum(n * c for n, c in used.items())
                if slack > max_slack:
                    cut.append((longest, taken[longest], left[longest]))
                    left[longest] = 0
                    break
                times, offset = min(left[n] // c for n, c in used.items()), 0
                for n, each in used.items():
                    self.runs[n].append(Run(taken[n], each, windows, offset))
                    taken[n] += times * each
                    left[n] -= times * each
                    offset += n * each
                windows += times
        self.windows = windows
        # Parts lie one after another, larger powers of two first, so none crosses a window's end.
        position, begins = 0, {}
        for power in reversed(range(capacity.bit_length() - 1)):
            for n, _, count in cut:
                if n >> power & 1:
                    begins.setdefault(n, []).append(position)
                    position += count << power
        for n, first, _ in cut:
            self.runs[n].append(Run(first, 0, 0, 0, tuple(begins[n])))
        # The last, incomplete window becomes sequences that are powers of two long.
        last = position - position % capacity
        sizes = [1 << p for p in reversed(range(capacity.bit_length() - 1)) if position % capacity >> p & 1]
        self.last = [last + s for s in accumulate([0, *sizes[:-1]])] if sizes else []

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """Length, sequence and offset of each piece of the ``rank``-th remainder of this length."""
        runs = self.runs[length]
        run = runs[bisect_right(runs, rank, key=lambda r: r.first) - 1]
        at = rank - run.first
        if not run.parts:
            return [(length, run.window + at // run.each, run.offset + at % run.each * length)]
        pieces = []
        for size, begin in zip(powers(length), run.parts, strict=True):
            position = begin + at * size
            if self.last and position >= self.last[0]:
                k = bisect_right(self.last, position) - 1
                sequence, offset = self.last[0] // self.capacity + k, position - self.last[k]
            else:
                sequence, offset = divmod(position, self.capacity)
            pieces.append((size, self.windows + sequence, offset))
        return pieces


def powers(length: int) -> list[int]:
    """The powers of two that add up to ``length``, larger ones first."""
    return [1 << p for p in reversed(range(length.bit_length())) if length >> p & 1]


_tokenizers: dict[int, ByteBpe] = {}


def _tokenizer(tokenizer_json: str) -> ByteBpe:
    """The worker's tokenizer, kept between tasks with its cached words."""
    key = hash(tokenizer_json)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = ByteBpe(tokenizer_json)
    return _tokenizers[key]


def _cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """Token count and checksums of every document: of full windows, of the remainder and of its parts.

    All columns but ``text`` are kept.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            ids = _tokenizer(tokenizer_json).encode(text or "") + END_ID.to_bytes(_ID_BYTES, "little")
            tokens = len(ids) // _ID_BYTES
            crc = lambda start, size, ids=ids: zlib.crc32(ids[start * _ID_BYTES : (start + size) * _ID_BYTES])
            full, rest = divmod(tokens, capacity)
            starts = accumulate(powers(rest), initial=full * capacity)
            rows.append(
                (tokens, [crc(k * capacity, capacity) for k in range(full)], crc(full * capacity, rest),
                 [crc(at, size) for at, size in zip(starts, powers(rest))])
            )
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        kept = batch.drop_columns("text")
        return pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, *_CUT])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return map_texts(docs, "text", run, f"{kept}, doc_tokens long, window_crcs array<long>, rest_crc long, part_crcs array<long>")


_CUT = ("doc_tokens", "window_crcs", "rest_crc", "part_crcs")


def pack_stretch(rows: list[tuple], capacity: int) -> Iterator[tuple[int, ...]]:
    """Row number, start, length, checksum, tokens, sequence and offset of every piece, from rows of ``_CUT``.

    Sequences are numbered from 0 in random order, since the plan puts those
    of like documents side by side.
    """
    counts, ranks, pieces = [0] * capacity, [0] * capacity, []
    for tokens, *_ in rows:
        counts[tokens % capacity] += 1
    plan = Plan(counts, capacity)
    for i, (tokens, windows, rest_crc, part_crcs) in enumerate(rows):
        for k, crc in enumerate(windows):
            # Full windows have negative numbers at first.
            pieces.append((i, k * capacity, capacity, crc, tokens, -1 - len(pieces), 0))
        start, rest = len(windows) * capacity, tokens % capacity
        if rest:
            parts = plan.place(rest, ranks[rest])
            ranks[rest] += 1
            for (size, sequence, offset), crc in zip(parts, part_crcs if len(parts) > 1 else [rest_crc], strict=True):
                pieces.append((i, start, size, crc, tokens, sequence, offset))
                start += size
    sequences = [sequence for *_, sequence, offset in pieces if offset == 0]
    random.Random(len(sequences)).shuffle(sequences)
    numbers = {sequence: n for n, sequence in enumerate(sequences)}
    return ((*piece, numbers[sequence], offset) for *piece, sequence, offset in pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    order: tuple[str, ...] = (),
    stretch: int = STRETCH,
) -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    A document's tokens are its ids and one end id; a NULL or empty text is
    the end id alone.  ``start`` counts the document's ids before the piece,
    ``offset`` those before it in its sequence.  Sequences are at most
    ``capacity`` (a power of two) long.  Repeated rows are packed each.

    Ascending ``sequence_id`` follows the documents in ascending ``order``, or
    else as they come, but for changes of place within a stretch of about
    ``stretch`` sequences.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    places = [F.col(c) for c in order] or [F.monotonically_increasing_id()]
    names = [f"place_{k}" for k in range(len(places))]
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), *[p.alias(n) for p, n in zip(places, names)]
    )
    cut = stored(_cut_documents(rows, tokenizer_json, capacity), f"{run_dir(docs.sparkSession, 'packing')}/cut")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[tuple]]]:
        ids, rows, tokens = [], [], 0
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(key)
                rows.append(row)
                tokens += row[0]
                if tokens >= stretch * capacity:
                    yield ids, rows
                    ids, rows, tokens = [], [], 0
        if rows:
            yield ids, rows

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for ids, rows in stretches(batches):
            taken, *columns, sequences, offsets = zip(*pack_stretch(rows, capacity), strict=True)
            columns = [pa.array(c, pa.int64()) for c in (*columns, [first + s for s in sequences], offsets)]
            first += max(sequences) + 1
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type).take(pa.array(taken)), *columns], names)

    kind, id_type = cut.schema["id"].dataType.simpleString(), to_arrow_type(cut.schema["id"].dataType)
    ordered = cut.repartitionByRange(*names).sortWithinPartitions(*names).select("id", *_CUT)
    return ordered.mapInArrow(pack, f"id {kind}, {PIECE}").withColumnRenamed("id", id_column)
