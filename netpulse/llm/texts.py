"""Arrow helpers shared by the operators that read whole texts in Python."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from netpulse.llm.shipping import ship_package

SLICE_BYTES = 2 << 20

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``column`` holds about ``max_bytes`` together.

    A single longer value is a run of its own: values are never cut.
    """
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    yield batch.slice(start)


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    """Values of a text column; NULL reads as the empty text."""
    return [v or "" for v in batch.column(column).to_pylist()]


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of a text column; NULL reads as the empty text."""
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


def map_texts(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to runs of rows of bounded text size, partition by partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield function(part)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes, overlap: int = 0) -> Iterator[list[bytes]]:
    """Words of a text in blocks of about a megabyte, so that a very long text needs little memory.

    Each block begins with the last ``overlap`` words of the one before it:
    every run of ``overlap + 1`` words lies in exactly one block.
    """
    start, tail = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        words = tail + text[start:end].split()
        yield words
        tail = words[-overlap:] if overlap else []
        start = end
