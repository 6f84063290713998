"""Fingerprints of texts as multisets of short passages.

Each passage is hashed to a vector of ``WIDTH`` signs, and a text's
fingerprint is the sum of the vectors of its passages modulo 2**32.  Line ends
belong to no passage.  The order of lines doesn't matter, and passages can be added or removed without
reading the rest.  Two fingerprints point in similar directions to the degree
in which their texts share passages.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.shipping import ship_package
from netpulse.llm.texts import map_texts

WIDTH = 128
# A passage ends with its line or sentence, or after 64 characters.
_PASSAGE = re.compile(r"[^\r\n.!?]{1,64}[.!?]*|[.!?]+")
DOCS_PER_RANGE = 1000
MAX_RANGES = 100_000


def hash_passages(passages: list[str]) -> np.ndarray:
    """Sum of the passages' sign vectors, as numbers modulo 2**32; line ends after a passage don't count."""
    total = np.zeros(WIDTH, np.int64)
    for k in range(0, len(passages), 1 << 15):
        part = passages[k : k + (1 << 15)]
        bits = np.frombuffer(b"".join([xxhash.xxh3_128_digest(p.rstrip("\r\n").encode()) for p in part]), np.uint8)
        total += 2 * np.unpackbits(bits).reshape(-1, WIDTH).sum(axis=0, dtype=np.int64) - len(part)
    return total.astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    return hash_passages(_PASSAGE.findall(text))


def replace_end(text: str, known: np.ndarray, cut: int, ending: str) -> np.ndarray:
    """Fingerprint of ``text[:cut] + ending`` from that of ``text``: only passages near the end are read."""
    # Only the passage that reaches the cut can change with what follows.
    start = cut
    for passage in _PASSAGE.finditer(text):
        if passage.end() >= cut:
            start = min(passage.start(), cut)
            break
    removed = hash_passages(_PASSAGE.findall(text, start))
    return known - removed + hash_passages(_PASSAGE.findall(text[start:cut] + ending))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common passages, 0 to 1; equal fingerprints give 1."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    norm = math.sqrt(float(x @ x) * float(y @ y))
    return min(1.0, max(0.0, float(x @ y) / norm)) if norm else 0.0


def _hex(vector: np.ndarray) -> str:
    return vector.astype(">u4").tobytes().hex()


def text_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and hexadecimal ``fingerprint`` of every row; a NULL text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_hex(fingerprint(t or "")) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, "text", run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)


def _range_starts(ids: DataFrame) -> np.ndarray:
    """Some of the ids, ascending from the least, that cut the table into ranges of about equal numbers of rows.

    At most about ``MAX_RANGES`` ids, chosen by hash, come to the driver.
    """
    rows, least = ids.agg(F.count("*"), F.min("id")).first()
    if least is None:
        return np.zeros(0, np.int64)
    keep = max(DOCS_PER_RANGE, rows // MAX_RANGES) // 8
    some = ids.where(F.pmod(F.xxhash64("id"), F.lit(keep)) == 0).select("id").toArrow().column(0).to_numpy()
    return np.unique(np.append(np.sort(some)[7::8], least))


def edit_comparison(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text against an edited version and against the next text by ascending id.

    The edited text has its last quarter (``n_chars // 4`` code points)
    replaced by as many, or all, of the first code points of the next text;
    the last document is followed by the first.  Returns the id, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the text's
    fingerprint to that of the edited and of the next text.

    A NULL text counts as empty.  Ids are whole numbers, not NULL; documents
    with equal ids follow each other in the order of their compressed texts.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    starts = _range_starts(rows.select("id"))

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compressed texts by id range.  The first document of a range also ends the range before."""
        ids = batch.column(0).to_numpy()
        packed = [pa.compress(t.encode(), "zstd", asbytes=True) for t in batch.column(1).to_pylist()]
        sizes = [len(t.encode()) for t in batch.column(1).to_pylist()]
        part = np.searchsorted(starts, ids, "right") - 1
        first = np.flatnonzero(starts[part] == ids)
        take = np.append(np.arange(len(ids)), first)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(part, (part[first] - 1) % len(starts)), pa.int32()),
                pa.array(np.append(np.zeros(len(ids), bool), np.ones(len(first), bool))),
                pa.array(ids[take]),
                pa.array([sizes[i] for i in take], pa.int64()),
                pa.array([packed[i] for i in take], pa.binary()),
            ],
            ["part", "following", "id", "size", "packed"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, following, key, size, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = pa.decompress(packed, size, "zstd", asbytes=True).decode() if size else ""
                vector = fingerprint(text)
                if last and last[0] == part:
                    _, own, before, known = last
                    moved = len(before) // 4
                    cut = len(before) - moved
                    edited = before[:cut] + text[:moved]
                    changed = replace_end(before, known, cut, text[:moved])
                    out.append(
                        (own, len(before), hashlib.sha256(edited.encode()).hexdigest(), _hex(known), _hex(changed),
                         likeness(known, changed), likeness(known, vector))
                    )
                last = None if following else (part, key, text, vector)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*out, strict=True)],
                    [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    dealt = map_texts(rows, "text", deal, "part int, following boolean, id long, size long, packed binary")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "following", "id", "packed")
    ship_package(docs.sparkSession)
    return ordered.mapInArrow(
        compare,
        f"{id_column} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
