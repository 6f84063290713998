"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits, each set where over half of the hashes of a text's
word shingles have it set.  To find fingerprints within ``max_distance`` bits
without comparing all of them, each is embedded as the bit counts of its
two-bit segments.  The Manhattan distance of two such vectors never exceeds
the number of differing bits, so it is a safe first filter.  The vector's
dimensions are dealt into ``max_distance + 2`` groups.  Of two vectors within
the distance at least two groups are equal, so the pairs are found by joining
on grid cells made of two groups each; then the exact bits are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.graph import components, lookup_join, stored
from netpulse.llm.texts import map_texts, utf8, word_blocks
from netpulse.session import run_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_LOW = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text; zero for a text without words.

    Shingles are hashed as often as they occur.  A text of fewer words is one
    shingle.
    """
    ones, total, short = np.zeros(64, np.int64), 0, b""
    for words in word_blocks(text.lower(), shingle_words - 1):
        line = b" ".join(words)
        if len(words) < shingle_words:
            short = line
            continue
        ends = list(accumulate(len(w) + 1 for w in words))
        cuts = zip([0, *ends], ends[shingle_words - 1 :])
        hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in cuts], "<u8")
        for k in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    if total == 0:
        return xxhash.xxh64_intdigest(short, SEED) if short else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed 64-bit number) of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in utf8(batch, "text")], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    return map_texts(rows, "text", run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, written in unary: 0 as 00, 1 as 01, 2 as 11.

    The Manhattan distance of two count vectors is then the number of
    differing bits of these codes.
    """
    high, low = F.shiftrightunsigned(bits, 1), F.lit(_LOW)
    return bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))


def _masks(groups: int) -> list[int]:
    """Bit masks that deal the 32 segments into nearly equal groups, as signed numbers."""
    edges = [2 * (32 * g // groups) for g in range(groups + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of ``nodes(node, bits)`` whose bits differ in 1 to ``max_distance`` places.

    ``nodes`` has one row per distinct fingerprint.  A pair that meets in
    several cells is reported in the first one only.
    """
    groups = _masks(max_distance + 2)
    cells = [
        F.struct(F.lit(k).alias("pair"), F.col("counts").bitwiseAND(F.lit(_signed(x | y))).alias("cell"))
        for k, (x, y) in enumerate(combinations(groups, 2))
    ]
    rows = nodes.withColumn("counts", _segment_counts(F.col("bits")))
    rows = rows.select("node", "bits", "counts", F.inline(F.array(*cells)))
    x, y = rows.alias("x"), rows.alias("y")
    apart = lambda name: F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}")))
    differ = lambda mask: F.col("x.counts").bitwiseXOR(F.col("y.counts")).bitwiseAND(F.lit(_signed(mask))) != 0
    earlier = [[g for n, g in enumerate(groups[:j]) if n != i] for i, j in combinations(range(len(groups)), 2)]
    first = reduce(
        lambda case, k: case.when(F.col("x.pair") == k, reduce(and_, map(differ, earlier[k]), F.lit(True))),
        range(len(earlier)),
        F,
    )
    near = (
        (F.col("x.pair") == F.col("y.pair"))
        & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.node") < F.col("y.node"))
        & (apart("counts") <= max_distance)
        & (apart("bits") <= max_distance)
        & first
    )
    return x.join(y, near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``bits`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_distance``
    bits or fewer; ``component_id`` is the smallest id reachable over links.
    NULL texts and texts without words have fingerprint zero and are linked
    like any other.  Ids must not be NULL; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    marked = stored(fingerprints(docs, id_column, text_column, shingle_words), f"{folder}/fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("id").alias("node")), f"{folder}/nodes")
    found = components(spark, near_pairs(nodes, max_distance))
    joined = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return lookup_join(marked, joined, ["bits"], "id").select(F.col("id").alias(id_column), "bits", "component_id")


def keep_one_of_each(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest id stays.

    Rows that share an id stay or go together.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_distance)
    # A stored table has a known size: with few duplicates the texts needn't be shuffled to drop them.
    others = stored(
        found.where(F.col(id_column) != F.col("component_id")).select(id_column),
        f"{run_dir(docs.sparkSession, 'simhash')}/others",
    )
    return docs.join(others, id_column, "left_anti").select(docs.columns)
