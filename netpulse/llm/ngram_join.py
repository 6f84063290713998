"""Links texts whose sets of word n-grams are nearly the same, by a prefix-tree join.

The n-grams of all texts have one order, rare ones first.  Two sets that
overlap enough share an n-gram among the first few of each, so only texts with
such an n-gram in common meet in a group.  A task stores the sets of a group in
a prefix tree, where sets with the same first n-grams share a path, and walks
it for each set: a branch is left as soon as the n-grams missed so far, on
either side, leave too few for the overlap needed.

Most texts of a group have little else in common, and the texts of a family of
near copies meet in many groups.  So a small profile of each set first tells
which pairs of a group may be linked.  The texts that such pairs connect are a
region.  A region that fits a task is compared there at once: each set is moved
once, however many groups it is in.

What is wanted is which texts are connected, so texts known to be connected
are not compared again.  Equal sets count as one from the start.  In larger regions each text
is compared in its largest group only; after that, only groups that still hold
several components are, and in them only the texts outside the
largest component with all others.  Large groups are dealt into blocks, and
pairs of blocks into tasks, so a task's size is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.graph import components, lookup_join, stored
from netpulse.llm.shipping import ship_package
from netpulse.llm.texts import map_texts, slices, utf8, word_blocks
from netpulse.session import run_dir

NGRAM_WORDS = 4
# Least share of common n-grams in all n-grams of two linked texts, in hundredths.
PERCENT = 85
BUCKET_BITS = 18
# A text's profile has a part for so many n-grams, within these bounds (powers of two).
PART_GRAMS = 8
LEAST_PARTS, MOST_PARTS = 1 << 7, 1 << 14
# Most parts of all profiles of a group whose texts are compared by them.
PROFILED = 1 << 20
# Bits of the tables that tell tasks which groups and which texts to compare.
WANTED_BITS = 1 << 26
# N-grams in a block of a group.
BLOCK_GRAMS = 200_000
_LEVEL = 1.3
_KNOWN_WORDS = 1 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)
_CELL = ["grp", "block", "part"]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _FACTORS[1]
    return x ^ x >> np.uint64(29)


def gram_hashes(text: bytes, words_of: dict, size: int = NGRAM_WORDS) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text (A-Z in lower case), in ascending order.

    A text of fewer words is one n-gram; one without words has none.
    """
    found, short = [], None
    for words in word_blocks(text.lower(), size - 1):
        hashes = np.fromiter(map(words_of.__getitem__, words), np.uint64, len(words))
        count = len(hashes) - size + 1
        if count < 1:
            short = hashes
            continue
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = _mixed(total + hashes[k : k + count])
        found.append(np.unique(total))
    if found:
        return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
    if short is None or len(short) == 0:
        return np.zeros(0, np.uint64)
    return np.array([xxhash.xxh64_intdigest(short.tobytes())], np.uint64)


def _gram_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are, on a logarithmic scale.

    The table has a fixed size.  Where buckets fill up, rare n-grams are no
    longer told apart, but those far more frequent than a bucket's mean are.
    """
    shift = np.uint64(64 - BUCKET_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, words_of = np.zeros(1 << BUCKET_BITS, np.int64), _WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                grams = np.concatenate([gram_hashes(text, words_of, size) for text in utf8(part, "text")])
                counts += np.bincount((grams >> shift).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()
    levels = np.zeros(1 << BUCKET_BITS, np.uint64)
    levels[rows["bucket"].to_numpy(np.int64)] = np.log(rows["n"].to_numpy(float)) / np.log(_LEVEL)
    return levels


def _ordered(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The n-grams in the order common to all texts: the level takes the place of the highest eight bits."""
    return np.sort(levels[hashes >> np.uint64(64 - BUCKET_BITS)] << np.uint64(56) | hashes & np.uint64((1 << 56) - 1))


def _digest(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).view(np.int64))


def _parts(size: int) -> int:
    return min(max(1 << ((size - 1) // PART_GRAMS).bit_length(), LEAST_PARTS), MOST_PARTS)


def _profile(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each part of all possible ones: two sets share no more than the parts' lesser counts.

    Longer texts have more parts, or their counts would be much the same in any two.
    """
    parts = _parts(len(grams))
    counts = np.bincount((grams % np.uint64(parts)).astype(np.int64), minlength=parts)
    return counts.astype("u1" if counts.max() < 256 else "<u4").tobytes()


def _folded(profile: bytes, size: int, parts: int) -> np.ndarray:
    """The profile of a text of ``size`` n-grams, for as many or fewer parts."""
    counts = np.frombuffer(profile, "u1" if len(profile) == _parts(size) else "<u4")
    return counts.reshape(-1, parts).sum(axis=0, dtype=np.uint32)


def _prefix(size: int, percent: int) -> int:
    """So many first n-grams of a set hold one of any other set that overlaps enough."""
    return size - -(-percent * size // 100) + 1


def _map_grams(
    docs: DataFrame, levels: np.ndarray, size: int, row: Callable[[np.ndarray], tuple], schema: str, wanted: np.ndarray | None = None
) -> DataFrame:
    """``id`` and the columns that ``row`` makes of the text's ordered n-grams.

    With a table ``wanted``, only for ids marked in it and a few others whose
    hash is the same.  They are picked here, as a step of its own would hold
    each task's texts in a second Python process.
    """
    known, marks = (docs.sparkSession.sparkContext.broadcast(table) for table in (levels, wanted))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words_of = _WordHashes()
        if marks.value is not None:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array(_marked(marks.value, place)))
        rows = [row(_ordered(gram_hashes(text, words_of, size), known.value)) for text in utf8(batch, "text")]
        kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
        found = [pa.array([r[k] for r in rows], kinds[column.split()[1]]) for k, column in enumerate(schema.split(", "))]
        return pa.RecordBatch.from_arrays([batch.column("id"), *found], ["id", *names])

    kind = docs.schema["id"].dataType.simpleString()
    return map_texts(docs.select("id", "text", _place("id").alias("place")), "text", run, f"id {kind}, {schema}")


class _Branch:
    """A stretch of n-grams that the sets below have in common, after those of the branches above."""

    __slots__ = ("grams", "parts", "ends", "least", "most", "one")

    def __init__(self, grams: list[int], size: int):
        self.grams, self.parts, self.ends = grams, {}, []
        self.least = self.most = size
        # A member of the component that all sets below belong to, if that is known.
        self.one = None


class PrefixTree:
    """Sets of ordered n-grams, and which of them are connected."""

    def __init__(self, percent: int = PERCENT):
        self.percent = percent
        self.top = _Branch([], 0)
        self.above: dict = {}

    def root(self, node):
        above = self.above
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def add(self, grams: list[int], node, component) -> None:
        """Store a set; ``component`` is what it is known to be connected with."""
        branch, at, size = self.top, 0, len(grams)
        while True:
            branch.least, branch.most = min(branch.least, size) if branch.most else size, max(branch.most, size)
            if at == size:
                branch.ends.append((node, component, size))
                return
            part = branch.parts.get(grams[at])
            if part is None:
                branch.parts[grams[at]] = leaf = _Branch(grams[at:], size)
                leaf.ends.append((node, component, size))
                leaf.one = component
                return
            same, limit = 1, min(len(part.grams), size - at)
            while same < limit and part.grams[same] == grams[at + same]:
                same += 1
            if same < len(part.grams):
                upper = _Branch(part.grams[:same], part.most)
                upper.least = part.least
                part.grams = part.grams[same:]
                upper.parts[part.grams[0]] = part
                branch.parts[grams[at]] = part = upper
            part.one = None
            branch, at = part, at + same

    def connect(self, grams: list[int], node, component) -> Iterator[tuple]:
        """Links from a set to stored ones that overlap enough and aren't connected with it yet."""
        place, size, percent = {gram: k for k, gram in enumerate(grams)}, len(grams), self.percent
        both = 100 + percent
        branches = [(self.top, 0, 0, 0)]
        while branches:
            branch, shared, missed, lost = branches.pop()
            own = self.root(component)
            if branch.one is not None and self.root(branch.one) == own:
                continue
            # Most n-grams of a set below that may be missed, and most of this one.
            may_miss = (100 * branch.most - percent * size) // both
            may_lose = size - -(-percent * (size + branch.least) // both)
            for gram in branch.grams:
                at = place.get(gram)
                if at is None:
                    missed += 1
                    if missed > may_miss:
                        break
                else:
                    lost = at - shared
                    shared += 1
                    if lost > may_lose:
                        break
            if missed > may_miss or lost > may_lose:
                continue
            for other, known, length in branch.ends:
                if both * shared >= percent * (size + length) and (its := self.root(known)) != own:
                    self.above[max(its, own)] = own = min(its, own)
                    yield node, other
            open_parts = [p for p in branch.parts.values() if p.one is None or self.root(p.one) != own]
            if not open_parts and all(self.root(known) == own for _, known, _ in branch.ends):
                branch.one = own
            branches += [(part, shared, missed, lost) for part in open_parts]


def _map_cells(rows: DataFrame, function: Callable[[tuple, list[tuple]], pa.RecordBatch], columns: list[str], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each cell, given as tuples of ``columns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = None, []
        for batch in batches:
            for grp, block, part, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (grp, block, part) != cell:
                    if members:
                        yield function(cell, members)
                    cell, members = (grp, block, part), []
                members.append(row)
        if members:
            yield function(cell, members)

    ship_package(rows.sparkSession)
    return rows.select(*_CELL, *columns).repartition(*_CELL).sortWithinPartitions(*_CELL).mapInArrow(run, schema)


def _may_link(sizes: np.ndarray, profiles: list[bytes], k: int, others: np.ndarray, percent: int, tables: dict) -> np.ndarray:
    """Those of ``others`` whose size and profile allow a link with text ``k``; ``tables`` keeps profiles for later calls."""
    low, high = np.minimum(sizes[others], sizes[k]), np.maximum(sizes[others], sizes[k])
    others = others[100 * low >= percent * high]
    if len(others) == 0:
        return others
    parts = _parts(int(min(sizes[others].min(), sizes[k])))
    if parts not in tables:
        fine = [j for j, size in enumerate(sizes.tolist()) if _parts(size) >= parts]
        table = np.zeros((len(sizes), parts), np.uint32)
        table[fine] = [_folded(profiles[j], int(sizes[j]), parts) for j in fine]
        tables[parts] = table
    shared = np.minimum(tables[parts][k], tables[parts][others]).sum(axis=1, dtype=np.int64)
    return others[(100 + percent) * shared >= percent * (sizes[k] + sizes[others])]


def _possible(rows: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` of each cell whose size and profile allow a link with another component in it.

    ``near`` is the same text for all that such pairs connect within the cell.
    Cells of more than ``PROFILED`` parts stay whole.
    """

    def open_rows(cell: tuple, members: list[tuple]) -> pa.RecordBatch:
        node, component, kept, asks, n_grams, counts = (list(column) for column in zip(*members))
        sizes, wanted, near = np.array(n_grams), np.ones(len(node), bool), np.zeros(len(node), int)
        if len(node) * _parts(max(n_grams)) <= PROFILED:
            own, stored_sets, tables = np.array(component), np.array(kept), {}
            wanted[:], near = False, np.arange(len(node))
            for k in np.flatnonzero(asks):
                found = _may_link(sizes, counts, k, np.flatnonzero(stored_sets & (own != own[k])), percent, tables)
                if len(found):
                    found = np.append(found, k)
                    wanted[found] = True
                    if (near[found] != near[k]).any():
                        near[np.isin(near, near[found])] = near[found].min()
        rows, long, flag = np.flatnonzero(wanted), pa.int64(), pa.bool_()
        columns = [pa.array([value] * len(rows), kind) for value, kind in zip(cell, (long, pa.int32(), pa.int32()))]
        for column, kind in zip((node, component, kept, asks, n_grams), (long, long, flag, flag, long)):
            columns.append(pa.array([column[k] for k in rows], kind))
        columns.append(pa.array([node[near[k]] for k in rows], long))
        return pa.RecordBatch.from_arrays(columns, [*_CELL, "node", "component", "kept", "asks", "n_grams", "near"])

    schema = "grp long, block int, part int, node long, component long, kept boolean, asks boolean, n_grams long, near long"
    profiled = rows.join(profiles.select("node", "n_grams", "profile"), "node")
    return _map_cells(profiled, open_rows, ["node", "component", "kept", "asks", "n_grams", "profile"], schema)


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in each cell of ``rows(grp, block, part, node, component, kept, asks)``."""

    def found(cell: tuple, members: list[tuple]) -> pa.RecordBatch:
        tree, links = PrefixTree(percent), []
        sets = [(np.frombuffer(grams, np.int64).tolist(), *row) for *row, grams in members]
        for grams, node, own, kept, _ in sets:
            if kept:
                tree.add(grams, node, own)
        for grams, node, own, _, asks in sets:
            if asks:
                links += tree.connect(grams, node, own)
        return pa.RecordBatch.from_arrays([pa.array([e[k] for e in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    columns = ["node", "component", "kept", "asks", "grams"]
    return _map_cells(rows.join(sets.select("node", "grams"), "node"), found, columns, "a long, b long")


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(WANTED_BITS))


def _bit_table(places: DataFrame) -> np.ndarray:
    """A bit for each ``place``: of a fixed size, the table goes to all tasks, and spares moving their rows to a join."""
    bit = F.expr("shiftleft(1L, CAST(place % 32 AS INT))")
    words = places.groupBy(F.floor(F.col("place") / 32).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(WANTED_BITS // 32, np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def _marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places // 32] >> (places % 32).astype(np.uint32) & 1).astype(bool)


def _wanted_table(ids: DataFrame) -> np.ndarray:
    return _bit_table(ids.select(_place("first_id").alias("place")))


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_GRAMS).cast("int")


def _block(blocks: str, grp: str = "grp") -> Column:
    """A member's block of its group; members that meet in one group's block are apart in another's."""
    return F.pmod(F.xxhash64("node", grp), F.col(blocks)).cast("int")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _in_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``grp``, ``node``, ``n_grams`` for each first n-gram of a text that is one of ``groups``."""
    places = groups.select(F.pmod("grp", F.lit(WANTED_BITS)).alias("place"))
    marks = nodes.sparkSession.sparkContext.broadcast(_bit_table(places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("first_grams")
            grams = firsts.flatten().to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(_marked(marks.value, grams % WANTED_BITS))
            rows = pa.array(np.repeat(np.arange(len(batch)), np.diff(firsts.offsets.to_numpy()))[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[kept]), batch.column("node").take(rows), batch.column("n_grams").take(rows)], ["grp", "node", "n_grams"]
            )

    ship_package(nodes.sparkSession)
    found = nodes.select("node", "n_grams", "first_grams").mapInArrow(run, "grp long, node long, n_grams long")
    return found.join(groups, "grp", "left_semi")


def _groups(nodes: DataFrame, folder: str, percent: int) -> DataFrame:
    """``grp``, ``node``, ``n_grams``, ``near`` for each text that shares a first n-gram with another.

    N-grams with the same texts make one group.  Most groups are a few texts
    with little else in common; texts are left out where a link with any other
    of the group is ruled out, first by their sizes, then by their profiles.
    """
    seen = nodes.select("node", "n_grams", F.explode("first_grams").alias("grp")).groupBy("grp").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor("node").alias("who"),
        F.min("n_grams").alias("least"),
        F.max("n_grams").alias("most"),
    )
    apart = (F.col("members") == 2) & (100 * F.col("least") < percent * F.col("most"))
    chosen = seen.where((F.col("members") > 1) & ~apart).groupBy("members", "who").agg(F.min("grp").alias("grp"))
    members = _in_groups(nodes, stored(chosen.select("grp"), f"{folder}/groups"))
    by_size, size = Window.partitionBy("grp").orderBy("n_grams"), F.col("n_grams")
    members = members.withColumn("less", F.lag(size).over(by_size)).withColumn("more", F.lead(size).over(by_size))
    members = stored(members.where((100 * F.col("less") >= percent * size) | (100 * size >= percent * F.col("more"))), f"{folder}/members")
    zero, yes = F.lit(0), F.lit(True)
    cells = members.select(
        "grp", zero.alias("block"), zero.alias("part"), "node", F.col("node").alias("component"), yes.alias("kept"), yes.alias("asks")
    )
    return stored(_possible(cells, nodes, percent).select("grp", "node", "n_grams", "near"), f"{folder}/close")


def _by_region(close: DataFrame, folder: str) -> DataFrame:
    """``grp``, ``node``, ``n_grams``, ``region`` and ``whole``: whether the group is the whole region, which fits a block."""
    regions = components(close.sparkSession, close.where("node <> near").select(F.col("node").alias("a"), F.col("near").alias("b")))
    texts = close.groupBy("node").agg(F.first("n_grams").alias("n_grams")).join(regions, "node")
    weights = texts.groupBy("component").agg((F.sum("n_grams") <= BLOCK_GRAMS).alias("whole"))
    texts = lookup_join(texts, weights, ["component"], "node").withColumnRenamed("component", "region")
    texts = stored(texts, f"{folder}/regions")
    alone = texts.where("whole").select(F.col("region").alias("grp"), "node", "n_grams", "region", "whole")
    groups = close.select("grp", "node").join(texts.where("not whole"), "node")
    return stored(alone.unionByName(groups), f"{folder}/dealt")


def _first_round(members: DataFrame) -> DataFrame:
    """Cells that compare each text within its largest group; one text of a group is in all its blocks."""
    members = members.join(members.groupBy("grp").agg(F.count("*").alias("members")), "grp")
    largest = members.groupBy("node").agg(F.max(F.struct("members", "grp")).alias("best"), F.first("n_grams").alias("n_grams"))
    largest = largest.select("node", "n_grams", F.col("best.grp").alias("grp"))
    sizes = largest.groupBy("grp").agg(_blocks(F.sum("n_grams")).alias("blocks"), F.min("node").alias("hub"), F.count("*").alias("n"))
    dealt = largest.join(sizes.where("n > 1"), "grp")
    own = dealt.where("node <> hub").select("grp", "node", _block("blocks").alias("block"))
    hubs = dealt.where("node = hub").select("grp", "node", _each("blocks").alias("block"))
    yes = F.lit(True)
    return own.unionByName(hubs).select(
        "grp", "block", F.lit(0).alias("part"), "node", F.col("node").alias("component"), yes.alias("kept"), yes.alias("asks")
    )


def _second_round(members: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """Cells that compare, in groups of several components, the texts outside the largest one with all.

    Where those of a whole region fit a block, the region is one group: its
    other texts are then moved once, not with each of its groups.
    """
    known = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    weights = known.select("region", "component", "node", "n_grams").distinct().groupBy("region", "component").agg(F.sum("n_grams").alias("n"))
    few = weights.groupBy("region").agg((F.sum("n") - F.max("n") <= BLOCK_GRAMS).alias("few"))
    known = lookup_join(known, few, ["region"], "node").withColumn("grp", F.when(F.col("few"), F.col("region")).otherwise(F.col("grp")))
    known = known.select("grp", "node", "n_grams", "component").distinct()
    weights = known.groupBy("grp", "component").agg(F.sum("n_grams").alias("weight"))
    sizes = weights.groupBy("grp").agg(
        F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    sizes = sizes.where("n > 1").select(
        "grp",
        F.col("main.component").alias("main"),
        _blocks(F.col("weight")).alias("blocks"),
        _blocks(F.col("weight") - F.col("main.weight")).alias("parts"),
    )
    dealt = stored(known.join(sizes, "grp"), f"{folder}/open")
    kept = dealt.select("grp", _block("blocks").alias("block"), _each("parts").alias("part"), "node", "component", F.lit(True).alias("kept"))
    outside = dealt.where(F.col("component") != F.col("main"))
    asks = outside.select("grp", _each("blocks").alias("block"), _block("parts").alias("part"), "node", "component", F.lit(False).alias("kept"))
    both = kept.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)))
    return both.groupBy(*_CELL, "node", "component").agg(F.max("kept").alias("kept"), F.max("asks").alias("asks"))


def _each_once(cells: DataFrame) -> DataFrame:
    """The cells without those that hold the same texts as another one."""
    texts = F.bit_xor(F.xxhash64("node", "kept", "asks")).alias("texts")
    same = cells.groupBy(*_CELL).agg(F.count("*").alias("n"), texts).groupBy("n", "texts")
    return cells.join(same.agg(F.min(F.struct(*_CELL)).alias("cell")).select("cell.*"), _CELL, "left_semi")


def connected_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_words: int = NGRAM_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: its id, ``n_grams`` (the size of its set) and ``component_id``.

    Two texts are linked if the n-grams they share are at least ``percent``
    hundredths of all distinct ones in either; ``component_id`` is the smallest
    id reachable over links.  A text with fewer words than an n-gram has its
    whole word sequence as its only one; NULL texts and texts without words
    have none and are linked with nothing.  Ids must not be NULL; repeated
    rows give repeated results.  N-grams are compared by 56-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngrams")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ship_package(spark)
    levels = _gram_levels(docs, ngram_words)

    def summary(grams: np.ndarray) -> tuple:
        first = grams[: _prefix(len(grams), percent) if len(grams) else 0].view(np.int64)
        return len(grams), _digest(grams), first, _profile(grams)

    marked = stored(
        _map_grams(docs, levels, ngram_words, summary, "n_grams long, node long, first_grams array<long>, profile binary"), f"{folder}/marked"
    )
    first = marked.where("n_grams > 0").groupBy("node").agg(
        F.min("id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_grams", "first_grams", "profile")]
    )
    nodes = stored(first, f"{folder}/nodes")
    members = _by_region(_groups(nodes, folder, percent), folder)

    wanted = _wanted_table(nodes.join(members.select("node").distinct(), "node", "left_semi").select("first_id"))
    whole = lambda grams: (_digest(grams), len(grams), grams.tobytes(), _profile(grams))
    columns = "node long, n_grams long, grams binary, profile binary"
    sets = stored(_map_grams(docs, levels, ngram_words, whole, columns, wanted).drop("id"), f"{folder}/sets")

    # The cells are stored first: a small table of them needs no shuffle of the sets.
    links = stored(_links(stored(_first_round(members), f"{folder}/cells-1"), sets, percent), f"{folder}/links-1")
    found = stored(components(spark, links), f"{folder}/found")
    larger = members.where("not whole")
    if not larger.isEmpty():
        cells = stored(_possible(_second_round(larger, found, folder), sets, percent), f"{folder}/cells-2")
        links = links.unionByName(stored(_links(stored(_each_once(cells), f"{folder}/cells-3"), sets, percent), f"{folder}/links-2"))
        found = components(spark, links)
    joined = nodes.select("node", "first_id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = stored(joined, f"{folder}/joined")
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    table = lookup_join(joined, least, ["component"], "node").select("node", "component_id")
    linked = lookup_join(marked.where("n_grams > 0").select("id", "n_grams", "node"), table, ["node"], "id")
    alone = marked.where("n_grams = 0").select("id", "n_grams", F.col("id").alias("component_id"))
    return linked.select("id", "n_grams", "component_id").unionByName(alone).withColumnRenamed("id", id_column)
