"""Joins that survive hot keys, and connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.shipping import ship_package
from netpulse.session import run_dir

SALT = "_salt"
SALTS = 64
BLOCK_LINKS = 500_000


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back: later steps don't compute it again."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lookup_join(rows: DataFrame, table: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row per key, when few keys may hold most rows.

    The rows of a key are dealt into up to ``SALTS`` parts by the column
    ``spread``, and the table's row is repeated only for parts that exist.
    Keys must not be NULL.
    """
    rows = rows.withColumn(SALT, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    parts = rows.select(*keys, SALT).distinct().join(table, keys)
    return rows.join(parts, [*keys, SALT], "left").drop(SALT)


def spanning_links(links: DataFrame) -> DataFrame:
    """Fewer links ``(a, b)`` that connect the same nodes, each to the least node it reaches within its block.

    A task joins up its links in blocks of ``BLOCK_LINKS``, so a dense cluster
    of n nodes leaves n - 1 links a block instead of up to n * n / 2, and a
    task's memory stays bounded.  In the result ``a > b``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def root(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        def found() -> pa.RecordBatch:
            ends = [(node, least) for node in above if (least := root(node)) != node]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column in ([e[k] for e in ends] for k in (0, 1))], ["a", "b"])

        count, kind = 0, None
        for batch in batches:
            kind = batch.schema.field("a").type
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                a, b = root(a), root(b)
                above[max(a, b)] = min(a, b)
            count += batch.num_rows
            if count >= BLOCK_LINKS:
                yield found()
                above.clear()
                count = 0
        if above:
            yield found()

    ship_package(links.sparkSession)
    return links.select("a", "b").mapInArrow(run, links.select("a", "b").schema)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is linked to one smaller node at most, and none links to a node that has a smaller one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return seen.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each round thins out the links inside each task and then applies the two
    star operations of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", 2014): each node's larger, then its smaller neighbours are linked
    to the least neighbour instead, until every node is linked to the least
    node of its component alone.  The links never grow in number,
    and each round is written to the run's shared folder.
    """
    folder, turn = run_dir(spark, "components"), 0
    links = stored(spanning_links(links).distinct(), f"{folder}/0")
    while True:
        # Read back, the links lie in fewer and fuller tasks, which join up more of them.
        links = stored(spanning_links(links), f"{folder}/{turn}-thin")
        if _are_stars(links):
            break
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = lookup_join(both, least, ["a"], "b").where("b > a")
        large = stored(large.select(F.col("b").alias("a"), F.col("least").alias("b")), f"{folder}/{turn}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = lookup_join(large, least, ["a"], "b").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.where("a <> b").unionByName(least.select("a", F.col("least").alias("b")))
        links = stored(small.distinct(), f"{folder}/{turn}")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
