"""Gold table storage: full refresh, merge of late rows, compaction, and reads.

The fact is stored as additive partial aggregates (counts and sums) in parts:
one from each refresh, merge of late rows or micro-batch of a stream.  Every
writer adds or replaces its own part alone, so stored groups are never
rewritten and writers can't undo each other's work.  :func:`read_fact`
combines the parts, so every mean stays a mean over all rows of its group;
:func:`compact_fact` folds many small parts into one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.gold import PARTIAL_COLUMNS
from netpulse.schemas import (
    DIM_DATETIME_SCHEMA,
    DIM_DESTINATION_SCHEMA,
    DIM_PROBE_SCHEMA,
    FACT_KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    struct,
)
from netpulse.sources.tables import typed_casts

DIM_PROBE = "gold_dim_probe"
DIM_DESTINATION = "gold_dim_destination"
DIM_DATETIME = "gold_dim_datetime"
FACT = "gold_fact_network_quality"
GOLD_TABLES = [DIM_PROBE, DIM_DESTINATION, DIM_DATETIME, FACT]

FACT_PARTS_SCHEMA = struct(
    "datetime_key STRING, prb_id BIGINT, dst_addr STRING, n BIGINT, succ BIGINT, fail BIGINT, lat_sum DOUBLE, "
    "lat_n BIGINT, lat_min DOUBLE, lat_max DOUBLE, loss_sum DOUBLE, loss_n BIGINT, size_sum BIGINT, size_n BIGINT, "
    "source STRING, batch BIGINT, event_date STRING"
)
PART_COLUMNS = ["source", "batch", "event_date"]
# What wrote a part: a stream or a late merge, each with its name, or a compaction.
STREAM = "stream-"
LATE = "late-"
FOLDED = "folded"
TABLE_SCHEMAS = {
    DIM_PROBE: DIM_PROBE_SCHEMA,
    DIM_DESTINATION: DIM_DESTINATION_SCHEMA,
    DIM_DATETIME: DIM_DATETIME_SCHEMA,
}


def gold_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def pinned_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """One fixed view of a silver folder: the files committed right now.

    Later appends by the silver stream do not leak into jobs built on this
    view: the DataFrame keeps the file list of the moment it was made.
    """
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def write_fact(partials: DataFrame, path: str) -> None:
    """Replace the whole stored fact by these fact-grain partials."""
    _write_parts(_as_part(partials, "refresh"), path, "static")


def write_part(partials: DataFrame, path: str, source: str, batch: int = 0) -> None:
    """Add one part to the stored fact.

    Writing it again, with the same rows, replaces what an earlier and perhaps
    unfinished attempt left of it.
    """
    _write_parts(_as_part(partials, source, batch), path, "dynamic")


def _as_part(partials: DataFrame, source: str, batch: int = 0) -> DataFrame:
    return partials.withColumns({"source": F.lit(source), "batch": F.lit(batch).cast("bigint")})


def _write_parts(parts: DataFrame, path: str, overwrite: str) -> None:
    """Write parts in folders by date, replacing all parts or (``dynamic``) only those given.

    Rows are rebalanced on the hour key first, so an hour lands in one or a
    few files instead of one file per task and date.  A rebalance (unlike a
    plain repartition) lets adaptive execution split an oversized hour into
    several tasks and merge small ones, so a burst hour cannot stall one task.
    """
    rows = parts.select(*FACT_KEY, *PARTIAL_COLUMNS, *PART_COLUMNS).hint("rebalance", "datetime_key")
    writer = rows.write.mode("overwrite").partitionBy(*PART_COLUMNS)
    writer.option("partitionOverwriteMode", overwrite).parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The stored parts of the fact: partials with their source, batch and date."""
    return spark.read.schema(FACT_PARTS_SCHEMA).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The published fact (13 columns in declared order), combined from its parts."""
    return gold.finalize_quality(gold.merge_partials(read_parts(spark, path), FACT_KEY), FACT_KEY)


def compact_fact(spark: SparkSession, path: str, target: str) -> None:
    """Fold the parts of a stored fact together, into a new table at ``target``.

    Stop the fact's writers first, and let them go on with ``target``.  The
    last micro-batch of a stream stays a part of its own: it is the only one
    the stream may write again.  The old table is left as it is.
    """
    parts = read_parts(spark, path)
    streamed = F.col("source").startswith(STREAM)
    last = parts.where(streamed).agg(F.max("batch")).first()[0]
    kept = streamed & (F.col("batch") == F.lit(last)) if last is not None else F.lit(False)
    folded = parts.withColumns(
        {"source": F.when(kept, F.col("source")).otherwise(FOLDED), "batch": F.when(kept, F.col("batch")).otherwise(0)}
    )
    merged = gold.merge_partials(folded, [*FACT_KEY, *PART_COLUMNS]).hint("rebalance", "datetime_key")
    merged.write.mode("errorifexists").partitionBy(*PART_COLUMNS).parquet(target)


def read_gold(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    """A stored gold table by name, read with its declared schema."""
    if table == FACT:
        return read_fact(spark, gold_path(gold_root, FACT))
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(gold_path(gold_root, table))


def refresh_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Replace all four gold tables from one view of silver; returns (table_name, row_count).

    Each table is a full overwrite, so running the refresh again over the
    same silver leaves the same tables.
    """
    dims = [
        (DIM_PROBE, gold.dim_probe(silver), DIM_PROBE_SCHEMA),
        (DIM_DESTINATION, gold.dim_destination(silver), DIM_DESTINATION_SCHEMA),
        (DIM_DATETIME, gold.dim_datetime(silver), DIM_DATETIME_SCHEMA),
    ]
    for name, rows, schema in dims:
        typed_casts(rows, schema).write.mode("overwrite").parquet(gold_path(gold_root, name))
    write_fact(gold.fact_partials(silver), gold_path(gold_root, FACT))
    return gold_row_counts(spark, gold_root)


def gold_row_counts(spark: SparkSession, gold_root: str) -> DataFrame:
    """(table_name, row_count) of the four gold tables, read back from storage."""
    counts = None
    for name in GOLD_TABLES:
        c = read_gold(spark, gold_root, name).agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def merge_into_fact(fact_path: str, new_silver: DataFrame, name: str | None = None) -> None:
    """Merge new silver rows into the stored fact, without reading or rewriting what it holds.

    Under a ``name`` of its own a failed merge can be repeated with the same
    rows: it replaces what it wrote.  Without a name every call adds its rows.
    """
    write_part(gold.fact_partials(new_silver), fact_path, LATE + (name or uuid.uuid4().hex))


def restatement(spark: SparkSession, fact_path: str, name: str) -> DataFrame:
    """What the merge called ``name`` changed in the published fact: a row per group that it touched.

    The merge is a part of its own, so the fact before it is the fact without
    that part.  Only the dates it touched are read.  After a compaction the
    part can't be told from others any more, and there are no rows.
    """
    parts = read_parts(spark, fact_path)
    late = F.col("source") == LATE + name
    dates = parts.where(late).select("event_date").distinct()
    known = parts.join(dates, "event_date", "left_semi")
    sums = ["n", "succ", "lat_sum", "lat_n"]
    groups = known.groupBy(*FACT_KEY).agg(
        F.sum(F.when(late, F.col("n"))).alias("late_measurements"),
        *[F.sum(F.when(~late, F.col(c))).alias(f"{c}_before") for c in sums],
        *[F.sum(c).alias(f"{c}_after") for c in sums],
    )

    def measures(when: str) -> tuple[Column, Column, Column]:
        total, timed = F.col(f"n_{when}"), F.col(f"lat_n_{when}")
        latency = F.when(timed > 0, F.col(f"lat_sum_{when}") / timed)
        return total, F.col(f"succ_{when}") / total, latency

    names = ["total", "availability", "latency"]
    pairs = zip(names, measures("before"), measures("after"))
    return groups.where(F.col("late_measurements") > 0).select(
        *FACT_KEY,
        F.when(F.col("n_before").isNull(), "new").otherwise("updated").alias("change"),
        "late_measurements",
        *[column.alias(f"{n}_{when}") for n, before, after in pairs for when, column in (("before", before), ("after", after))],
    )


def check_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """Orphan check over the stored gold tables: fact rows lacking a dimension row.

    Run after a refresh; every count is 0 when the four tables came from the
    same silver.
    """
    return gold.fact_dim_orphans(
        read_gold(spark, gold_root, FACT),
        read_gold(spark, gold_root, DIM_PROBE),
        read_gold(spark, gold_root, DIM_DESTINATION),
        read_gold(spark, gold_root, DIM_DATETIME),
    )
