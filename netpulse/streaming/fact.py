"""The hourly fact kept current by a stream, with the fact table as its only state.

Raw rows stream in; each micro-batch is refined exactly as in silver, reduced
to fact-grain partial aggregates, and added to the stored fact as a part of
its own.  No state store is used, so nothing grows beyond the fact itself, and
nothing is dropped as late: a late row counts in its own hour whenever it
arrives.

Exactly once: a micro-batch replayed after a failure replaces its own part,
however much of it had been written.  A stream with a fresh checkpoint would
read everything again, so it starts only where no fact is stored yet; and no
stream goes on with a fact that a refresh or another stream has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans.gold_tables import FACT_PARTS_SCHEMA, FOLDED, LATE, STREAM, read_fact, write_part
from netpulse.schemas import BRONZE_SCHEMA, struct
from netpulse.sources.tables import read_if_present, read_stream
from netpulse.streaming.jobs import DEFAULT_TRIGGER, with_trigger


def read_stream_fact(spark: SparkSession, path: str) -> DataFrame:
    """The published fact (13 columns) of a streaming fact table."""
    return read_fact(spark, path)


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The name a stream keeps as long as its checkpoint folder; None before its first start."""
    known = read_if_present(spark, f"{checkpoint}/fact-stream", struct("id STRING"))
    return None if known is None else known.agg(F.min("id")).first()[0]


def _admit(spark: SparkSession, fact_path: str, checkpoint: str) -> str:
    """The stream's name, made when it first starts; ValueError if the fact isn't one it began."""
    name, stored = stream_id(spark, checkpoint), read_if_present(spark, fact_path, FACT_PARTS_SCHEMA)
    if stored is not None:
        own = F.lit(False)
        if name is not None:
            # Late merges add to a stream's fact, and a compaction folds its parts together.
            own = (F.col("source") == STREAM + name) | F.col("source").startswith(LATE) | (F.col("source") == FOLDED)
        if not stored.where(~own).isEmpty():
            raise ValueError(f"{fact_path} holds rows that no stream with the checkpoint {checkpoint} wrote")
    if name is None:
        name = uuid.uuid4().hex
        spark.createDataFrame([(name,)], "id STRING").write.mode("append").parquet(f"{checkpoint}/fact-stream")
    return name


def batch_merger(fact_path: str, name: str, tz: str = "UTC"):
    """The foreachBatch function that adds one micro-batch of raw rows to the fact."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_part(gold.fact_partials(refine(batch, tz)), fact_path, STREAM + name, batch_id)

    return apply


def start_fact_stream(
    spark: SparkSession,
    raw_path: str,
    fact_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    tz: str = "UTC",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming fact over a folder (or glob) of raw-layer files.

    Raises ValueError if a stream with another checkpoint, or a refresh, wrote
    to the fact: the stream would count its rows again.
    """
    name = _admit(spark, fact_path, checkpoint)
    raw = read_stream(spark, raw_path, BRONZE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(batch_merger(fact_path, name, tz)).option(
        "checkpointLocation", f"{checkpoint}/fact"
    )
    return with_trigger(writer, trigger).start()
