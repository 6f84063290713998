"""Bronze ingest and silver refinement streams.

Triggers: ``"10 seconds"`` style intervals for continuous runs (the default
interval matches a 10 s commit cadence), or ``"available_now"`` to process
everything present and stop, for backfills and tests.  Each table has exactly
one streaming writer; readers of a sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netpulse.operators.payload import traceroute_packets
from netpulse.operators.silver import refine
from netpulse.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, TRACEROUTE_SCHEMA
from netpulse.sources.records import decode_tolerant, rejected_records
from netpulse.sources.tables import read_stream
from netpulse.sources.topic import stream_topic

DEFAULT_TRIGGER = "10 seconds"
AVAILABLE_NOW = "available_now"


def with_trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def bronze_from_records(records: DataFrame) -> DataFrame:
    """The bronze projection of a (batch or streaming) record DataFrame."""
    return decode_tolerant(records, keep=())


def start_append(
    rows: DataFrame, sink: str, checkpoint: str, trigger: str, fmt: str = "parquet", table: bool = False
) -> StreamingQuery:
    """Append a stream to a folder, or with ``table`` to the catalog table named ``sink``."""
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    writer = with_trigger(writer, trigger)
    return writer.toTable(sink) if table else writer.start(sink)


def start_bronze_stream(
    spark: SparkSession,
    topic_path: str,
    bronze_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    topic_format: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    quarantine_path: str | None = None,
    topic_schema=None,
    sink_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Continuous ingest: topic records -> tolerant decode -> append to bronze.

    With ``quarantine_path``, a second query writes the skipped records with
    their reason, so bad input is kept aside rather than lost.  It reads and
    parses the topic a second time, so it is opt-in.  Returns the started
    queries.

    ``max_files_per_trigger`` (folder topic) or ``maxOffsetsPerTrigger`` in
    ``kafka_options`` bound each micro-batch, so a backfill over a long
    topic runs as many moderate batches instead of one huge one.
    """
    records = stream_topic(
        spark, topic_path, topic_schema, topic_format, kafka_options, max_files_per_trigger
    )
    queries = [start_append(bronze_from_records(records), bronze_path, f"{checkpoint}/bronze", trigger, sink_format)]
    if quarantine_path:
        bad = rejected_records(records)
        queries.append(start_append(bad, quarantine_path, f"{checkpoint}/quarantine", trigger, sink_format))
    return queries


def start_silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    tz: str = "UTC",
    sink_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    bronze_format: str = "parquet",
) -> StreamingQuery:
    """Continuous refinement: tail bronze -> exact pings -> silver, partitioned by event_date.

    A narrow, stateless plan: no shuffle and no state store.  Partitioning by
    date lets day extracts and hour roll-ups prune to the days they need.
    """
    bronze = read_stream(spark, bronze_path, BRONZE_SCHEMA, bronze_format, max_files_per_trigger)
    writer = (
        refine(bronze, tz)
        .writeStream.format(sink_format)
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", f"{checkpoint}/silver")
        .option("path", silver_path)
    )
    return with_trigger(writer, trigger).start()


def start_traceroute_stream(
    spark: SparkSession,
    topic_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    topic_format: str = "parquet",
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuous refinement of traceroutes: topic records -> one row per packet, appended to a table of their own.

    It reads the topic, not bronze, which doesn't keep the hops.
    """
    records = stream_topic(spark, topic_path, None, topic_format, kafka_options, max_files_per_trigger)
    return start_append(traceroute_packets(records), silver_path, f"{checkpoint}/traceroute", trigger)


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish (raises if one failed)."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver in declared column order (the date partition column moves back in place)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_traceroute(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACEROUTE_SCHEMA).parquet(path)
