"""How fresh silver is: lag from a record reaching the topic to its ping being visible.

A single stream reads the topic, decodes and refines each micro-batch, and
commits the batch's silver rows to their own folder (``batch_id=<n>``), so a
replayed batch overwrites itself instead of adding rows.  Right after the
commit, one row of lag statistics is recorded for the batch: the commit time
minus the topic timestamps of the records whose pings it made visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netpulse.operators.silver import ping_filter, silver_project
from netpulse.schemas import SILVER_COLUMNS
from netpulse.session import scratch_root
from netpulse.sources.records import decode_tolerant
from netpulse.sources.topic import stream_topic
from netpulse.streaming.jobs import DEFAULT_TRIGGER, with_trigger

FRESHNESS_DDL = (
    "batch_id BIGINT, pings BIGINT, committed_at TIMESTAMP, "
    "min_lag_seconds DOUBLE, avg_lag_seconds DOUBLE, max_lag_seconds DOUBLE"
)


def _commit(spark: SparkSession, silver_path: str, stats_path: str, tz: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        pings = ping_filter(decode_tolerant(batch, keep=("timestamp",))).checkpoint()
        silver_project(pings, tz).write.mode("overwrite").parquet(f"{silver_path}/batch_id={batch_id}")
        committed = dt.datetime.now(dt.timezone.utc)
        commit_s = committed.timestamp()
        ts = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0)
        stats = pings.agg(
            F.count(F.lit(1)).alias("pings"),
            (F.lit(commit_s) - F.max(ts)).alias("min_lag_seconds"),
            (F.lit(commit_s) - F.avg(ts)).alias("avg_lag_seconds"),
            (F.lit(commit_s) - F.min(ts)).alias("max_lag_seconds"),
        )
        stats.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "pings",
            F.timestamp_micros(F.lit(int(commit_s * 1_000_000))).alias("committed_at"),
            "min_lag_seconds",
            "avg_lag_seconds",
            "max_lag_seconds",
        ).write.mode("overwrite").parquet(f"{stats_path}/batch_id={batch_id}")

    return apply


def start_freshness_stream(
    spark: SparkSession,
    topic_path: str,
    silver_path: str,
    stats_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    tz: str = "UTC",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    scratch_root(spark)
    records = stream_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    writer = records.writeStream.foreachBatch(_commit(spark, silver_path, stats_path, tz)).option(
        "checkpointLocation", f"{checkpoint}/freshness"
    )
    return with_trigger(writer, trigger).start()


def read_freshness(spark: SparkSession, stats_path: str) -> DataFrame:
    return spark.read.schema(FRESHNESS_DDL).parquet(stats_path)


def read_batched_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)
