"""Runs of the layer jobs over a data folder, each in a fresh folder of its own.

These drive the real jobs (topic publishing, the bronze and silver streams,
the gold refresh, the incremental merge and the streaming fact) from the
given tables and return what the jobs wrote, read back from storage.  Every
run takes a new folder under the session's shared checkpoint folder, so runs
never interfere and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans.gold_tables import (
    FACT,
    GOLD_TABLES,
    gold_path,
    merge_into_fact,
    pinned_silver,
    read_fact,
    refresh_gold,
    restatement,
    write_fact,
)
from netpulse.plans.gold_versions import latest_version, publish_gold, read_version
from netpulse.plans.named_layers import build_named_layers, describe_layers
from netpulse.schemas import BRONZE_SCHEMA
from netpulse.session import run_dir
from netpulse.sources import frames as fr
from netpulse.sources import records as rec
from netpulse.sources.tables import namespace_setup, read_table, stream_glob, table_path, table_reset
from netpulse.sources.topic import header, header_value, publish, read_topic, stream_topic
from netpulse.streaming.fact import batch_merger, read_stream_fact, start_fact_stream, stream_id
from netpulse.streaming.freshness import read_freshness, start_freshness_stream
from netpulse.streaming.jobs import (
    AVAILABLE_NOW,
    await_all,
    read_bronze,
    read_silver,
    read_traceroute,
    start_bronze_stream,
    start_silver_stream,
    start_traceroute_stream,
)


def given_topic(data_dir: str) -> str:
    """The topic_records table of a data folder, as a path a stream source accepts."""
    return stream_glob(table_path(data_dir, "topic_records"))


def given_raw(data_dir: str, name: str = "probe_results") -> str:
    return stream_glob(table_path(data_dir, name))


def ingest_bronze(spark: SparkSession, topic_path: str, bronze_path: str, checkpoint: str,
                  quarantine_path: str | None = None) -> None:
    """Run the bronze stream over everything on the topic now, then stop."""
    await_all(
        start_bronze_stream(
            spark, topic_path, bronze_path, checkpoint, AVAILABLE_NOW, quarantine_path=quarantine_path
        )
    )


def refine_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str) -> None:
    """Run the silver stream over all committed bronze rows, then stop."""
    await_all(start_silver_stream(spark, bronze_path, silver_path, checkpoint, AVAILABLE_NOW))


def load_bronze(raw: DataFrame, bronze_path: str) -> None:
    """Append raw-layer rows to a bronze folder (backfill or late delivery)."""
    raw.write.mode("append").parquet(bronze_path)


def topic_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole topic as a stream from the earliest offset; every record once."""
    run = run_dir(spark, "topic-read")
    records = stream_topic(spark, given_topic(data_dir))
    out = records.select(
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        F.col("timestamp").alias("record_time"),
    )
    q = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .option("path", f"{run}/records")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{run}/records")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into bronze with the streaming job; returns bronze."""
    run = run_dir(spark, "bronze-ingest")
    ingest_bronze(spark, given_topic(data_dir), f"{run}/bronze", f"{run}/checkpoints")
    return read_bronze(spark, f"{run}/bronze")


# 2026-02-05 12:00:00 UTC in epoch microseconds.
RESTART_CUTOFF_MICROS = 1770292800 * 1_000_000


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, cutoff_micros: int = RESTART_CUTOFF_MICROS
) -> DataFrame:
    """Ingest the topic's records in two rounds, split at a record time, and once more idle; returns bronze."""
    run = run_dir(spark, "bronze-restart")
    topic, bronze, ckpt = f"{run}/topic", f"{run}/bronze", f"{run}/checkpoints"
    records = read_table(spark, data_dir, "topic_records")
    early = F.unix_micros(F.col("timestamp")) < F.lit(cutoff_micros)
    for arrived in (early, ~early):
        records.where(arrived).write.mode("append").parquet(topic)
        ingest_bronze(spark, topic, bronze, ckpt)
    ingest_bronze(spark, topic, bronze, ckpt)
    return read_bronze(spark, bronze)


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail bronze (probe_results) with the silver stream; returns silver."""
    run = run_dir(spark, "silver-refine")
    refine_silver(spark, given_raw(data_dir), f"{run}/silver", f"{run}/checkpoints")
    return read_silver(spark, f"{run}/silver")


def silver_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stream over bronze, then again after late rows land, then once more idle."""
    run = run_dir(spark, "silver-restart")
    bronze, silver, ckpt = f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints"
    load_bronze(read_table(spark, data_dir, "probe_results"), bronze)
    refine_silver(spark, bronze, silver, ckpt)
    load_bronze(read_table(spark, data_dir, "late_results"), bronze)
    refine_silver(spark, bronze, silver, ckpt)
    refine_silver(spark, bronze, silver, ckpt)
    return read_silver(spark, silver)


def topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two chained streams: topic -> bronze, bronze tailed -> silver."""
    run = run_dir(spark, "topic-to-silver")
    ingest_bronze(spark, given_topic(data_dir), f"{run}/bronze", f"{run}/checkpoints")
    refine_silver(spark, f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints")
    return read_silver(spark, f"{run}/silver")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from probe_results, then the four gold tables from one view of it."""
    run = run_dir(spark, "gold-refresh")
    silver_path = f"{run}/silver"
    refine(read_table(spark, data_dir, "probe_results")).write.partitionBy("event_date").parquet(
        silver_path
    )
    return refresh_gold(spark, pinned_silver(spark, silver_path), f"{run}/gold")


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold from probe_results; then late rows through the same path."""
    run = run_dir(spark, "late-rows")
    bronze, silver, ckpt, gold_root = f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints", f"{run}/gold"
    load_bronze(read_table(spark, data_dir, "probe_results"), bronze)
    refine_silver(spark, bronze, silver, ckpt)
    refresh_gold(spark, pinned_silver(spark, silver), gold_root)
    load_bronze(read_table(spark, data_dir, "late_results"), bronze)
    refine_silver(spark, bronze, silver, ckpt)
    refresh_gold(spark, pinned_silver(spark, silver), gold_root)
    return read_fact(spark, gold_path(gold_root, FACT))


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact over probe_results, then late rows merged into only the groups they touch."""
    run = run_dir(spark, "fact-merge")
    fact_path = f"{run}/{FACT}"
    first = refine(read_table(spark, data_dir, "probe_results"))
    write_fact(gold.fact_partials(first), fact_path)
    merge_into_fact(fact_path, refine(read_table(spark, data_dir, "late_results")))
    return read_fact(spark, fact_path)


def fact_stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact maintained by the streaming aggregate over probe_results."""
    run = run_dir(spark, "fact-stream")
    fact_path = f"{run}/{FACT}"
    q = start_fact_stream(spark, given_raw(data_dir), fact_path, f"{run}/checkpoints", AVAILABLE_NOW)
    q.awaitTermination()
    return read_stream_fact(spark, fact_path)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published figures that late results change in a fact kept by a stream.

    After the merge the stream starts again and its last batch is replayed, as
    after a failure; neither changes the fact.
    """
    run = run_dir(spark, "restatement")
    fact_path, ckpt = f"{run}/{FACT}", f"{run}/checkpoints"
    start_fact_stream(spark, given_raw(data_dir), fact_path, ckpt, AVAILABLE_NOW).awaitTermination()
    merge_into_fact(fact_path, refine(read_table(spark, data_dir, "late_results")), "late_results")
    start_fact_stream(spark, given_raw(data_dir), fact_path, ckpt, AVAILABLE_NOW).awaitTermination()
    batch_merger(fact_path, stream_id(spark, ckpt))(read_table(spark, data_dir, "probe_results"), 0)
    return restatement(spark, fact_path, "late_results")


def silver_traceroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the topic's traceroutes with their stream; returns one row per packet."""
    run = run_dir(spark, "silver-traceroute")
    query = start_traceroute_stream(spark, given_topic(data_dir), f"{run}/silver", f"{run}/checkpoints", AVAILABLE_NOW)
    query.awaitTermination()
    return read_traceroute(spark, f"{run}/silver")


def named_table_layers(spark: SparkSession, data_dir: str, bronze_format: str = "orc") -> DataFrame:
    """Fill all layers as named tables from the topic and describe them as readers find them."""
    build_named_layers(spark, given_topic(data_dir), "network_quality", run_dir(spark, "named-layers"), bronze_format)
    return describe_layers(spark, "network_quality")


def gold_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers of the gold tables find before, during and after a second refresh, the first try of which breaks off."""
    run = run_dir(spark, "gold-versions")
    silver, root = f"{run}/silver", f"{run}/gold"

    def seen(stage: str, version: int) -> DataFrame:
        found = None
        for name in GOLD_TABLES:
            total = F.sum("total_measurements") if name == FACT else F.lit(None).cast("bigint")
            table = read_version(spark, root, name, version).agg(F.count(F.lit(1)).alias("row_count"), total.alias("total_measurements"))
            row = table.select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), F.lit(version).alias("version"), "*")
            found = row if found is None else found.unionByName(row)
        return found

    refine(read_table(spark, data_dir, "probe_results")).write.parquet(silver)
    publish_gold(spark, pinned_silver(spark, silver), root)
    stages = seen("first", latest_version(spark, root))
    refine(read_table(spark, data_dir, "late_results")).write.mode("append").parquet(silver)
    # A refresh broken off: some tables are written, but nothing is published.
    gold.dim_probe(pinned_silver(spark, silver)).write.parquet(gold_path(f"{root}/refresh-broken", GOLD_TABLES[0]))
    stages = stages.unionByName(seen("broken", latest_version(spark, root)))
    publish_gold(spark, pinned_silver(spark, silver), root)
    return stages.unionByName(seen("second", latest_version(spark, root))).unionByName(seen("earlier", 1))


def frames_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish kept feed frames as keyed records to a four-partition folder topic.

    Each record carries its frame's sequence number as a header; the result
    is read back from the topic.
    """
    run = run_dir(spark, "frames-topic")
    topic = f"{run}/topic"
    keyed = fr.keyed_frames(read_table(spark, data_dir, "feed_frames"))
    publish(
        keyed.select(
            "key",
            "value",
            F.col("received_at").alias("timestamp"),
            F.array(header("frame_seq", F.col("frame_seq"))).alias("headers"),
        ),
        topic,
    )
    records = read_topic(spark, topic)
    return records.select(
        header_value(F.col("headers"), "frame_seq").cast("bigint").alias("frame_seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
    )


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw rows as keyed records, publish them, and report (key, partition, records)."""
    run = run_dir(spark, "keyed-publish")
    topic = f"{run}/topic"
    publish(rec.record_encode(read_table(spark, data_dir, "probe_results")), topic)
    return (
        read_topic(spark, topic)
        .groupBy(F.col("key").cast("string").alias("key"), F.col("partition").cast("int").alias("partition"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def frames_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: frames -> topic -> bronze stream -> silver stream -> hourly fact."""
    run = run_dir(spark, "frames-fact")
    topic, bronze, silver, ckpt = f"{run}/topic", f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints"
    keyed = fr.keyed_frames(read_table(spark, data_dir, "feed_frames"))
    publish(keyed.select("key", "value", F.col("received_at").alias("timestamp")), topic)
    ingest_bronze(spark, topic, bronze, ckpt)
    refine_silver(spark, bronze, silver, ckpt)
    fact_path = f"{run}/{FACT}"
    write_fact(gold.fact_partials(pinned_silver(spark, silver)), fact_path)
    return read_fact(spark, fact_path)


def layer_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each layer of one run from topic records to the fact."""
    run = run_dir(spark, "reconcile")
    bronze, silver, ckpt = f"{run}/bronze", f"{run}/silver", f"{run}/checkpoints"
    ingest_bronze(spark, given_topic(data_dir), bronze, ckpt)
    refine_silver(spark, bronze, silver, ckpt)
    s = pinned_silver(spark, silver)
    fact_path = f"{run}/{FACT}"
    write_fact(gold.fact_partials(s), fact_path)
    fact = read_fact(spark, fact_path)

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")

    return (
        count("records", read_table(spark, data_dir, "topic_records"))
        .unionByName(count("bronze", read_bronze(spark, bronze)))
        .unionByName(count("silver", s))
        .unionByName(count("fact_input", gold.complete_key_filter(s)))
        .unionByName(
            fact.agg(F.coalesce(F.sum("total_measurements"), F.lit(0)).cast("bigint").alias("row_count"))
            .select(F.lit("fact_total").alias("layer"), "row_count")
        )
        .unionByName(count("fact_rows", fact))
    )


def submit_bronze(spark: SparkSession, topic_path: str, table: str, run: str, generation: int) -> None:
    """Submit the bronze job as a full replay.

    The table is recreated empty with its declared schema at a new location,
    the job gets a fresh checkpoint, and the topic is read from the earliest
    offset, so a resubmission rebuilds bronze instead of doubling it.
    """
    location = table_reset(spark, table, BRONZE_SCHEMA, f"{run}/tables/{table}/gen-{generation}")
    ingest_bronze(spark, topic_path, location, f"{run}/checkpoints/{table}/gen-{generation}")
    spark.catalog.refreshTable(table)


def bronze_replay_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the replaying bronze job twice; the table holds each record's row once."""
    run = run_dir(spark, "bronze-replay")
    database = f"measurements_{uuid.uuid4().hex[:8]}"
    previous = spark.catalog.currentDatabase()
    namespace_setup(spark, database, location=f"{run}/warehouse")
    try:
        table = f"{database}.bronze_measurements"
        submit_bronze(spark, given_topic(data_dir), table, run, 1)
        submit_bronze(spark, given_topic(data_dir), table, run, 2)
        return spark.table(table)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver micro-batch: pings made visible and their lag behind the topic."""
    run = run_dir(spark, "freshness")
    q = start_freshness_stream(
        spark, given_topic(data_dir), f"{run}/silver", f"{run}/freshness", f"{run}/checkpoints",
        AVAILABLE_NOW,
    )
    q.awaitTermination()
    return read_freshness(spark, f"{run}/freshness")
