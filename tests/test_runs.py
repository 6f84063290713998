"""Layer jobs (streams, refreshes, merges) give the same rows as the batch definitions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans import batch, runs
from netpulse.plans.gold_tables import FACT, GOLD_TABLES, gold_path, pinned_silver, refresh_gold
from netpulse.sources import records as rec
from netpulse.sources.tables import read_table


def bag(df, digits=10):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, digits)
        return v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_bronze_ingest_equals_batch_decode(spark, data_dir):
    records = read_table(spark, data_dir, "topic_records")
    assert bag(runs.bronze_ingest(spark, data_dir)) == bag(rec.decode_tolerant(records, keep=()))


def test_topic_stream_reads_every_record_once(spark, data_dir):
    got = runs.topic_stream_read(spark, data_dir)
    records = read_table(spark, data_dir, "topic_records")
    assert got.count() == records.count()
    assert got.select("partition", "offset").distinct().count() == records.count()


def test_silver_stream_equals_batch_refine(spark, data_dir):
    assert bag(runs.silver_refine(spark, data_dir)) == bag(batch.silver_rows(spark, data_dir))


def test_silver_restart_lands_every_ping_once(spark, data_dir):
    both = read_table(spark, data_dir, "probe_results").unionByName(read_table(spark, data_dir, "late_results"))
    assert bag(runs.silver_stream_restart(spark, data_dir)) == bag(refine(both))


def test_topic_to_silver_equals_refined_decode(spark, data_dir):
    records = read_table(spark, data_dir, "topic_records")
    expected = refine(rec.decode_tolerant(records, keep=()))
    assert bag(runs.topic_to_silver(spark, data_dir)) == bag(expected)


def _fact_over(spark, data_dir, *tables):
    raw = None
    for t in tables:
        df = read_table(spark, data_dir, t)
        raw = df if raw is None else raw.unionByName(df)
    return gold.fact_network_quality(refine(raw))


def test_incremental_merge_equals_rebuild(spark, data_dir):
    got = runs.fact_incremental_refresh(spark, data_dir)
    expected = _fact_over(spark, data_dir, "probe_results", "late_results")
    assert bag(got, 9) == bag(expected, 9)


def test_late_rows_refresh_counts_late_rows_in_their_hour(spark, data_dir):
    got = runs.late_rows_refresh(spark, data_dir)
    expected = _fact_over(spark, data_dir, "probe_results", "late_results")
    assert bag(got, 9) == bag(expected, 9)


def test_streaming_fact_equals_batch_fact(spark, data_dir):
    got = runs.fact_stream_update(spark, data_dir)
    assert bag(got, 9) == bag(batch.fact_network_quality(spark, data_dir), 9)


def test_streaming_fact_restart_does_not_double_count(spark, data_dir, tmp_path):
    from netpulse.streaming.fact import read_stream_fact, start_fact_stream

    raw_dir = str(tmp_path / "raw")
    read_table(spark, data_dir, "probe_results").write.parquet(raw_dir)
    late = read_table(spark, data_dir, "late_results")
    fact_path, ckpt = str(tmp_path / "fact"), str(tmp_path / "ckpt")
    start_fact_stream(spark, raw_dir, fact_path, ckpt, "available_now").awaitTermination()
    late.write.mode("append").parquet(raw_dir)
    start_fact_stream(spark, raw_dir, fact_path, ckpt, "available_now").awaitTermination()
    start_fact_stream(spark, raw_dir, fact_path, ckpt, "available_now").awaitTermination()
    expected = _fact_over(spark, data_dir, "probe_results", "late_results")
    assert bag(read_stream_fact(spark, fact_path), 9) == bag(expected, 9)


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_fact_survives_replays_late_merges_and_compaction(spark, data_dir, tmp_path):
    from netpulse.plans.gold_tables import compact_fact, merge_into_fact, read_parts
    from netpulse.streaming.fact import batch_merger, read_stream_fact, start_fact_stream

    raw, late = (read_table(spark, data_dir, name) for name in ("probe_results", "late_results"))
    early = F.col("event_timestamp") < 1770292800
    rest = raw.where(~F.coalesce(early, F.lit(False)))
    expected = bag(_fact_over(spark, data_dir, "probe_results", "late_results"), 9)
    fact_path = str(tmp_path / "a fact")
    merge = batch_merger(fact_path, "first")
    merge(raw.where(early), 0)
    # A write cut short: only some rows of the batch are there when it is replayed.
    merge(rest.where("prb_id % 2 = 0"), 1)
    before = _files(tmp_path / "a fact")
    merge_into_fact(fact_path, refine(late), "monday")
    assert before.items() <= _files(tmp_path / "a fact").items()
    merge(rest, 1)
    merge_into_fact(fact_path, refine(late), "monday")
    assert bag(read_stream_fact(spark, fact_path), 9) == expected

    compacted = str(tmp_path / "compacted")
    compact_fact(spark, fact_path, compacted)
    assert {(r.source, r.batch) for r in read_parts(spark, compacted).select("source", "batch").distinct().collect()} == {
        ("folded", 0), ("stream-first", 1)
    }
    batch_merger(compacted, "first")(rest, 1)
    assert bag(read_stream_fact(spark, compacted), 9) == expected
    with pytest.raises(ValueError, match="no stream with the checkpoint"):
        start_fact_stream(spark, str(tmp_path), compacted, str(tmp_path / "new"), "available_now")


def test_stream_glob_matches_only_the_path():
    from netpulse.sources.tables import stream_glob, table_path

    assert stream_glob(table_path("/x", "t")) == "/x/t.parque[t]"


def test_gold_refresh_twice_leaves_same_tables(spark, data_dir, tmp_path):
    silver_path = str(tmp_path / "silver")
    batch.silver_rows(spark, data_dir).write.partitionBy("event_date").parquet(silver_path)
    root = str(tmp_path / "gold")
    first = {r.table_name: r.row_count for r in refresh_gold(spark, pinned_silver(spark, silver_path), root).collect()}
    snap = {t: bag(spark.read.parquet(gold_path(root, t))) for t in GOLD_TABLES}
    second = {r.table_name: r.row_count for r in refresh_gold(spark, pinned_silver(spark, silver_path), root).collect()}
    assert first == second
    assert snap == {t: bag(spark.read.parquet(gold_path(root, t))) for t in GOLD_TABLES}
    from netpulse.plans.gold_tables import check_gold

    assert {r.dimension: r.orphan_rows for r in check_gold(spark, root).collect()} == {
        "probe": 0,
        "destination": 0,
        "datetime": 0,
    }
    s = batch.silver_rows(spark, data_dir)
    assert first == {
        "gold_dim_probe": gold.dim_probe(s).count(),
        "gold_dim_destination": gold.dim_destination(s).count(),
        "gold_dim_datetime": gold.dim_datetime(s).count(),
        FACT: gold.fact_network_quality(s).count(),
    }


def test_frames_to_topic_keys_share_partitions(spark, data_dir):
    got = runs.frames_to_topic(spark, data_dir)
    per_key = got.groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.where("p > 1").count() == 0
    from netpulse.sources import frames as fr

    expected = fr.keyed_frames(read_table(spark, data_dir, "feed_frames")).select("frame_seq", "key")
    assert bag(got.select("frame_seq", "key")) == bag(expected)


def test_keyed_publish_loses_nothing(spark, data_dir):
    got = runs.keyed_publish(spark, data_dir)
    assert got.select("key").distinct().count() == got.count()
    total = got.agg(F.sum("records")).first()[0]
    assert total == read_table(spark, data_dir, "probe_results").count()


def test_frames_to_fact_equals_batch_chain(spark, data_dir):
    from netpulse.sources import frames as fr

    kept = fr.keyed_frames(read_table(spark, data_dir, "feed_frames"))
    records = kept.select(F.col("value").cast("binary").alias("value"))
    expected = gold.fact_network_quality(refine(rec.decode_tolerant(records, keep=())))
    assert bag(runs.frames_to_fact(spark, data_dir), 9) == bag(expected, 9)


def test_layer_row_reconcile_laws(spark, data_dir):
    counts = {r.layer: r.row_count for r in runs.layer_row_reconcile(spark, data_dir).collect()}
    assert counts["fact_total"] == counts["fact_input"]
    assert counts["silver"] <= counts["bronze"] <= counts["records"]
    assert counts["fact_rows"] <= counts["fact_total"]
    assert counts["records"] == read_table(spark, data_dir, "topic_records").count()


def test_stream_freshness_accounts_for_every_ping(spark, data_dir):
    stats = runs.stream_freshness(spark, data_dir).collect()
    records = read_table(spark, data_dir, "topic_records")
    pings = refine(rec.decode_tolerant(records, keep=())).count()
    assert sum(r.pings for r in stats) == pings
    for r in stats:
        assert r.min_lag_seconds <= r.avg_lag_seconds <= r.max_lag_seconds


def test_folder_topic_offsets_stay_unique_across_publishes(spark, data_dir, tmp_path):
    from netpulse.sources.topic import publish, read_topic

    topic = str(tmp_path / "topic")
    encoded = rec.record_encode(read_table(spark, data_dir, "probe_results"))
    publish(encoded, topic)
    first_top = read_topic(spark, topic).agg(F.max("offset")).first()[0]
    publish(encoded, topic)
    records = read_topic(spark, topic)
    assert records.count() == 2 * encoded.count()
    assert records.select("partition", "offset").distinct().count() == records.count()
    assert records.where(F.col("offset") > first_top).count() == encoded.count()


def test_table_reset_and_batch_insert(spark, data_dir, tmp_path):
    from netpulse.schemas import BRONZE_SCHEMA
    from netpulse.sources.tables import namespace_setup, table_batch_sink, table_reset

    namespace_setup(spark, "netpulse_sink_test", location=str(tmp_path / "db"))
    table = "netpulse_sink_test.bronze_measurements"
    table_reset(spark, table, BRONZE_SCHEMA, str(tmp_path / "t1"))
    raw = read_table(spark, data_dir, "probe_results")
    shuffled_columns = raw.select(*reversed(raw.columns))
    table_batch_sink(shuffled_columns, table)
    assert bag(spark.table(table)) == bag(raw)
    table_reset(spark, table, BRONZE_SCHEMA, str(tmp_path / "t2"))
    assert spark.table(table).count() == 0
    assert spark.table(table).schema == BRONZE_SCHEMA


def test_bronze_stream_quarantines_skipped_records(spark, data_dir, tmp_path):
    from netpulse.plans.runs import given_topic, ingest_bronze

    bronze, quarantine = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    ingest_bronze(spark, given_topic(data_dir), bronze, str(tmp_path / "ckpt"), quarantine_path=quarantine)
    records = read_table(spark, data_dir, "topic_records")
    kept = spark.read.parquet(bronze).count()
    skipped = bag(spark.read.parquet(quarantine).select("partition", "offset", "reason"))
    assert skipped == bag(rec.rejected_records(records))
    assert kept + sum(skipped.values()) == records.count()


def test_gold_refresh_uses_one_view_while_silver_grows(spark, data_dir, tmp_path):
    from netpulse.plans.gold_tables import check_gold, read_gold
    from netpulse.streaming.jobs import start_silver_stream

    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    read_table(spark, data_dir, "probe_results").write.parquet(bronze)
    stream = start_silver_stream(spark, bronze, silver, str(tmp_path / "ckpt"), trigger="1 second")
    try:
        stream.processAllAvailable()
        read_table(spark, data_dir, "late_results").write.mode("append").parquet(bronze)
        view = pinned_silver(spark, silver)
        root = str(tmp_path / "gold")
        refresh_gold(spark, view, root)
    finally:
        stream.stop()
    assert {r.orphan_rows for r in check_gold(spark, root).collect()} == {0}
    total = read_gold(spark, root, FACT).agg(F.sum("total_measurements")).first()[0]
    assert total == gold.complete_key_filter(view).count()
    assert read_gold(spark, root, "gold_dim_probe").count() == gold.dim_probe(view).count()
