"""Named tables, gold versions, and the stored fact before and after late data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans import gold_versions, named_layers, runs
from netpulse.plans.gold_tables import FACT, GOLD_TABLES, merge_into_fact, read_fact, restatement, write_fact
from netpulse.schemas import FACT_KEY, TOPIC_RECORD_SCHEMA
from netpulse.sources import records as rec
from netpulse.sources.tables import read_table
from netpulse.streaming.fact import batch_merger, start_fact_stream, stream_id
from tests.compare import rows_multiset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def bag(df):
    return rows_multiset(df.collect())


def test_layers_are_found_by_name_and_replaced_by_each_run(spark, data_dir):
    first = bag(runs.named_table_layers(spark, data_dir))
    assert bag(runs.named_table_layers(spark, data_dir)) == first and first.total() == 74
    table = lambda name: spark.table(f"network_quality.{name}")
    bronze = rec.decode_tolerant(read_table(spark, data_dir, "topic_records"), keep=())
    silver = refine(bronze)
    expected = {
        "bronze_measurements": bronze,
        "silver_ping": silver,
        "gold_dim_probe": gold.dim_probe(silver),
        "gold_dim_destination": gold.dim_destination(silver),
        "gold_dim_datetime": gold.dim_datetime(silver),
        FACT: gold.fact_network_quality(silver),
    }
    assert expected.keys() == named_layers.TABLES.keys()
    for name, rows in expected.items():
        assert table(name).dtypes == rows.dtypes and bag(table(name)) == bag(rows)
    storage = spark.sql("DESCRIBE EXTENDED network_quality.bronze_measurements").where("col_name = 'Provider'").first()
    assert storage["data_type"].lower() == "orc"


def test_named_layers_of_an_empty_topic(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "topic"))
    named_layers.build_named_layers(spark, str(tmp_path / "topic"), "network_quality_empty", str(tmp_path / "run"))
    rows = named_layers.describe_layers(spark, "network_quality_empty").collect()
    assert len(rows) == 74 and {(r.row_count, r.filled_rows) for r in rows} == {(0, 0)}


def test_gold_versions_switch_all_tables_at_once(spark, data_dir):
    rows = {(r.stage, r.table_name): tuple(r)[2:] for r in runs.gold_versions(spark, data_dir).collect()}
    assert len(rows) == 16
    early = refine(read_table(spark, data_dir, "probe_results"))
    both = early.unionByName(refine(read_table(spark, data_dir, "late_results")))
    for stage, version, silver in (("first", 1, early), ("broken", 1, early), ("second", 2, both), ("earlier", 1, early)):
        builders = (gold.dim_probe, gold.dim_destination, gold.dim_datetime, gold.fact_network_quality)
        for name, build in zip(GOLD_TABLES, builders):
            total = gold.complete_key_filter(silver).count() if name == FACT else None
            assert rows[stage, name] == (version, build(silver).count(), total)


def test_only_published_versions_are_read(spark, data_dir, tmp_path, monkeypatch):
    root, silver = str(tmp_path / "gold"), refine(read_table(spark, data_dir, "probe_results"))
    assert gold_versions.latest_version(spark, root) == 0
    with pytest.raises(ValueError, match="no version"):
        gold_versions.read_version(spark, root, FACT)

    def broken(spark, silver, folder):
        gold.dim_probe(silver).write.parquet(f"{folder}/{GOLD_TABLES[0]}")
        raise RuntimeError("broken off")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(gold_versions, "refresh_gold", broken)
        gold_versions.publish_gold(spark, silver, root)
    assert gold_versions.latest_version(spark, root) == 0
    assert gold_versions.publish_gold(spark, silver, root) == 1
    assert bag(gold_versions.read_version(spark, root, FACT)) == bag(gold.fact_network_quality(silver))


def test_restatement_compares_the_fact_before_and_after(spark, data_dir):
    early = refine(read_table(spark, data_dir, "probe_results"))
    late = refine(read_table(spark, data_dir, "late_results"))
    facts = [{tuple(r)[:3]: r for r in gold.fact_network_quality(s).collect()} for s in (early, late, early.unionByName(late))]
    before, added, after = facts
    expected = []
    for key, row in added.items():
        pairs = [
            value
            for name in ("total_measurements", "availability_rate", "avg_latency_ms")
            for value in (before[key][name] if key in before else None, after[key][name])
        ]
        expected.append((*key, "updated" if key in before else "new", row.total_measurements, *pairs))
    assert bag(runs.late_data_restatement(spark, data_dir)) == rows_multiset(expected)


def test_replays_and_broken_merges_lose_and_repeat_nothing(spark, data_dir, tmp_path):
    raw, late = (read_table(spark, data_dir, name) for name in ("probe_results", "late_results"))
    folder, fact, checkpoint = str(tmp_path / "raw"), str(tmp_path / "fact"), str(tmp_path / "checkpoint")
    raw.write.parquet(folder)
    start = lambda where: start_fact_stream(spark, folder, fact, where, "available_now").awaitTermination()
    start(checkpoint)
    # A merge broken off halfway has written some of its rows.
    merge_into_fact(fact, refine(late.where("prb_id % 3 = 0")), "monday")
    merge_into_fact(fact, refine(late), "monday")
    merged = bag(read_fact(spark, fact))
    assert merged == bag(gold.fact_network_quality(refine(raw.unionByName(late))))
    report = bag(restatement(spark, fact, "monday"))
    start(checkpoint)
    batch_merger(fact, stream_id(spark, checkpoint))(raw, 0)
    assert bag(read_fact(spark, fact)) == merged and bag(restatement(spark, fact, "monday")) == report
    with pytest.raises(ValueError, match="no stream with the checkpoint"):
        start(str(tmp_path / "new checkpoint"))
    assert bag(read_fact(spark, fact)) == merged
    assert restatement(spark, fact, "tuesday").isEmpty()


def test_a_stream_never_counts_the_rows_of_a_refresh_again(spark, data_dir, tmp_path):
    raw, fact = read_table(spark, data_dir, "probe_results"), str(tmp_path / "fact")
    raw.write.parquet(str(tmp_path / "raw"))
    start = lambda: start_fact_stream(spark, str(tmp_path / "raw"), fact, str(tmp_path / "checkpoint"), "available_now")
    write_fact(gold.fact_partials(refine(raw)), fact)
    before = bag(read_fact(spark, fact))
    for _ in range(2):
        with pytest.raises(ValueError, match="no stream"):
            start()
    assert bag(read_fact(spark, fact)) == before
    assert read_fact(spark, fact).select(*FACT_KEY).where(F.col("prb_id").isNull()).isEmpty()
