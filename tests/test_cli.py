"""The command-line entry point runs a report and a gold refresh."""

from __future__ import annotations

from collections import Counter

from netpulse.__main__ import REPORTS, main
from netpulse.plans import batch


def test_report_command_writes_the_report(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    out = str(tmp_path / "dims")
    main(["report", "dim_probe", "--data", data, "--out", out])
    assert spark.read.parquet(out).count() == batch.dim_probe(spark, data).count()
    assert "fact_network_quality" in REPORTS and "raw" not in REPORTS


def test_gold_refresh_command(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    silver = str(tmp_path / "silver")
    batch.silver_rows(spark, data).write.partitionBy("event_date").parquet(silver)
    main(["gold-refresh", "--silver", silver, "--gold", str(tmp_path / "gold")])
    fact = spark.read.parquet(str(tmp_path / "gold" / "gold_fact_network_quality"))
    assert fact.count() == batch.fact_network_quality(spark, data).count()


def test_fact_stream_command_matches_batch(spark, data_root, tmp_path):
    from netpulse.sources.tables import stream_glob, table_path
    from netpulse.streaming.fact import read_stream_fact

    data = f"{data_root}/sf0.001"
    fact = str(tmp_path / "fact")
    main([
        "fact-stream", "--raw", stream_glob(table_path(data, "probe_results")), "--fact", fact,
        "--checkpoint", str(tmp_path / "ckpt"), "--available-now",
    ])
    def bag(df):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert bag(read_stream_fact(spark, fact)) == bag(batch.fact_network_quality(spark, data))


def test_named_layers_and_traceroute_commands(spark, data_root, tmp_path):
    from netpulse.plans.runs import given_topic
    from netpulse.sources.tables import read_table
    from netpulse.operators.payload import traceroute_packets
    from netpulse.streaming.jobs import read_traceroute

    data, silver = f"{data_root}/sf0.001", str(tmp_path / "silver")
    topic = given_topic(data)
    main(["named-layers", "--topic", topic, "--database", "cli_layers", "--folder", str(tmp_path / "layers"), "--bronze-format", "orc"])
    assert spark.table("cli_layers.bronze_measurements").count() > spark.table("cli_layers.silver_ping").count() > 0
    main(["traceroute-stream", "--topic", topic, "--silver", silver, "--checkpoint", str(tmp_path / "ckpt"), "--available-now"])
    assert read_traceroute(spark, silver).count() == traceroute_packets(read_table(spark, data, "topic_records")).count()
