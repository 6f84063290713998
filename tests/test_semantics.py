"""Hand-written edge cases of the silver and gold rules, under several session time zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.schemas import BRONZE_SCHEMA

T = 1704067200  # 2024-01-01 00:00:00 UTC
A, B = "192.0.2.1", "2001:db8::1"

# (type, prb_id, dst, af, time, sent, rcvd, min, avg, max, size, fw); other columns NULL.
ROWS = [
    ("ping", 1, A, 4, T, 3, 3, 10.0, 20.0, 30.0, 48, 5080),
    ("ping", 1, A, 4, T + 60, 3, 2, 5.0, 40.0, 50.0, 48, 5080),
    ("ping", 1, A, 4, T + 3599, 3, 0, -1.0, -1.0, -1.0, 64, 5080),
    ("ping", 1, A, 4, T + 120, None, None, None, None, None, None, 5090),
    ("ping", 2, B, 6, T + 21600, 0, 0, -1.0, -1.0, -1.0, 48, 5080),
    ("ping", 2, B, 6, T + 43200, 3, 4, 0.0, 0.0, 0.0, 48, 5080),
    ("ping", 2, None, None, T + 64800, 3, 3, 1.0, 2.0, 3.0, 48, 5080),
    ("ping", None, A, 5, T + 86399, 3, 3, 1.0, 2.0, 3.0, 48, 5080),
    ("ping", 1, A, 4, None, 3, 3, 1.0, 2.0, 3.0, 48, 5080),
    ("dns", 3, A, 4, T, None, None, None, None, None, None, 5080),
    ("Ping", 3, A, 4, T, 3, 3, 1.0, 2.0, 3.0, 48, 5080),
    (None, 3, A, 4, T, None, None, None, None, None, None, 5080),
    ("ping", 4, A, 4, T, 3, 3, float("nan"), 1.0, 2.0, 48, 5080),
    ("ping", 4, A, 4, 1770418735000, 2147483647, -1, 1.0, 1.0, 1.0, 48, 5080),
]


def bronze(spark):
    data = []
    for t, prb, dst, af, ts, sent, rcvd, mn, av, mx, size, fw in ROWS:
        row = dict.fromkeys(BRONZE_SCHEMA.fieldNames())
        row.update(
            measurement_type=t, prb_id=prb, dst_addr=dst, af=af, event_timestamp=ts, sent=sent,
            rcvd=rcvd, min_value=mn, avg_value=av, max_value=mx, size=size, fw=fw,
        )
        data.append(tuple(row[c] for c in BRONZE_SCHEMA.fieldNames()))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def session_tz(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_silver_rows(spark, session_tz):
    s = {r.event_timestamp: r for r in refine(bronze(spark)).collect() if r.event_timestamp}
    assert len(refine(bronze(spark)).collect()) == 11
    r2 = s[T + 60]
    assert r2.packet_loss == pytest.approx(0.333333333333, abs=1e-15)
    assert (r2.is_success, r2.is_failed, r2.event_date, r2.event_hour) == (1, 0, "2024-01-01", 0)
    r3 = s[T + 3599]
    assert r3.avg_latency_ms is None and r3.packet_loss == 1.0 and r3.is_failed == 1
    r4 = s[T + 120]
    assert (r4.is_success, r4.is_failed, r4.packet_loss) == (0, 0, None)
    r5 = s[T + 21600]
    assert (r5.packet_loss, r5.is_failed, r5.event_hour, r5.ip_version) == (None, 1, 6, "IPv6")
    r6 = s[T + 43200]
    assert r6.packet_loss == pytest.approx(-0.333333333333) and r6.min_latency_ms == 0.0
    assert s[T + 86399].ip_version == "UNKNOWN" and s[T + 86399].event_hour == 23
    nan_row = [r for r in s.values() if r.prb_id == 4 and r.event_time is not None][0]
    assert nan_row.min_latency_ms is None
    far = s[1770418735000]
    assert far.event_time is None and far.event_date is None and far.event_hour is None
    assert far.packet_loss == pytest.approx((2147483647 + 1) / 2147483647)


def test_fact_and_dimensions(spark, session_tz):
    s = refine(bronze(spark))
    fact = {(r.datetime_key, r.prb_id, r.dst_addr): r for r in gold.fact_network_quality(s).collect()}
    f = fact[("2024-01-01-0", 1, A)]
    assert (f.total_measurements, f.successful_measurements, f.failed_measurements) == (4, 2, 1)
    assert (f.avg_latency_ms, f.min_latency_ms, f.max_latency_ms) == (30.0, 5.0, 50.0)
    assert f.avg_packet_loss == pytest.approx(0.444444444444, abs=1e-9)
    assert (f.availability_rate, f.failure_rate) == (0.5, 0.25)
    assert f.avg_packet_size == pytest.approx(160 / 3)
    assert fact[("2024-01-01-6", 2, B)].avg_latency_ms is None
    assert fact[("2024-01-01-12", 2, B)].avg_packet_loss == pytest.approx(-0.333333333333)
    dt_rows = gold.dim_datetime(s).collect()
    nulls = [r for r in dt_rows if r.event_date is None]
    assert len(nulls) == 1 and nulls[0].day_period == "evening" and nulls[0].datetime_key is None
    periods = {r.event_hour: r.day_period for r in dt_rows if r.event_hour is not None}
    assert periods[0] == "night" and periods[6] == "morning" and periods[12] == "afternoon"
    assert periods[18] == "evening"
    probes = gold.dim_probe(s).where(F.col("prb_id") == 1).count()
    assert probes == 2


def test_time_zone_parameter(spark, session_tz):
    from netpulse.operators.silver import in_time_zone

    rows = {r.event_timestamp: r for r in in_time_zone(bronze(spark), "Asia/Kolkata").collect()}
    r = rows[T]
    assert (r.event_date, r.event_hour) == ("2024-01-01", 5)
    assert str(r.event_time) == "2024-01-01 05:30:00"
    utc = {r.event_timestamp: r for r in in_time_zone(bronze(spark), "UTC").collect()}
    assert utc[T + 86399].event_hour == 23


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_plans_stay_in_the_jvm_and_shuffle_once(spark, data_root, capsys):
    from netpulse.plans import batch

    data = f"{data_root}/sf0.01"
    silver_plan = _plan(batch.silver_rows(spark, data), capsys)
    assert "Exchange" not in silver_plan
    assert "PushedFilters: [IsNotNull(measurement_type), EqualTo(measurement_type,ping)]" in silver_plan
    fact_plan = _plan(batch.fact_network_quality(spark, data), capsys)
    assert "EvalPython" not in fact_plan and "ArrowEval" not in fact_plan
    assert fact_plan.count("Exchange hashpartitioning") == 1


def test_silver_stream_plan_is_narrow(spark, data_root, capsys):
    from netpulse.schemas import BRONZE_SCHEMA
    from netpulse.sources.tables import read_stream, stream_glob, table_path

    source = read_stream(spark, stream_glob(table_path(f"{data_root}/sf0.01", "probe_results")), BRONZE_SCHEMA)
    plan = _plan(refine(source), capsys)
    assert "StreamingRelation" in plan and "Project" in plan
    assert "Exchange" not in plan and "StateStore" not in plan


def test_stored_fact_is_pruned_by_date(spark, data_root, tmp_path, capsys):
    from netpulse.plans.gold_tables import read_parts, write_fact

    raw = spark.read.parquet(f"{data_root}/sf0.01/probe_results.parquet")
    path = str(tmp_path / "fact")
    write_fact(gold.fact_partials(refine(raw)), path)
    plan = _plan(read_parts(spark, path).where("event_date = '2026-02-04'"), capsys)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "= 2026-02-04)" in plan
