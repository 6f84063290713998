"""Approximate reports stay within their stated error; feed reports match plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from netpulse.plans import batch, feed
from netpulse.sources import records as rec
from netpulse.sources.tables import read_table
from tests import json_rules
from tests.compare import assert_same


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _quantile_ok(values: list[float], q: float, got: float) -> bool:
    """The value is one of the group's and one of its positions is within ceil(0.01 n) of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_destination_quantiles_within_bound(spark, data_dir):
    silver = batch.silver_rows(spark, data_dir).where("dst_addr IS NOT NULL AND avg_latency_ms IS NOT NULL")
    groups = defaultdict(list)
    for r in silver.select("dst_addr", "avg_latency_ms").collect():
        groups[r.dst_addr].append(r.avg_latency_ms)
    got = batch.destination_latency_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.dst_addr]
        assert r.measurements == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _quantile_ok(vals, q, v), (r.dst_addr, q, v)


def test_hourly_quantiles_within_bound(spark, data_dir):
    silver = batch.silver_rows(spark, data_dir).where(
        "event_date IS NOT NULL AND event_hour IS NOT NULL AND avg_latency_ms IS NOT NULL"
    )
    groups = defaultdict(list)
    for r in silver.select("event_date", "event_hour", "ip_version", "avg_latency_ms").collect():
        groups[(r.event_date, r.event_hour, r.ip_version)].append(r.avg_latency_ms)
    got = batch.hourly_latency_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.event_date, r.event_hour, r.ip_version)]
        assert r.measurements == len(vals)
        assert _quantile_ok(vals, 0.5, r.p50) and _quantile_ok(vals, 0.95, r.p95)


def test_distinct_probes_within_five_percent(spark, data_dir):
    silver = batch.silver_rows(spark, data_dir).where("event_date IS NOT NULL AND event_hour IS NOT NULL")
    probes, results = defaultdict(set), defaultdict(int)
    for r in silver.select("event_date", "event_hour", "prb_id").collect():
        results[(r.event_date, r.event_hour)] += 1
        if r.prb_id is not None:
            probes[(r.event_date, r.event_hour)].add(r.prb_id)
    got = batch.distinct_probes_per_hour(spark, data_dir).collect()
    assert len(got) == len(results)
    for r in got:
        key = (r.event_date, r.event_hour)
        exact = len(probes[key])
        assert r.results == results[key]
        assert abs(r.probes - exact) <= round(0.05 * exact)


def test_partition_load_matches_sql(spark, data_dir):
    assert_same(feed.partition_load(spark, data_dir), rec.PARTITION_LOAD_SQL, data_dir)


def test_key_payload_mismatch_matches_python(spark, data_dir):
    records = read_table(spark, data_dir, "topic_records")
    expected = set()
    for r in records.collect():
        reason, obj = json_rules.record_value(r.value)
        if reason:
            continue
        if "prb_id" not in obj:
            want = "unknown"
        elif obj["prb_id"] is None:
            want = "None"
        elif isinstance(obj["prb_id"], int) and not isinstance(obj["prb_id"], bool):
            want = str(obj["prb_id"])
        else:
            continue
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        if key != want:
            expected.add((r.partition, r.offset, key, want))
    got = {tuple(r) for r in feed.key_payload_mismatch(spark, data_dir).collect()}
    assert got == expected


def test_record_event_lag_matches_python(spark, data_dir):
    records = read_table(spark, data_dir, "topic_records")
    expected = {}
    for r in records.collect():
        reason, obj = json_rules.record_value(r.value)
        if reason:
            continue
        ts = json_rules.tolerant_row(obj)[18]
        if ts is not None:
            expected[(r.partition, r.offset)] = r.timestamp.timestamp() - ts
    got = {(r.partition, r.offset): r.lag_seconds for r in feed.record_event_lag(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-3)


def test_preview_transposed_formats_like_shortest_repr(spark, data_dir):
    rows = batch.preview_rows(spark, data_dir, 5).collect()
    got = {r.column_name: r for r in batch.preview_transposed(spark, data_dir).collect()}
    columns = read_table(spark, data_dir, "probe_results").columns
    assert [got[c].position for c in columns] == list(range(1, 24))

    def text(v):
        if v is None:
            return None
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else repr(v)
        return str(v)

    for i, row in enumerate(rows):
        for c in columns:
            assert getattr(got[c], f"row_{i + 1}") == text(row[c]), (c, i)
