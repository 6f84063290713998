"""What payloads hold beyond the raw layer, against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from netpulse.operators import payload
from netpulse.plans import runs
from netpulse.schemas import BRONZE_COLUMNS, TRACEROUTE_SCHEMA, feed_name
from netpulse.sources.tables import read_table
from netpulse.streaming.jobs import read_traceroute, start_traceroute_stream
from tests.compare import rows_multiset
from tests.json_rules import record_value, tolerant_value

EPOCH = dt.datetime(1970, 1, 1)
# Made-up payload values of odd shapes, for the tests alone.
REPLY = {"rtt": "2.5", "from": "a", "size": 7.9, "ttl": 3_000_000_000, "rt": 4, "res": "404"}
ODD_LISTS = [
    None, 3, "x", {}, [], [[]], [None, 5, "y", REPLY], {"rt": 7, "res": 500}, [{"rtt": -1}, {"rtt": 2}, {}, {"rtt": 0}, {"rtt": 5}],
    [{"hop": 1, "result": [REPLY, None, 4, {"x": "*"}, {"rtt": -2, "from": 9}]}, 7, {"result": [REPLY]}, {"hop": None, "result": [{}]}],
    [{"hop": 2}, {"hop": "3", "result": {"rtt": 1}}, {"hop": {}, "result": [{}]}], [{"rt": 1}, {"rt": "9"}, {"rt": True}, {"res": 400}],
]
ODD_TEXTS = [
    '{"type": "ping", "SENT": 1, "sent": 2, "sent": "3", "": null, "a.b": true, "q\'": [1], "o": {"in": 1}}',
    '{"sent": 123456789012345678901234567890123456789012}', "{}", "[1]", "", '{"type": 5, "x": 1e400}',
]


@pytest.fixture(scope="module", params=["given", "odd"])
def records(request, spark, data_root):
    """(the records as a table, and their partition, offset and payload object)"""
    if request.param == "given":
        table = read_table(spark, f"{data_root}/sf0.01", "topic_records")
    else:
        types = ["ping", "traceroute", "dns", "http", "ntp"]
        texts = [
            json.dumps({"type": kind, "prb_id": 1, "dst_addr": "d", "timestamp": 10, "result": value} | extra)
            for kind in types
            for value in ODD_LISTS
            for extra in ({}, {"prb_id": 2}, {"dst_addr": None}, {"timestamp": 10**15})
        ]
        rows = [(0, k, text.encode()) for k, text in enumerate([*texts, *ODD_TEXTS])]
        table = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("partition", F.col("offset").cast("int") % 3)
    found = [(r["partition"], r["offset"], record_value(r["value"])[1]) for r in table.select("partition", "offset", "value").collect()]
    return table, [row for row in found if isinstance(row[2], dict)]


def of_type(records, *types):
    return [(p, o, v) for p, o, v in records[1] if v.get("type") in types]


def event_time(obj):
    seconds = tolerant_value(obj.get("timestamp"), "bigint")
    try:
        return None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)
    except OverflowError:
        return None


def fact_key(obj):
    """(datetime_key, prb_id, dst_addr), or None if a part is missing."""
    time, probe = event_time(obj), tolerant_value(obj.get("prb_id"), "bigint")
    target = tolerant_value(obj.get("dst_addr"), "string")
    return None if None in (time, probe, target) else (f"{time:%Y-%m-%d}-{time.hour}", probe, target)


def numbers(values):
    found = [tolerant_value(v, "double") for v in values]
    return [v for v in found if v is not None and v >= 0]


def expected_packets(records):
    for partition, offset, obj in of_type(records, "traceroute"):
        hops = obj.get("result")
        record = [tolerant_value(obj.get(n), t) for n, t in (("msm_id", "bigint"), ("prb_id", "bigint"), ("src_addr", ""), ("dst_addr", ""))]
        for i, hop in enumerate(hops if isinstance(hops, list) else [], 1):
            packets = hop.get("result") if isinstance(hop, dict) and "hop" in hop else None
            for j, packet in enumerate(packets if isinstance(packets, list) else [], 1):
                if isinstance(packet, dict):
                    get = lambda name, kind: tolerant_value(packet.get(name), kind)
                    rtt = get("rtt", "double")
                    yield (
                        partition, offset, i, j, *record, event_time(obj), tolerant_value(hop["hop"], "int"), get("from", ""),
                        rtt if rtt is not None and rtt >= 0 else None, get("size", "int"), get("ttl", "int"),
                    )


def test_traceroute_packets(records):
    found = payload.traceroute_packets(records[0])
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in TRACEROUTE_SCHEMA]
    assert rows_multiset(found.collect()) == rows_multiset(expected_packets(records))


def test_ping_jitter(records):
    groups = defaultdict(list)
    for _, _, obj in of_type(records, "ping"):
        packets = obj.get("result")
        times = numbers(p.get("rtt") for p in packets if isinstance(p, dict)) if isinstance(packets, list) else []
        steps = [abs(a - b) for a, b in zip(times, times[1:])]
        groups[fact_key(obj)].append(sum(steps) / len(steps) if steps else None)
    groups.pop(None, None)
    expected = []
    for key, all_jitters in groups.items():
        known = [j for j in all_jitters if j is not None]
        expected.append((*key, len(all_jitters), len(known), sum(known) / len(known) if known else None, max(known, default=None)))
    assert rows_multiset(payload.ping_jitter(records[0]).collect()) == rows_multiset(expected)


def test_service_quality(records):
    groups = defaultdict(list)
    for _, _, obj in of_type(records, "dns", "http", "ntp"):
        kind, answers = obj["type"], obj.get("result")
        if kind == "dns":
            answers = [answers]
        answers = [a for a in answers if isinstance(a, dict)] if isinstance(answers, list) else []
        codes = [tolerant_value(a.get("res"), "int") for a in answers] if kind == "http" else []
        times = numbers(a.get("rtt" if kind == "ntp" else "rt") for a in answers)
        if key := fact_key(obj):
            groups[key[0], kind, *key[1:]].append((times, sum(c is not None and c >= 400 for c in codes)))
    expected = []
    for key, found in groups.items():
        times = [t for some, _ in found for t in some]
        answered = sum(bool(some) for some, _ in found)
        mean = sum(times) / len(times) if times else None
        measures = (mean, min(times, default=None), max(times, default=None))
        expected.append((*key, len(found), answered, answered / len(found), *measures, sum(e for _, e in found)))
    assert rows_multiset(payload.service_quality(records[0]).collect()) == rows_multiset(expected)


def test_payload_fields(records):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    raw_names, counts = {feed_name(c) for c in BRONZE_COLUMNS}, defaultdict(int)
    for _, _, obj in records[1]:
        for name, value in obj.items():
            counts[tolerant_value(obj.get("type"), ""), name, kinds[type(value)]] += 1
    expected = [(*key, n, key[1] in raw_names) for key, n in counts.items()]
    assert rows_multiset(payload.payload_fields(records[0]).collect()) == rows_multiset(expected)


def test_traceroute_stream_refines_each_record_once(spark, data_root, tmp_path):
    data_dir, topic, silver = f"{data_root}/sf0.01", str(tmp_path / "topic"), str(tmp_path / "silver")
    given = read_table(spark, data_dir, "topic_records")
    for half in (0, 1, None):
        if half is not None:
            given.where(F.col("offset") % 2 == half).write.mode("append").parquet(topic)
        start_traceroute_stream(spark, topic, silver, str(tmp_path / "checkpoint"), "available_now").awaitTermination()
    expected = rows_multiset(payload.traceroute_packets(given).collect())
    assert rows_multiset(read_traceroute(spark, silver).collect()) == expected
    assert rows_multiset(runs.silver_traceroute(spark, data_dir).collect()) == expected


def test_payload_details_are_read_without_python(spark, data_root):
    given = read_table(spark, f"{data_root}/sf0.001", "topic_records")
    for operator in (payload.traceroute_packets, payload.ping_jitter, payload.service_quality, payload.payload_fields):
        plan = operator(given)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
