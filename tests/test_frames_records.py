"""Frame unwrapping and record decoding agree with plain-Python rules on every row."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from netpulse.sources import frames as fr
from netpulse.sources import records as rec
from netpulse.sources.tables import read_table
from tests import json_rules
from tests.conftest import folder_or_skip

FOLDERS = ["sf0.01", "odd"]


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frames_match_python_rules(spark, data_root, folder):
    frames = read_table(spark, folder_or_skip(data_root, folder), "feed_frames")
    raw = {r.frame_seq: r.frame for r in frames.collect()}
    classified = {r.frame_seq: r.reason for r in fr.rejected_frames(frames).collect()}
    kept = {r.frame_seq: r for r in fr.envelope_unwrap(frames).collect()}
    keys = {r.frame_seq: r.key for r in fr.frame_keys(frames).collect()}
    assert len(classified) + len(kept) == len(raw)
    for seq, text in raw.items():
        reason, parsed = json_rules.frame_outcome(text)
        if reason:
            assert classified.get(seq) == reason, (seq, text[:200])
            continue
        row = kept[seq]
        if isinstance(parsed[0], str):
            assert row.event_type == parsed[0]
        assert json.loads(row.payload) == parsed[1], seq
        expected_key = json_rules.frame_key(parsed[1])
        if expected_key is not None:
            assert keys[seq] == expected_key, (seq, parsed[1].get("prb_id"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_type_counts_sum_to_kept(spark, data_root, folder):
    frames = read_table(spark, folder_or_skip(data_root, folder), "feed_frames")
    counts = {r.event_type: r.frames for r in fr.frame_type_counts(frames).collect()}
    expected = Counter()
    for r in frames.collect():
        reason, parsed = json_rules.frame_outcome(r.frame)
        if not reason:
            expected[parsed[0]] += 1
    assert counts == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_records_match_python_rules(spark, data_root, folder):
    records = read_table(spark, folder_or_skip(data_root, folder), "topic_records")
    raw = records.select("partition", "offset", "value").collect()
    rejected = {(r.partition, r.offset): r.reason for r in rec.rejected_records(records).collect()}
    tolerant = {(r[0], r[1]): _norm(r[2:]) for r in rec.decode_tolerant(records).collect()}
    strict = {(r[0], r[1]): _norm(r[2:]) for r in rec.decode_strict(records).collect()}
    assert len(rejected) + len(tolerant) == len(raw)
    for r in raw:
        k = (r.partition, r.offset)
        reason, obj = json_rules.record_value(r.value)
        if reason:
            assert rejected.get(k) == reason, (k, bytes(r.value)[:100])
            continue
        assert tolerant[k] == _norm(json_rules.tolerant_row(obj)), (k, obj)
        srow = json_rules.strict_row(obj)
        if srow is None:
            assert k not in strict, (k, obj)
        else:
            assert strict[k] == _norm(srow), (k, obj)


# Made-up values for the test: each exercises one decoding rule.
HAND_VALUES = [
    ('{"sent":3,"type":"ping","result":[{"rtt":1}]}', 3, "kept"),
    ('{"sent":"7","type":"ping"}', 7, "kept"),
    ('{"sent":3.9,"type":"ping"}', 3, "kept"),
    ('{"sent":-3.9,"type":"ping"}', -3, "kept"),
    ('{"sent":"zz","type":"ping"}', None, "kept"),
    ('{"sent":{"a":1},"type":"ping"}', None, "kept"),
    ('{"sent":true}', None, "kept"),
    ('{"sent":99999999999,"type":"ping"}', None, "kept"),
    ('{"SENT":3,"type":"ping"}', None, "kept"),
    ("{}", None, "kept"),
    (' {"sent":1} ', 1, "kept"),
    ('{"sent":3,"type":"ping"', None, "not_json"),
    ('{"sent":3} trailing', None, "not_json"),
    ('{"sent":3}]', None, "not_json"),
    ('{"sent":3},{"b":1}', None, "not_json"),
    ("{'sent':3}", None, "not_json"),
    ('{"sent":NaN}', None, "not_json"),
    ("", None, "not_json"),
    ('[{"sent":3}]', None, "not_object"),
    ("junk", None, "not_json"),
    ("42", None, "not_object"),
    ("null", None, "not_object"),
    ("true", None, "not_object"),
]


def test_hand_written_record_values(spark):
    rows = [(0, i, v.encode("utf-8")) for i, (v, _, _) in enumerate(HAND_VALUES)]
    rows.append((0, len(rows), b"\xff\xfe{}"))
    records = spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY").withColumn(
        "key", F.lit(None).cast("binary")
    )
    decoded = {r.offset: r.sent for r in rec.decode_tolerant(records).collect()}
    reasons = {r.offset: r.reason for r in rec.rejected_records(records).collect()}
    for i, (_, sent, outcome) in enumerate(HAND_VALUES):
        if outcome == "kept":
            assert i in decoded and decoded[i] == sent, (i, HAND_VALUES[i])
        else:
            assert reasons.get(i) == outcome, (i, HAND_VALUES[i])
    assert reasons[len(HAND_VALUES)] == "not_json"


def test_record_encode_round_trip(spark, data_root):
    bronze = read_table(spark, folder_or_skip(data_root, "odd"), "probe_results")
    encoded = rec.record_encode(bronze)
    as_records = encoded.select(
        F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"),
        encoded.key.cast("binary").alias("key"),
        encoded.value.cast("binary").alias("value"),
    )
    decoded = rec.decode_tolerant(as_records, keep=()).collect()

    def clean(row):
        return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)

    assert Counter(clean(r) for r in decoded) == Counter(clean(r) for r in bronze.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_record_reasons_count_every_skip(spark, data_root, folder):
    records = read_table(spark, folder_or_skip(data_root, folder), "topic_records")
    expected = Counter()
    for r in records.select("partition", "value").collect():
        reason, _ = json_rules.record_value(r.value)
        if reason:
            expected[(r.partition, reason)] += 1
    got = {(r.partition, r.reason): r.records for r in rec.rejected_record_reasons(records).collect()}
    assert got == dict(expected)


def test_key_mismatch_hand_written(spark):
    # Made-up records for the test: keys that do and do not match the probe id in the value.
    rows = [
        (0, 1, b"123", b'{"prb_id":123}'),
        (0, 2, b"1", b'{"prb_id":123456789012345678901}'),
        (0, 3, b"x", b'{"prb_id":"x"}'),
        (0, 4, b"unknown", b"{}"),
        (0, 5, b"None", b'{"prb_id":null}'),
        (0, 6, b"7", b'{"prb_id":7.5}'),
        (0, 7, b"unknown", b'{"prb_id":8}'),
        (0, 8, None, b"{}"),
        (0, 9, b"5", b"[5]"),
    ]
    records = spark.createDataFrame(rows, "partition INT, offset BIGINT, key BINARY, value BINARY")
    got = {r.offset: (r.key_text, r.expected_key) for r in rec.key_payload_mismatch(records).collect()}
    assert got == {2: ("1", "123456789012345678901"), 7: ("unknown", "8"), 8: (None, "unknown")}


def test_numbers_and_repeated_names_at_their_limits(spark):
    # Hand-written records; made up for the test.
    values = [
        '{"prb_id":1,"sent":1,"sent":2}', '{"prb_id":2,"avg":"3.5d"}', '{"prb_id":3,"avg":"0x1p3"}',
        '{"prb_id":4,"avg":"Infinity"}', '{"prb_id":5,"avg":"NaN"}', '{"prb_id":6,"avg":" 2.5e1 "}',
        '{"prb_id":7,"sent":3.9999999999999999999}', '{"prb_id":8,"sent":"-2.9"}',
    ]
    rows = [(str(i).encode(), v.encode(), 0, i) for i, v in enumerate(values, 1)]
    table = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long")
    table = table.selectExpr("*", "'t' as topic", "timestamp_micros(0) as timestamp", "0 as timestampType")
    found = {r["prb_id"]: (r["sent"], r["avg_value"]) for r in rec.decode_tolerant(table).collect()}
    expected = {1: (2, None), **dict.fromkeys(range(2, 6), (None, None)), 6: (None, 25.0), 7: (3, None), 8: (-2, None)}
    assert found == expected
    odd = spark.createDataFrame([(b"9", b'{"prb_id":7.0}', 0, 1)], "key binary, value binary, partition int, offset long")
    odd = odd.selectExpr("*", "'t' as topic", "timestamp_micros(0) as timestamp", "0 as timestampType")
    assert rec.key_payload_mismatch(odd).count() == 0


def test_payloads_keep_the_digits_of_long_numbers(spark):
    # Made-up frames with numbers longer than any parsed type holds.
    long = "123456789012345678901234567890123456789012"
    frames = [
        (1, f'["result", {{"prb_id": {long}, "x": [1e400, 0.{long}]}}]', long, f'{{"prb_id": {long}, "x": [1e400, 0.{long}]}}'),
        (2, ' [ "a \\" , {\\\\" , {"prb_id":-7 } ] ', "-7", '{"prb_id":-7 }'),
        (3, '[null,{"prb_id":null}]', "None", '{"prb_id":null}'),
        (4, '[["a", {}],{"b": 1}]', "unknown", '{"b":1}'),
        (5, '["r",{"o": {"prb_id": 5}, "s": "]}"}]', "unknown", '{"o": {"prb_id": 5}, "s": "]}"}'),
    ]
    table = spark.createDataFrame([f[:2] for f in frames], "frame_seq long, frame string").selectExpr("*", "now() AS received_at")
    found = {r.frame_seq: (r.key, r.value) for r in fr.keyed_frames(table).collect()}
    assert found == {seq: (key, value) for seq, _, key, value in frames}
    assert {r.frame_seq: r.payload for r in fr.envelope_unwrap(table).collect()} == {f[0]: f[3] for f in frames}
