"""TLS certificates of destinations, against plain Python over the same records."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from netpulse.operators.payload import certificate_sightings
from netpulse.sources.tables import read_table
from tests.json_rules import record_value, tolerant_value

EPOCH = dt.datetime(1970, 1, 1)


def pem(data: bytes, line: str = "\n") -> str:
    text = base64.b64encode(data).decode()
    return f"-----BEGIN CERTIFICATE-----{line}{text[:9]}{line}{text[9:]}{line}-----END CERTIFICATE-----"


# Made-up certificates, some broken on purpose for the test.
LISTS = [
    [pem(b"certificate one")], [pem(b"certificate one", " \r\n\t"), pem(b"issuer")], [pem(b"certificate two") + "\n"],
    [], None, "text", 5, {}, [None, pem(b"issuer")], [7], [""], ["-----BEGIN CERTIFICATE-----\n-----END CERTIFICATE-----"],
    ["-----BEGIN CERTIFICATE-----\nabc%\n-----END CERTIFICATE-----"], ["-----BEGIN CERTIFICATE-----\nYWJj"],
]


def fingerprint(cert) -> str | None:
    first = cert[0] if isinstance(cert, list) and cert else None
    found = re.search("-----BEGIN [^-]*-----([^-]*)-----END ", first) if isinstance(first, str) else None
    body = "".join(found[1].split()) if found else ""
    if not re.fullmatch("[A-Za-z0-9+/]+=*", body):
        return None
    return hashlib.sha256(base64.b64decode(body)).hexdigest()


def expected(values: list) -> dict:
    groups, everyone = defaultdict(list), defaultdict(set)
    for obj in values:
        target, shown = tolerant_value(obj.get("dst_addr"), "string"), fingerprint(obj.get("cert"))
        if obj.get("type") != "sslcert" or target is None or shown is None:
            continue
        probe, seconds = (tolerant_value(obj.get(name), "bigint") for name in ("prb_id", "timestamp"))
        try:
            seen = None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)
        except OverflowError:
            seen = None
        groups[target, shown].append((probe, seen))
        everyone[target].add(probe)
    rows = {}
    for (target, shown), found in groups.items():
        times = [t for _, t in found if t] or [None]
        probes = len({p for p, _ in found} - {None})
        rows[target, shown] = (len(found), probes, len(everyone[target] - {None}), min(times), max(times))
    return rows


@pytest.mark.parametrize("source", ["given", "odd"])
def test_certificates_equal_plain_python(spark, data_root, source):
    if source == "given":
        records = read_table(spark, f"{data_root}/sf0.01", "topic_records")
    else:
        extras = [{}, {"prb_id": 2}, {"prb_id": None}, {"dst_addr": None}, {"timestamp": 10**15}, {"type": "http"}, {"dst_addr": "D"}]
        base = {"type": "sslcert", "prb_id": 1, "dst_addr": "d", "timestamp": 10}
        texts = [json.dumps(base | {"cert": value} | extra) for value in LISTS for extra in extras]
        records = spark.createDataFrame([(0, k, t.encode()) for k, t in enumerate(texts)], "partition int, offset long, value binary")
    values = [record_value(r["value"])[1] for r in records.select("value").collect()]
    wanted = expected([v for v in values if isinstance(v, dict)])
    found = certificate_sightings(records).collect()
    assert len(found) == len(wanted) > 1
    assert {(r["dst_addr"], r["fingerprint"]): tuple(r)[2:] for r in found} == wanted
    assert certificate_sightings(records.where(F.lit(False))).count() == 0
