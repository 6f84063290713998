"""Silences of probes, on the given tables and on made-up results."""

from __future__ import annotations

import datetime as dt

import pytest

from netpulse.operators.silences import PROBE_SILENCES_SQL, probe_silences
from netpulse.plans import batch
from tests.compare import assert_same
from tests.conftest import folder_or_skip


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silences_equal_their_statement(spark, data_root, folder):
    data_dir = folder_or_skip(data_root, folder)
    assert_same(batch.probe_silences(spark, data_dir), PROBE_SILENCES_SQL, data_dir)


def test_silences_equal_a_search_of_all_rows(spark):
    day = 86_400
    times = {1: [-5, 0, 0, 900, 1801, day - 1, day, 3 * day], 2: [0, 900, 1000, 1801, 2 * day, 2 * day], 3: [7], 4: [None, 10**15, 50]}
    rows = [(probe, t) for probe, own in times.items() for t in own] + [(None, 1000)]
    expected = set()
    for probe, own in times.items():
        seen = sorted({t for t in own if t is not None and t < 10**12})
        for a, b in zip(seen, seen[1:]):
            if b - a > 900:
                others = sum(a < t < b for p, t in rows if p not in (None, probe) and t is not None)
                at = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t) for t in (a, b)]
                expected.add((probe, *at, b - a, others))
    table = spark.createDataFrame(rows, "prb_id long, event_timestamp long")
    found = [tuple(r) for r in probe_silences(table).collect()]
    assert len(found) == len(expected) == 4 and set(found) == expected
    assert probe_silences(table.limit(0)).count() == 0
