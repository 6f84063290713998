"""Comparisons over time and between probes, on given tables and on small made-up ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from netpulse.operators import comparisons
from netpulse.operators.silver import refine
from netpulse.plans import batch
from netpulse.schemas import BRONZE_DDL, FACT_DDL
from tests.compare import assert_same
from tests.conftest import folder_or_skip

STATEMENTS = {
    "latency_deviation": comparisons.LATENCY_DEVIATION_SQL,
    "firmware_change_effect": comparisons.FIRMWARE_CHANGE_EFFECT_SQL,
    "outage_causes": comparisons.OUTAGE_CAUSES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_comparison_equals_its_statement(spark, data_root, folder, name):
    data_dir = folder_or_skip(data_root, folder)
    assert_same(getattr(batch, name)(spark, data_dir), STATEMENTS[name], data_dir)


def silver(spark, rows):
    """Made-up pings of (probe, second, firmware, replies, latency) to one destination."""
    names = ["prb_id", "event_timestamp", "fw", "rcvd", "avg_value"]
    given = spark.createDataFrame(rows, "prb_id long, event_timestamp long, fw int, rcvd int, avg_value double")
    fixed = {"measurement_type": F.lit("ping"), "dst_addr": F.lit("192.0.2.1")}
    columns = [item.split() for item in BRONZE_DDL.split(", ")]
    return refine(
        given.select(*[F.col(n) if n in names else fixed.get(n, F.lit(None)).cast(t).alias(n) for n, t in columns])
    )


def test_baseline_weighs_rows_and_skips_no_hours(spark):
    hour = 3600
    rows = [(1, 0, 1, 1, 10.0), (1, hour, 1, 1, 20.0), (1, hour + 5, 1, 1, 20.0), (1, 24 * hour, 1, 1, 40.0)]
    rows += [(1, 25 * hour, 1, 1, 0.0), (1, 60 * hour, 1, 1, 5.0), (1, 61 * hour, 1, 0, -1.0), (2, 3 * hour, 1, 1, 7.0)]
    found = {(r.prb_id, r.datetime_key): r for r in comparisons.latency_deviation(silver(spark, rows)).collect()}
    measures = {k: (r.measurements, r.latency_ms, r.baseline_measurements, r.baseline_ms, r.latency_ratio) for k, r in found.items()}
    assert measures == {
        (1, "1970-01-01-0"): (1, 10.0, 0, None, None),
        (1, "1970-01-01-1"): (2, 20.0, 1, 10.0, 2.0),
        (1, "1970-01-02-0"): (1, 40.0, 3, pytest.approx(50 / 3), pytest.approx(2.4)),
        (1, "1970-01-02-1"): (1, 0.0, 3, pytest.approx(80 / 3), 0.0),
        (1, "1970-01-03-12"): (1, 5.0, 0, None, None),
        (2, "1970-01-01-3"): (1, 7.0, 0, None, None),
    }


def test_firmware_changes_with_ties_gaps_and_window_ends(spark):
    day = 86_400
    # Two versions at one second count as the greater; the change after a gap compares with the last one before it.
    rows = [(1, 100, 5, 1, 10.0), (1, 200, 5, 0, -1.0), (1, 200, 6, 1, 30.0), (1, 300, 5, 1, 50.0)]
    rows += [(1, 200 + day, 5, 1, 70.0), (1, 9 * day, 7, 0, -1.0), (2, 100, 5, 1, 1.0), (2, 200, 5, 1, 1.0)]
    found = comparisons.firmware_change_effect(silver(spark, rows)).orderBy("changed_at").collect()
    assert [tuple(r)[2:] for r in found] == [
        (5, 6, 1, 1.0, 10.0, 3, pytest.approx(2 / 3), 40.0),
        (6, 5, 3, pytest.approx(2 / 3), 20.0, 2, 1.0, 60.0),
        (5, 7, 0, None, None, 1, 0.0, None),
    ]


def test_firmware_that_changes_all_day_long(spark, capsys):
    # Made up: a result every 20 seconds for two days, each with another firmware than the one before.
    step, count = 20, 2 * 4320
    rows = [(1, k * step, k % 2, 1, float(k)) for k in range(count)]
    effect = comparisons.firmware_change_effect(silver(spark, rows))
    found = {r.changed_at: tuple(r)[2:] for r in effect.collect()}
    assert len(found) == count - 1
    for k, at in enumerate(sorted(found), 1):
        before, after = range(max(0, k - 4320), k), range(k, min(count, k + 4320))
        means = [pytest.approx((side[0] + side[-1]) / 2) for side in (before, after)]
        assert found[at] == (1 - k % 2, k % 2, len(before), 1.0, means[0], len(after), 1.0, means[1])
    # A window that ends with its partition is summed anew for each row: time would grow with the square of the rows.
    effect.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_every_cause_of_an_outage(spark):
    up, down = (3, 2, 1), (2, 0, 2)
    hours = {
        "path": {(1, "a"): down, (1, "b"): up, (2, "a"): up},
        "destination": {(1, "a"): down, (1, "b"): up, (2, "a"): down, (2, "b"): up},
        "probe": {(1, "a"): down, (1, "b"): down, (2, "a"): up, (2, "b"): up},
        "unclear": {(1, "a"): down, (2, "b"): (4, 0, 0)},
    }
    rows = [
        (hour, probe, target, *counts, *[None] * 7)
        for hour, groups in hours.items()
        for (probe, target), counts in groups.items()
    ]
    found = comparisons.outage_causes(spark.createDataFrame(rows, FACT_DDL)).collect()
    assert {(r.datetime_key, r.cause) for r in found} == {(hour, hour) for hour in hours}
    alone = next(r for r in found if r.datetime_key == "unclear")
    assert tuple(alone)[3:7] == (0, 0, 0, 0)


def test_no_rows(spark):
    empty = silver(spark, [])
    assert comparisons.latency_deviation(empty).isEmpty() and comparisons.firmware_change_effect(empty).isEmpty()
