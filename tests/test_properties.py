"""Laws of the fact and its merges over random raw rows (property-based)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netpulse.operators import gold
from netpulse.operators.silver import refine
from netpulse.plans.gold_tables import merge_into_fact, read_fact, write_fact
from netpulse.schemas import BRONZE_SCHEMA

BASE = 1770000000

raw_row = st.fixed_dictionaries(
    {
        "measurement_type": st.sampled_from(["ping", "ping", "ping", "Ping", "dns", None]),
        "prb_id": st.one_of(st.none(), st.integers(1, 4)),
        "dst_addr": st.one_of(st.none(), st.sampled_from(["192.0.2.1", "2001:db8::1", "2001:DB8::1"])),
        "af": st.one_of(st.none(), st.sampled_from([4, 6, 5])),
        "event_timestamp": st.one_of(st.none(), st.integers(BASE, BASE + 3 * 86400), st.just(0)),
        "sent": st.one_of(st.none(), st.integers(0, 5), st.just(2147483647)),
        "rcvd": st.one_of(st.none(), st.integers(-1, 6)),
        "avg_value": st.one_of(st.none(), st.floats(-1, 500), st.just(-1.0), st.just(float("nan"))),
        "min_value": st.one_of(st.none(), st.floats(-1, 500)),
        "max_value": st.one_of(st.none(), st.floats(-1, 500)),
        "size": st.one_of(st.none(), st.sampled_from([32, 48, 64])),
        "fw": st.sampled_from([5080, 5090]),
    }
)


def to_df(spark, rows):
    names = BRONZE_SCHEMA.fieldNames()
    data = []
    for r in rows:
        full = dict.fromkeys(names)
        full.update(r)
        data.append(tuple(full[c] for c in names))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def bag(df):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_row, min_size=0, max_size=40))
def test_fact_laws(spark, rows):
    silver = refine(to_df(spark, rows))
    fact = gold.fact_network_quality(silver)
    facts = fact.collect()
    complete = gold.complete_key_filter(silver).count()
    assert sum(r.total_measurements for r in facts) == complete
    keys = [(r.datetime_key, r.prb_id, r.dst_addr) for r in facts]
    assert len(keys) == len(set(keys))
    for r in facts:
        assert r.successful_measurements + r.failed_measurements <= r.total_measurements
        assert r.availability_rate + r.failure_rate <= 1.0 + 1e-12
    probes = {r.prb_id for r in gold.dim_probe(silver).collect()}
    dests = {r.dst_addr for r in gold.dim_destination(silver).collect()}
    hours = {r.datetime_key for r in gold.dim_datetime(silver).collect()}
    for dk, prb, dst in keys:
        assert prb in probes and dst in dests and dk in hours


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_row, min_size=1, max_size=30), st.lists(raw_row, min_size=0, max_size=15))
def test_merge_equals_rebuild(spark, tmp_path_factory, first, late):
    path = str(tmp_path_factory.mktemp("fact") / "fact")
    old, new = refine(to_df(spark, first)), refine(to_df(spark, late))
    write_fact(gold.fact_partials(old), path)
    merge_into_fact(path, new)
    rebuilt = gold.fact_network_quality(old.unionByName(new))
    got = read_fact(spark, path)
    assert bag(got) == bag(rebuilt)
    assert got.where(F.col("total_measurements") <= 0).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@example([-62135596800, -30610224000, 253402300799, 0, 1770418735000], "Asia/Kolkata")
@example([-62135596800, 253402300799], "America/New_York")
@given(
    st.lists(
        st.one_of(
            st.integers(-62135596800, 253402300799),
            st.integers(-(2**62), 2**62),
            st.sampled_from([0, -62135596800, 253402300799, 1770418735000]),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from(["UTC", "Asia/Kolkata", "America/New_York"]),
)
def test_event_time_matches_python(spark, epochs, tz):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from netpulse.functions import event_date, event_hour, event_time

    df = spark.createDataFrame([(e,) for e in epochs], "s BIGINT")
    t = event_time("s", tz)
    got = df.select("s", t.alias("t"), event_date(t).alias("d"), event_hour(t).alias("h")).collect()
    for r in got:
        try:
            local = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=r.s)
            local = local.astimezone(ZoneInfo(tz)).replace(tzinfo=None)
        except OverflowError:
            local = None
        if local is None:
            assert r.t is None
        else:
            expected_date = f"{local.year:04d}-{local.month:02d}-{local.day:02d}"
            assert r.t == local and r.d == expected_date and r.h == local.hour
