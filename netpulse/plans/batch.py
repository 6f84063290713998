"""Batch reports over a data folder holding the raw-layer tables.

Each function takes a SparkSession and the folder holding ``probe_results``
(and, where noted, ``late_results``) and returns a lazy DataFrame.  Silver
rows are always derived with the same refinement the silver stream applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.operators import analytics, comparisons, gold, profiling, silences, silver
from netpulse.sources.tables import read_table

RAW_TABLE = "probe_results"
LATE_TABLE = "late_results"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw (bronze-shaped) result table of the folder."""
    return read_table(spark, data_dir, RAW_TABLE)


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from the raw table with the silver stream's refinement."""
    return silver.refine(raw(spark, data_dir))


def fact_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly quality per probe and destination: the flagship fact."""
    return gold.fact_network_quality(silver_rows(spark, data_dir))


def dim_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe dimension: distinct probe, local address, firmware and code version."""
    return gold.dim_probe(silver_rows(spark, data_dir))


def dim_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination dimension: distinct target address, protocol and IP version."""
    return gold.dim_destination(silver_rows(spark, data_dir))


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly datetime dimension for every hour with silver rows."""
    return gold.dim_datetime(silver_rows(spark, data_dir))


def daily_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's measures at day grain, computed from rows."""
    return gold.daily_network_quality(silver_rows(spark, data_dir))


def ip_version_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per UTC day and IP version, to compare IPv4 and IPv6."""
    return gold.ip_version_daily_quality(silver_rows(spark, data_dir))


def hourly_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per UTC hour across the fleet, with active probe and destination counts."""
    return gold.hourly_network_quality(silver_rows(spark, data_dir))


def day_period_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rolled up by period of day through the datetime dimension."""
    s = silver_rows(spark, data_dir)
    return gold.day_period_quality(gold.fact_network_quality(s), gold.dim_datetime(s))


def fact_dim_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity check: fact rows without a matching dimension row, per dimension."""
    s = silver_rows(spark, data_dir)
    return gold.fact_dim_orphans(
        gold.fact_network_quality(s), gold.dim_probe(s), gold.dim_destination(s), gold.dim_datetime(s)
    )


def probe_multi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probes with several dimension rows because firmware, version or address changed."""
    return gold.probe_multi_rows(gold.dim_probe(silver_rows(spark, data_dir)))


def outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe-destination hours in which every ping with an outcome failed."""
    return gold.outage_hours(gold.fact_network_quality(silver_rows(spark, data_dir)))


def outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive outage hours per probe and destination."""
    return gold.outage_streaks(silver_rows(spark, data_dir))


def outage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the destination, the probe or only the path was down, for every outage hour."""
    return comparisons.outage_causes(gold.fact_network_quality(silver_rows(spark, data_dir)))


def latency_deviation(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Each probe-destination hour's latency against the same pair's previous day."""
    return comparisons.latency_deviation(silver_rows(spark, data_dir), hours)


def firmware_change_effect(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Ping outcomes and latency in the day before and after each change of a probe's firmware."""
    return comparisons.firmware_change_effect(silver_rows(spark, data_dir), hours)


def fact_excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows the fact leaves out, by missing key part."""
    return gold.fact_excluded_rows(silver_rows(spark, data_dir))


def ping_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of type 'ping' exactly, as the silver layer sees them."""
    return silver.ping_filter(raw(spark, data_dir))


def silver_one_day(spark: SparkSession, data_dir: str, day: str = "2026-02-05") -> DataFrame:
    """Silver rows of one UTC day."""
    return silver.one_day(silver_rows(spark, data_dir), day)


def silver_in_time_zone(spark: SparkSession, data_dir: str, tz: str = "Asia/Kolkata") -> DataFrame:
    """Silver event time, date and hour as wall-clock values in another zone."""
    return silver.in_time_zone(raw(spark, data_dir), tz)


def dropped_ping_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping-like type spellings that strict matching drops, with row counts."""
    return silver.dropped_ping_variants(raw(spark, data_dir))


def probe_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-probe availability over the whole span, with first and last result."""
    return analytics.probe_availability(silver_rows(spark, data_dir))


def least_available_destinations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k destinations with the lowest availability."""
    return analytics.least_available_destinations(silver_rows(spark, data_dir), k)


def probe_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours and days each probe reported pings in."""
    return analytics.probe_hour_coverage(silver_rows(spark, data_dir))


def repeated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results delivered more than once, with their copy counts."""
    return analytics.repeated_results(raw(spark, data_dir))


def destination_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency per destination."""
    return analytics.destination_latency_quantiles(silver_rows(spark, data_dir))


def hourly_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p95 latency per UTC hour and IP version."""
    return analytics.hourly_latency_quantiles(silver_rows(spark, data_dir))


def distinct_probes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and approximate distinct probes per UTC hour."""
    return analytics.distinct_probes_per_hour(silver_rows(spark, data_dir))


def measurement_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement id: results, probes, types and time span."""
    return analytics.measurement_activity(raw(spark, data_dir))


def probe_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: results whose clock or timestamp cannot be trusted."""
    return analytics.probe_time_quality(raw(spark, data_dir))


def probe_silences(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Periods in which a probe delivered nothing, and what the other probes delivered meanwhile."""
    return silences.probe_silences(raw(spark, data_dir), minutes)


def firmware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping outcomes and latency per firmware version."""
    return analytics.firmware_quality(silver_rows(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First n raw rows under a total order."""
    return profiling.preview(raw(spark, data_dir), n)


def column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's column names in declared order."""
    return profiling.column_list(spark, raw(spark, data_dir).schema)


def preview_transposed(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First five preview rows turned sideways, one row per column."""
    return profiling.preview_transposed(raw(spark, data_dir), n)


def type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per measurement type, NULL included."""
    return profiling.value_counts(raw(spark, data_dir), "measurement_type")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every raw column, as a percentage."""
    return profiling.null_profile(raw(spark, data_dir))


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL measurement types."""
    return profiling.distinct_values(raw(spark, data_dir), "measurement_type")


def null_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every raw column within each type, as a fraction."""
    return profiling.null_profile_by(raw(spark, data_dir), "measurement_type")


def null_extremes_by_type(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per type, the k most and k least complete columns."""
    return profiling.null_extremes_by(
        profiling.null_profile_by(raw(spark, data_dir), "measurement_type"), "measurement_type", k
    )


def type_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per UTC result date and measurement type."""
    return profiling.type_counts_by_date(raw(spark, data_dir))


def null_profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every silver column, as a percentage."""
    return profiling.null_profile(silver_rows(spark, data_dir))

