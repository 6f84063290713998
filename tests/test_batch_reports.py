"""Batch reports agree with independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from netpulse.operators import analytics, gold, profiling, silver
from netpulse.plans import batch
from tests.compare import assert_same
from tests.conftest import folder_or_skip

CASES = [
    (batch.silver_rows, silver.SILVER_PING_SQL),
    (batch.ping_rows, silver.PING_ROWS_SQL),
    (batch.silver_one_day, silver.SILVER_ONE_DAY_SQL),
    (batch.silver_in_time_zone, silver.SILVER_IN_TIME_ZONE_SQL),
    (batch.dropped_ping_variants, silver.DROPPED_PING_VARIANTS_SQL),
    (batch.fact_network_quality, gold.FACT_NETWORK_QUALITY_SQL),
    (batch.daily_network_quality, gold.DAILY_NETWORK_QUALITY_SQL),
    (batch.hourly_network_quality, gold.HOURLY_NETWORK_QUALITY_SQL),
    (batch.ip_version_daily_quality, gold.IP_VERSION_DAILY_QUALITY_SQL),
    (batch.dim_probe, gold.DIM_PROBE_SQL),
    (batch.dim_destination, gold.DIM_DESTINATION_SQL),
    (batch.dim_datetime, gold.DIM_DATETIME_SQL),
    (batch.day_period_quality, gold.DAY_PERIOD_QUALITY_SQL),
    (batch.fact_dim_orphans, gold.FACT_DIM_ORPHANS_SQL),
    (batch.probe_multi_rows, gold.PROBE_MULTI_ROWS_SQL),
    (batch.outage_hours, gold.OUTAGE_HOURS_SQL),
    (batch.outage_streaks, gold.OUTAGE_STREAKS_SQL),
    (batch.fact_excluded_rows, gold.FACT_EXCLUDED_ROWS_SQL),
    (batch.probe_availability, analytics.PROBE_AVAILABILITY_SQL),
    (batch.least_available_destinations, analytics.LEAST_AVAILABLE_DESTINATIONS_SQL),
    (batch.probe_hour_coverage, analytics.PROBE_HOUR_COVERAGE_SQL),
    (batch.repeated_results, analytics.REPEATED_RESULTS_SQL),
    (batch.measurement_activity, analytics.MEASUREMENT_ACTIVITY_SQL),
    (batch.firmware_quality, analytics.FIRMWARE_QUALITY_SQL),
    (batch.probe_time_quality, analytics.PROBE_TIME_QUALITY_SQL),
    (batch.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (batch.column_list, profiling.COLUMN_LIST_SQL),
    (batch.type_value_counts, profiling.TYPE_VALUE_COUNTS_SQL),
    (batch.distinct_types, profiling.DISTINCT_TYPES_SQL),
    (batch.null_profile, profiling.NULL_PROFILE_SQL),
    (batch.null_profile_by_type, profiling.NULL_PROFILE_BY_TYPE_SQL),
    (batch.null_extremes_by_type, profiling.NULL_EXTREMES_BY_TYPE_SQL),
    (batch.type_counts_by_date, profiling.TYPE_COUNTS_BY_DATE_SQL),
    (batch.null_profile_silver, profiling.NULL_PROFILE_SILVER_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, report, sql, folder):
    data_dir = folder_or_skip(data_root, folder)
    assert_same(report(spark, data_dir), sql, data_dir)
