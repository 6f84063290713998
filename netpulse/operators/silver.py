"""Silver layer: one cleaned row per raw ping result.

Stateless and narrow (no shuffle), so the same function serves the batch
refinement and every micro-batch of the silver stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions import (
    clean_latency,
    event_date,
    event_hour,
    event_time,
    ip_version,
    is_failed,
    is_success,
    packet_loss,
)
from netpulse.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# The measurement type the silver layer keeps, compared as exact text.
PING_TYPE = "ping"


def ping_filter(bronze: DataFrame) -> DataFrame:
    """Raw rows whose measurement_type is exactly 'ping' (not 'Ping', ' ping' or NULL).

    An equality on a plain column, so it reaches the Parquet scan as a pushed filter.
    """
    return bronze.where(F.col("measurement_type") == F.lit(PING_TYPE))


def silver_project(pings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Derive the 24 silver columns from raw ping rows, in declared order."""
    t = event_time("event_timestamp", tz)
    return pings.select(
        "fw",
        "mver",
        "af",
        ip_version("af").alias("ip_version"),
        "dst_addr",
        "src_addr",
        "proto",
        "ttl",
        "size",
        "sent",
        "rcvd",
        clean_latency("avg_value").alias("avg_latency_ms"),
        clean_latency("min_value").alias("min_latency_ms"),
        clean_latency("max_value").alias("max_latency_ms"),
        "msm_id",
        "prb_id",
        "event_timestamp",
        t.alias("event_time"),
        "measurement_type",
        packet_loss("sent", "rcvd").alias("packet_loss"),
        is_success("rcvd").alias("is_success"),
        is_failed("rcvd").alias("is_failed"),
        event_date(t).alias("event_date"),
        event_hour(t).alias("event_hour"),
    )


def refine(bronze: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bronze -> silver: keep exact pings and derive the cleaned columns."""
    return silver_project(ping_filter(bronze.select(*BRONZE_COLUMNS)), tz)


def one_day(silver: DataFrame, day: str) -> DataFrame:
    """Silver rows of one UTC day ('yyyy-MM-dd'); rows without a date never match.

    The day is also given as a range of result times, which reaches the scan.
    """
    start = int(datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())
    inside = F.col("event_timestamp").between(start, start + 86_399)
    return silver.where(inside & (F.col("event_date") == F.lit(day))).select(*SILVER_COLUMNS)


def in_time_zone(bronze: DataFrame, tz: str) -> DataFrame:
    """Silver event time, date and hour as wall-clock values in ``tz``."""
    t = event_time("event_timestamp", tz)
    return ping_filter(bronze).select(
        "prb_id",
        "event_timestamp",
        t.alias("event_time"),
        event_date(t).alias("event_date"),
        event_hour(t).alias("event_hour"),
    )


def dropped_ping_variants(bronze: DataFrame) -> DataFrame:
    """Types that read as 'ping' once trimmed and lower-cased but are not exactly 'ping'.

    These rows never reach silver; counting them shows how much ping data a
    strict type match loses.
    """
    mt = F.col("measurement_type")
    normalised = F.lower(F.regexp_replace(mt, r"^\s+|\s+$", ""))
    return (
        bronze.where((normalised == F.lit(PING_TYPE)) & (mt != F.lit(PING_TYPE)))
        .groupBy("measurement_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# The silver derivation in DuckDB SQL over a raw-layer view named probe_results;
# used as an independent statement of the silver rows in tests.
SILVER_PING_SQL = """
SELECT fw, mver, af,
  CASE WHEN af = 4 THEN 'IPv4' WHEN af = 6 THEN 'IPv6' ELSE 'UNKNOWN' END AS ip_version,
  dst_addr, src_addr, proto, ttl, size, sent, rcvd,
  CASE WHEN avg_value >= 0 AND NOT isnan(avg_value) THEN avg_value END AS avg_latency_ms,
  CASE WHEN min_value >= 0 AND NOT isnan(min_value) THEN min_value END AS min_latency_ms,
  CASE WHEN max_value >= 0 AND NOT isnan(max_value) THEN max_value END AS max_latency_ms,
  msm_id, prb_id, event_timestamp,
  CASE WHEN event_timestamp BETWEEN -62135596800 AND 253402300799
       THEN make_timestamp(event_timestamp * 1000000) END AS event_time,
  measurement_type,
  CASE WHEN sent > 0 THEN round((CAST(sent AS BIGINT) - rcvd) / sent, 12) END AS packet_loss,
  CASE WHEN rcvd > 0 THEN 1 ELSE 0 END AS is_success,
  CASE WHEN rcvd = 0 THEN 1 ELSE 0 END AS is_failed,
  strftime(event_time, '%Y-%m-%d') AS event_date,
  CAST(hour(event_time) AS INTEGER) AS event_hour
FROM probe_results
WHERE measurement_type = 'ping'
"""

PING_ROWS_SQL = "SELECT * FROM probe_results WHERE measurement_type = 'ping'"

SILVER_ONE_DAY_SQL = f"SELECT * FROM ({SILVER_PING_SQL}) s WHERE event_date = '2026-02-05'"

DROPPED_PING_VARIANTS_SQL = """
SELECT measurement_type, COUNT(*) AS rows FROM probe_results
WHERE lower(regexp_replace(measurement_type, '^\\s+|\\s+$', '', 'g')) = 'ping'
  AND measurement_type <> 'ping'
GROUP BY measurement_type
"""

# Silver over the raw rows together with the late deliveries.
SILVER_PING_WITH_LATE_SQL = SILVER_PING_SQL.replace(
    "FROM probe_results",
    "FROM (SELECT * FROM probe_results UNION ALL SELECT * FROM late_results)",
)

# Silver times as wall-clock values in Asia/Kolkata (the time-zone report's default zone).
SILVER_IN_TIME_ZONE_SQL = """
SELECT prb_id, event_timestamp,
  CASE WHEN event_timestamp BETWEEN -62135596800 - 172800 AND 253402300799 + 172800
        AND year(timezone('Asia/Kolkata', make_timestamptz(event_timestamp * 1000000))) BETWEEN 1 AND 9999
       THEN timezone('Asia/Kolkata', make_timestamptz(event_timestamp * 1000000)) END AS event_time,
  strftime(event_time, '%Y-%m-%d') AS event_date,
  CAST(hour(event_time) AS INTEGER) AS event_hour
FROM probe_results
WHERE measurement_type = 'ping'
"""
