"""Analyses over the raw and silver layers: availability, coverage, latency
distribution, activity and repeated deliveries.

Every aggregate is a hash aggregate with a map-side partial step, so a hot
probe, destination or measurement id is collapsed inside each task before any
shuffle.  Quantiles and distinct counts that the report only needs
approximately use mergeable sketches (``percentile_approx``,
``approx_count_distinct``) rather than collecting a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timefns import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from netpulse.operators.silver import SILVER_PING_SQL as _SILVER
from netpulse.schemas import BRONZE_COLUMNS

# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy,
# here 0.1% of a group, inside a 1% tolerance.  The sketch grows with the
# accuracy, so a tighter setting would cost memory in every group of every task.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _one() -> F.Column:
    return F.lit(1)


def probe_availability(silver: DataFrame) -> DataFrame:
    """Per probe: results, successes, failures, availability and first/last result time."""
    return (
        silver.where(F.col("prb_id").isNotNull())
        .groupBy("prb_id")
        .agg(
            F.count(_one()).alias("total_measurements"),
            F.sum(F.col("is_success").cast("bigint")).alias("successful_measurements"),
            F.sum(F.col("is_failed").cast("bigint")).alias("failed_measurements"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .select(
            "prb_id",
            "total_measurements",
            "successful_measurements",
            "failed_measurements",
            (F.col("successful_measurements").cast("double") / F.col("total_measurements")).alias(
                "availability_rate"
            ),
            "first_seen",
            "last_seen",
        )
    )


def least_available_destinations(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k destinations with the lowest availability, ranked 1..k.

    Ties go to more measurements, then to the smaller address by code point.
    ``orderBy().limit(k)`` plans as a per-partition top-k plus a merge of k
    rows per partition; only the final k rows are ranked in one task.
    """
    per_dst = (
        silver.where(F.col("dst_addr").isNotNull())
        .groupBy("dst_addr")
        .agg(
            F.count(_one()).alias("total_measurements"),
            F.sum(F.col("is_success").cast("bigint")).alias("successful_measurements"),
        )
        .withColumn(
            "availability_rate",
            F.col("successful_measurements").cast("double") / F.col("total_measurements"),
        )
    )
    order = [
        F.col("availability_rate").asc(),
        F.col("total_measurements").desc(),
        F.col("dst_addr").asc(),
    ]
    top = per_dst.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "dst_addr",
        "total_measurements",
        "successful_measurements",
        "availability_rate",
    )


def probe_hour_coverage(silver: DataFrame) -> DataFrame:
    """Per probe: results, distinct hours and distinct days with ping results.

    Three aggregation levels of shrinking size (probe-hour, probe-day, probe)
    instead of two distinct aggregates, which Spark would plan by expanding
    every silver row three times.
    """
    probe_hours = (
        silver.where(F.col("prb_id").isNotNull())
        .groupBy("prb_id", "event_date", "event_hour")
        .agg(F.count(_one()).alias("n"))
    )
    has_hour = F.col("event_date").isNotNull() & F.col("event_hour").isNotNull()
    probe_days = probe_hours.groupBy("prb_id", "event_date").agg(
        F.sum("n").alias("n"), F.count(F.when(has_hour, _one())).alias("hours")
    )
    return probe_days.groupBy("prb_id").agg(
        F.sum("n").alias("results"),
        F.sum("hours").alias("hours_observed"),
        F.count("event_date").alias("days_observed"),
    )


def repeated_results(bronze: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, with the number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Nothing is
    removed from any table.
    """
    return (
        bronze.groupBy(*BRONZE_COLUMNS)
        .agg(F.count(_one()).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latency_quantiles(
    silver: DataFrame, keys: Sequence[str], quantiles: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Row count and approximate quantiles of avg_latency_ms per group.

    Each returned quantile is a value of the group; its rank is within
    n / QUANTILE_ACCURACY of the exact rank.
    """
    base = silver.where(F.col("avg_latency_ms").isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    agg = base.groupBy(*keys).agg(
        F.count(_one()).alias("measurements"),
        F.percentile_approx("avg_latency_ms", list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        *keys, "measurements", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def destination_latency_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of ping latency per destination."""
    return latency_quantiles(silver, ["dst_addr"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def hourly_latency_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate p50 and p95 of ping latency per UTC hour and IP version."""
    return latency_quantiles(
        silver, ["event_date", "event_hour", "ip_version"], [0.5, 0.95], ["p50", "p95"]
    )


def distinct_probes_per_hour(silver: DataFrame) -> DataFrame:
    """Exact results and an approximate distinct-probe count per UTC hour."""
    return (
        silver.where(F.col("event_date").isNotNull() & F.col("event_hour").isNotNull())
        .groupBy("event_date", "event_hour")
        .agg(
            F.count(_one()).alias("results"),
            F.approx_count_distinct("prb_id", DISTINCT_RSD).alias("probes"),
        )
    )


def measurement_activity(bronze: DataFrame) -> DataFrame:
    """Per measurement id: results, distinct probes and types, first and last result time.

    Rows are first reduced to one row per (msm_id, probe, type), so the two
    exact distinct counts (which Spark plans by expanding their input) run
    on that much smaller input instead of on every raw row.
    """
    per_probe_type = (
        bronze.where(F.col("msm_id").isNotNull())
        .groupBy("msm_id", "prb_id", "measurement_type")
        .agg(
            F.count(_one()).alias("n"),
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
        )
    )
    return per_probe_type.groupBy("msm_id").agg(
        F.sum("n").alias("results"),
        F.count_distinct("prb_id").alias("probes"),
        F.count_distinct("measurement_type").alias("types"),
        F.min("first_ts").alias("first_timestamp"),
        F.max("last_ts").alias("last_timestamp"),
    )


def probe_time_quality(bronze: DataFrame) -> DataFrame:
    """Per probe: how far its result times can be trusted.

    ``unsynced`` counts results whose clock was never synchronised
    (``lts = -1``), ``zero_time`` results stamped 0, and ``out_of_range``
    results whose time cannot be a date in years 1-9999 (typically
    milliseconds sent as seconds).  ``suspect_share`` is the share of the
    probe's results with any of the three.
    """
    ts = F.col("event_timestamp")
    unsynced = F.col("lts") == -1
    zero = ts == 0
    out_of_range = ~ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)

    def flag(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = (
        bronze.where(F.col("prb_id").isNotNull())
        .groupBy("prb_id")
        .agg(
            F.count(_one()).alias("results"),
            flag(unsynced).alias("unsynced"),
            flag(zero).alias("zero_time"),
            flag(out_of_range).alias("out_of_range"),
            flag(unsynced | zero | out_of_range).alias("_suspect"),
        )
    )
    return agg.select(
        "prb_id",
        "results",
        "unsynced",
        "zero_time",
        "out_of_range",
        (F.col("_suspect").cast("double") / F.col("results")).alias("suspect_share"),
    )


def firmware_quality(silver: DataFrame) -> DataFrame:
    """Ping outcomes and latency per firmware version (NULL is a version of its own)."""
    return (
        silver.groupBy("fw")
        .agg(
            F.count(_one()).alias("results"),
            F.count_distinct("prb_id").alias("probes"),
            F.sum(F.col("is_success").cast("bigint")).alias("succ"),
            F.avg("avg_latency_ms").alias("avg_latency_ms"),
            F.avg("packet_loss").alias("avg_packet_loss"),
        )
        .select(
            "fw",
            "results",
            "probes",
            (F.col("succ").cast("double") / F.col("results")).alias("availability_rate"),
            "avg_latency_ms",
            "avg_packet_loss",
        )
    )


# DuckDB statements of the exact analyses, over views named probe_results.

PROBE_AVAILABILITY_SQL = f"""
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS total_measurements,
  CAST(SUM(is_success) AS BIGINT) AS successful_measurements,
  CAST(SUM(is_failed) AS BIGINT) AS failed_measurements,
  CAST(SUM(is_success) AS DOUBLE) / COUNT(*) AS availability_rate,
  MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM ({_SILVER}) s WHERE prb_id IS NOT NULL GROUP BY prb_id
"""

LEAST_AVAILABLE_DESTINATIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY availability_rate, total_measurements DESC, dst_addr)
            AS INTEGER) AS rank,
  dst_addr, total_measurements, successful_measurements, availability_rate
FROM (
  SELECT dst_addr, CAST(COUNT(*) AS BIGINT) AS total_measurements,
    CAST(SUM(is_success) AS BIGINT) AS successful_measurements,
    CAST(SUM(is_success) AS DOUBLE) / COUNT(*) AS availability_rate
  FROM ({_SILVER}) s WHERE dst_addr IS NOT NULL GROUP BY dst_addr
) d
QUALIFY rank <= 10
"""

PROBE_HOUR_COVERAGE_SQL = f"""
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS results,
  CAST(COUNT(DISTINCT CASE WHEN event_date IS NOT NULL AND event_hour IS NOT NULL
                           THEN event_date || '-' || CAST(event_hour AS VARCHAR) END) AS BIGINT)
    AS hours_observed,
  CAST(COUNT(DISTINCT event_date) AS BIGINT) AS days_observed
FROM ({_SILVER}) s WHERE prb_id IS NOT NULL GROUP BY prb_id
"""

_ALL_BRONZE = ", ".join(BRONZE_COLUMNS)

REPEATED_RESULTS_SQL = f"""
SELECT {_ALL_BRONZE}, CAST(COUNT(*) AS BIGINT) AS copies
FROM probe_results GROUP BY ALL HAVING COUNT(*) >= 2
"""

MEASUREMENT_ACTIVITY_SQL = """
SELECT msm_id, CAST(COUNT(*) AS BIGINT) AS results,
  CAST(COUNT(DISTINCT prb_id) AS BIGINT) AS probes,
  CAST(COUNT(DISTINCT measurement_type) AS BIGINT) AS types,
  MIN(event_timestamp) AS first_timestamp, MAX(event_timestamp) AS last_timestamp
FROM probe_results WHERE msm_id IS NOT NULL GROUP BY msm_id
"""

FIRMWARE_QUALITY_SQL = f"""
SELECT fw, CAST(COUNT(*) AS BIGINT) AS results,
  CAST(COUNT(DISTINCT prb_id) AS BIGINT) AS probes,
  CAST(SUM(is_success) AS DOUBLE) / COUNT(*) AS availability_rate,
  AVG(avg_latency_ms) AS avg_latency_ms, AVG(packet_loss) AS avg_packet_loss
FROM ({_SILVER}) s GROUP BY fw
"""

PROBE_TIME_QUALITY_SQL = """
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS results,
  CAST(COUNT(*) FILTER (WHERE lts = -1) AS BIGINT) AS unsynced,
  CAST(COUNT(*) FILTER (WHERE event_timestamp = 0) AS BIGINT) AS zero_time,
  CAST(COUNT(*) FILTER (WHERE NOT (event_timestamp BETWEEN -62135596800 AND 253402300799)) AS BIGINT)
    AS out_of_range,
  CAST(COUNT(*) FILTER (WHERE lts = -1 OR event_timestamp = 0
    OR NOT (event_timestamp BETWEEN -62135596800 AND 253402300799)) AS DOUBLE) / COUNT(*)
    AS suspect_share
FROM probe_results WHERE prb_id IS NOT NULL GROUP BY prb_id
"""
