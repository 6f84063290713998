"""Gold layer: probe, destination and datetime dimensions and the hourly fact.

Quality measures are computed in two steps.  :func:`quality_partials`
reduces silver rows to additive partial aggregates per group (counts, sums,
minima, maxima); :func:`finalize_quality` turns partials into the published
measures.  Partials merge exactly (:func:`merge_partials`), so the same
measures can be produced by a batch rebuild, by an incremental merge of late
rows, or by a streaming aggregate, and every mean stays a plain mean over all
rows of its group rather than a mean of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import date_parts, datetime_key, day_period
from netpulse.operators.silver import SILVER_PING_SQL as _SILVER
from netpulse.schemas import FACT_COLUMNS

# Columns of a complete fact key: rows missing any of them are left out of the fact.
FACT_KEY_PARTS = ["dst_addr", "prb_id", "event_date", "event_hour"]

# Names of the additive partial aggregates, in a fixed order.
PARTIAL_COLUMNS = [
    "n",
    "succ",
    "fail",
    "lat_sum",
    "lat_n",
    "lat_min",
    "lat_max",
    "loss_sum",
    "loss_n",
    "size_sum",
    "size_n",
]

# The published measures, in fact column order.
MEASURE_COLUMNS = FACT_COLUMNS[3:]


def complete_key_filter(silver: DataFrame) -> DataFrame:
    """Silver rows with destination, probe, date and hour all present."""
    cond = None
    for c in FACT_KEY_PARTS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return silver.where(cond)


def _partial_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_success").cast("bigint")).alias("succ"),
        F.sum(F.col("is_failed").cast("bigint")).alias("fail"),
        F.sum("avg_latency_ms").alias("lat_sum"),
        F.count("avg_latency_ms").alias("lat_n"),
        F.min("min_latency_ms").alias("lat_min"),
        F.max("max_latency_ms").alias("lat_max"),
        F.sum("packet_loss").alias("loss_sum"),
        F.count("packet_loss").alias("loss_n"),
        F.sum(F.col("size").cast("bigint")).alias("size_sum"),
        F.count("size").alias("size_n"),
    ]


def _merge_aggs() -> list[Column]:
    summed = ["n", "succ", "fail", "lat_sum", "lat_n", "loss_sum", "loss_n", "size_sum", "size_n"]
    aggs = {c: F.sum(c).alias(c) for c in summed}
    aggs["lat_min"] = F.min("lat_min").alias("lat_min")
    aggs["lat_max"] = F.max("lat_max").alias("lat_max")
    return [aggs[c] for c in PARTIAL_COLUMNS]


def quality_partials(silver: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Additive partial aggregates of silver rows per group of ``keys``.

    One hash aggregate with a map-side partial step: a hot probe or hour is
    collapsed in every task before the shuffle.
    """
    return silver.groupBy(*keys).agg(*_partial_aggs())


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial aggregates of the same group (sums add, extremes combine)."""
    return partials.groupBy(*keys).agg(*_merge_aggs())


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def quality_measures() -> list[Column]:
    """The ten published measures as expressions over partial columns."""
    n = F.col("n")
    return [
        n.cast("bigint").alias("total_measurements"),
        F.coalesce(F.col("succ"), F.lit(0)).cast("bigint").alias("successful_measurements"),
        F.coalesce(F.col("fail"), F.lit(0)).cast("bigint").alias("failed_measurements"),
        _mean("lat_sum", "lat_n").alias("avg_latency_ms"),
        F.col("lat_min").cast("double").alias("min_latency_ms"),
        F.col("lat_max").cast("double").alias("max_latency_ms"),
        _mean("loss_sum", "loss_n").alias("avg_packet_loss"),
        F.when(n > 0, F.coalesce(F.col("succ"), F.lit(0)).cast("double") / n).alias("availability_rate"),
        F.when(n > 0, F.coalesce(F.col("fail"), F.lit(0)).cast("double") / n).alias("failure_rate"),
        _mean("size_sum", "size_n").alias("avg_packet_size"),
    ]


def finalize_quality(partials: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Published measures from partial aggregates, after the key columns."""
    return partials.select(*keys, *quality_measures())


def quality_by(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quality measures of complete-key silver rows per group of ``keys``."""
    return finalize_quality(quality_partials(complete_key_filter(silver), keys), keys)


def with_datetime_key(df: DataFrame) -> DataFrame:
    return df.withColumn("datetime_key", datetime_key("event_date", "event_hour"))


def fact_partials(silver: DataFrame) -> DataFrame:
    """Partials at fact grain, with event_date kept for partitioned storage."""
    keyed = with_datetime_key(complete_key_filter(silver))
    return quality_partials(keyed, ["datetime_key", "prb_id", "dst_addr", "event_date"])


def fact_network_quality(silver: DataFrame) -> DataFrame:
    """Hourly quality per (datetime_key, prb_id, dst_addr) over complete-key silver rows.

    Counts include repeated results; means skip NULLs; the two rates divide
    by all rows of the group and may sum to less than one.
    """
    keyed = with_datetime_key(complete_key_filter(silver))
    keys = ["datetime_key", "prb_id", "dst_addr"]
    return finalize_quality(quality_partials(keyed, keys), keys)


def daily_network_quality(silver: DataFrame) -> DataFrame:
    """Quality per (event_date, prb_id, dst_addr), from rows, never from hourly means."""
    return quality_by(silver, ["event_date", "prb_id", "dst_addr"])


def hourly_network_quality(silver: DataFrame) -> DataFrame:
    """Quality per UTC hour across all probes and destinations.

    Silver is first reduced to fact-grain partials; the hour roll-up and the
    two exact distinct counts then run on that much smaller input.
    """
    keys = ["event_date", "event_hour", "prb_id", "dst_addr"]
    grain = quality_partials(complete_key_filter(silver), keys)
    hourly = grain.groupBy("event_date", "event_hour").agg(
        *_merge_aggs(),
        F.count_distinct("prb_id").alias("probes"),
        F.count_distinct("dst_addr").alias("destinations"),
    )
    return hourly.select(
        "event_date", "event_hour", *quality_measures(), "probes", "destinations"
    )


def ip_version_daily_quality(silver: DataFrame) -> DataFrame:
    """Quality per UTC day and IP version, to compare IPv4 and IPv6 reachability."""
    return quality_by(silver, ["event_date", "ip_version"])


def dim_probe(silver: DataFrame) -> DataFrame:
    """Distinct (prb_id, src_addr, fw, mver); NULL is a value; ids are not unique."""
    return silver.select("prb_id", "src_addr", "fw", "mver").distinct()


def dim_destination(silver: DataFrame) -> DataFrame:
    """Distinct (dst_addr, proto, ip_version) among rows with a destination."""
    return (
        silver.where(F.col("dst_addr").isNotNull())
        .select("dst_addr", "proto", "ip_version")
        .distinct()
    )


def dim_datetime(silver: DataFrame) -> DataFrame:
    """One row per observed (event_date, event_hour), NULLs included; no hours filled in."""
    hours = silver.select("event_date", "event_hour").distinct()
    year, month, day = date_parts("event_date")
    return hours.select(
        datetime_key("event_date", "event_hour").alias("datetime_key"),
        "event_date",
        "event_hour",
        year.alias("event_year"),
        month.alias("event_month"),
        day.alias("event_day"),
        day_period("event_hour").alias("day_period"),
    )


def day_period_quality(fact: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Roll the fact up by period of day through the datetime dimension.

    The dimension has one row per observed hour, normally a few thousand a
    year, but corrupt result times can add more, so no broadcast is forced:
    adaptive execution broadcasts it only when its measured size is small.
    """
    periods = dim_dt.where(F.col("datetime_key").isNotNull()).select("datetime_key", "day_period")
    sums = ["fact_rows", "total_measurements", "successful_measurements"]
    # One row per hour before the join: a busy hour is no hot join key.
    hours = fact.withColumn("fact_rows", F.lit(1)).groupBy("datetime_key").agg(*[F.sum(c).alias(c) for c in sums])
    agg = hours.join(periods, "datetime_key").groupBy("day_period").agg(*[F.sum(c).alias(c) for c in sums])
    return agg.select(
        "day_period",
        "fact_rows",
        "total_measurements",
        "successful_measurements",
        (F.col("successful_measurements").cast("double") / F.col("total_measurements")).alias(
            "availability_rate"
        ),
    )


def fact_dim_orphans(
    fact: DataFrame, probes: DataFrame, destinations: DataFrame, datetimes: DataFrame
) -> DataFrame:
    """Fact rows without a matching dimension row, per dimension.

    Left-anti joins on the single id column, so a dimension holding several
    rows per id cannot multiply fact rows.
    """

    def orphans(name: str, col: str, dim: DataFrame) -> DataFrame:
        ids = dim.select(col).where(F.col(col).isNotNull()).distinct()
        # One row per id before the join: a busy probe is no hot join key.
        missing = fact.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).join(ids, col, "left_anti")
        return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows")).select(
            F.lit(name).alias("dimension"), "orphan_rows"
        )

    return (
        orphans("probe", "prb_id", probes)
        .unionByName(orphans("destination", "dst_addr", destinations))
        .unionByName(orphans("datetime", "datetime_key", datetimes))
    )


def probe_multi_rows(dim: DataFrame) -> DataFrame:
    """Probes with more than one dimension row, and how many values of each attribute."""
    return (
        dim.where(F.col("prb_id").isNotNull())
        .groupBy("prb_id")
        .agg(
            F.count(F.lit(1)).alias("dim_rows"),
            F.count_distinct("fw").alias("fw_values"),
            F.count_distinct("mver").alias("mver_values"),
            F.count_distinct("src_addr").alias("src_addr_values"),
        )
        .where(F.col("dim_rows") > 1)
    )


def outage_hours(fact: DataFrame) -> DataFrame:
    """Probe-destination hours where every ping with an outcome failed."""
    return fact.where(
        (F.col("successful_measurements") == 0) & (F.col("failed_measurements") >= 1)
    ).select("datetime_key", "prb_id", "dst_addr", "failed_measurements", "total_measurements")


def outage_streaks(silver: DataFrame) -> DataFrame:
    """Runs of consecutive outage hours per probe and destination.

    An outage hour is a fact group with no success and at least one failure.
    Consecutive hours share ``hour index - row number`` within their
    probe-destination pair (gaps and islands).  The window runs over fact
    rows, at most one per hour per pair, so its partitions stay bounded by
    the span in hours however many results a hot probe sends.
    """
    keys = ["event_date", "event_hour", "prb_id", "dst_addr"]
    hourly = quality_by(silver, keys).where(
        (F.col("successful_measurements") == 0) & (F.col("failed_measurements") >= 1)
    )
    hour_index = F.unix_date(F.to_date("event_date")).cast("bigint") * 24 + F.col("event_hour")
    pair = Window.partitionBy("prb_id", "dst_addr").orderBy("_hour")
    islands = hourly.withColumn("_hour", hour_index).withColumn(
        "_island", F.col("_hour") - F.row_number().over(pair)
    )
    runs = islands.groupBy("prb_id", "dst_addr", "_island").agg(
        F.min(F.struct("_hour", "event_date", "event_hour")).alias("first"),
        F.max(F.struct("_hour", "event_date", "event_hour")).alias("last"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("failed_measurements").alias("failed_measurements"),
    )
    return runs.select(
        "prb_id",
        "dst_addr",
        datetime_key("first.event_date", "first.event_hour").alias("start_key"),
        datetime_key("last.event_date", "last.event_hour").alias("end_key"),
        "hours",
        "failed_measurements",
    )


def fact_excluded_rows(silver: DataFrame) -> DataFrame:
    """Silver rows the fact leaves out, per missing key part, plus 'any'."""
    no_dst = F.col("dst_addr").isNull()
    no_prb = F.col("prb_id").isNull()
    no_time = F.col("event_date").isNull() | F.col("event_hour").isNull()

    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0).cast("bigint"))

    counts = silver.agg(
        flag(no_dst).alias("dst_addr"),
        flag(no_prb).alias("prb_id"),
        flag(no_time).alias("event_time"),
        flag(no_dst | no_prb | no_time).alias("any"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("missing"), F.coalesce(F.col(c), F.lit(0)).alias("rows"))
                    for c in ["dst_addr", "prb_id", "event_time", "any"]
                ]
            )
        ).alias("r")
    ).select("r.missing", "r.rows")


# ---------------------------------------------------------------------------
# DuckDB statements of the gold queries over a view named probe_results, used
# as independent checks in tests.  ``{silver}`` is the silver derivation.
# ---------------------------------------------------------------------------

_COMPLETE = (
    "dst_addr IS NOT NULL AND prb_id IS NOT NULL AND event_date IS NOT NULL "
    "AND event_hour IS NOT NULL"
)

_MEASURES_SQL = """
  CAST(COUNT(*) AS BIGINT) AS total_measurements,
  CAST(SUM(is_success) AS BIGINT) AS successful_measurements,
  CAST(SUM(is_failed) AS BIGINT) AS failed_measurements,
  AVG(avg_latency_ms) AS avg_latency_ms,
  MIN(min_latency_ms) AS min_latency_ms,
  MAX(max_latency_ms) AS max_latency_ms,
  AVG(packet_loss) AS avg_packet_loss,
  CAST(SUM(is_success) AS DOUBLE) / COUNT(*) AS availability_rate,
  CAST(SUM(is_failed) AS DOUBLE) / COUNT(*) AS failure_rate,
  AVG(CAST(size AS DOUBLE)) AS avg_packet_size"""

FACT_NETWORK_QUALITY_SQL = f"""
SELECT event_date || '-' || CAST(event_hour AS VARCHAR) AS datetime_key, prb_id, dst_addr,
{_MEASURES_SQL}
FROM ({_SILVER}) s WHERE {_COMPLETE}
GROUP BY 1, 2, 3
"""

DAILY_NETWORK_QUALITY_SQL = f"""
SELECT event_date, prb_id, dst_addr,
{_MEASURES_SQL}
FROM ({_SILVER}) s WHERE {_COMPLETE}
GROUP BY 1, 2, 3
"""

HOURLY_NETWORK_QUALITY_SQL = f"""
SELECT event_date, event_hour,
{_MEASURES_SQL},
  CAST(COUNT(DISTINCT prb_id) AS BIGINT) AS probes,
  CAST(COUNT(DISTINCT dst_addr) AS BIGINT) AS destinations
FROM ({_SILVER}) s WHERE {_COMPLETE}
GROUP BY 1, 2
"""

DIM_PROBE_SQL = f"SELECT DISTINCT prb_id, src_addr, fw, mver FROM ({_SILVER}) s"

DIM_DESTINATION_SQL = (
    f"SELECT DISTINCT dst_addr, proto, ip_version FROM ({_SILVER}) s WHERE dst_addr IS NOT NULL"
)

DIM_DATETIME_SQL = f"""
SELECT event_date || '-' || CAST(event_hour AS VARCHAR) AS datetime_key, event_date, event_hour,
  TRY_CAST(substr(event_date, 1, 4) AS INTEGER) AS event_year,
  TRY_CAST(substr(event_date, 6, 2) AS INTEGER) AS event_month,
  TRY_CAST(substr(event_date, 9, 2) AS INTEGER) AS event_day,
  CASE WHEN event_hour BETWEEN 0 AND 5 THEN 'night'
       WHEN event_hour BETWEEN 6 AND 11 THEN 'morning'
       WHEN event_hour BETWEEN 12 AND 17 THEN 'afternoon'
       ELSE 'evening' END AS day_period
FROM (SELECT DISTINCT event_date, event_hour FROM ({_SILVER}) s) h
"""

DAY_PERIOD_QUALITY_SQL = f"""
SELECT d.day_period, CAST(COUNT(*) AS BIGINT) AS fact_rows,
  CAST(SUM(f.total_measurements) AS BIGINT) AS total_measurements,
  CAST(SUM(f.successful_measurements) AS BIGINT) AS successful_measurements,
  CAST(SUM(f.successful_measurements) AS DOUBLE) / SUM(f.total_measurements) AS availability_rate
FROM ({FACT_NETWORK_QUALITY_SQL}) f JOIN ({DIM_DATETIME_SQL}) d USING (datetime_key)
GROUP BY 1
"""

FACT_DIM_ORPHANS_SQL = f"""
WITH f AS ({FACT_NETWORK_QUALITY_SQL})
SELECT 'probe' AS dimension, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM f
  WHERE NOT EXISTS (SELECT 1 FROM ({DIM_PROBE_SQL}) d WHERE d.prb_id = f.prb_id)
UNION ALL
SELECT 'destination', CAST(COUNT(*) AS BIGINT) FROM f
  WHERE NOT EXISTS (SELECT 1 FROM ({DIM_DESTINATION_SQL}) d WHERE d.dst_addr = f.dst_addr)
UNION ALL
SELECT 'datetime', CAST(COUNT(*) AS BIGINT) FROM f
  WHERE NOT EXISTS (SELECT 1 FROM ({DIM_DATETIME_SQL}) d WHERE d.datetime_key = f.datetime_key)
"""

PROBE_MULTI_ROWS_SQL = f"""
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS dim_rows,
  CAST(COUNT(DISTINCT fw) AS BIGINT) AS fw_values,
  CAST(COUNT(DISTINCT mver) AS BIGINT) AS mver_values,
  CAST(COUNT(DISTINCT src_addr) AS BIGINT) AS src_addr_values
FROM ({DIM_PROBE_SQL}) d WHERE prb_id IS NOT NULL
GROUP BY prb_id HAVING COUNT(*) > 1
"""

OUTAGE_HOURS_SQL = f"""
SELECT datetime_key, prb_id, dst_addr, failed_measurements, total_measurements
FROM ({FACT_NETWORK_QUALITY_SQL}) f
WHERE successful_measurements = 0 AND failed_measurements >= 1
"""

FACT_EXCLUDED_ROWS_SQL = f"""
WITH s AS ({_SILVER})
SELECT 'dst_addr' AS missing, CAST(COUNT(*) FILTER (WHERE dst_addr IS NULL) AS BIGINT) AS rows FROM s
UNION ALL SELECT 'prb_id', CAST(COUNT(*) FILTER (WHERE prb_id IS NULL) AS BIGINT) FROM s
UNION ALL SELECT 'event_time',
  CAST(COUNT(*) FILTER (WHERE event_date IS NULL OR event_hour IS NULL) AS BIGINT) FROM s
UNION ALL SELECT 'any', CAST(COUNT(*) FILTER (WHERE NOT ({_COMPLETE})) AS BIGINT) FROM s
"""

# The fact over the raw rows together with the late deliveries.
FACT_WITH_LATE_ROWS_SQL = FACT_NETWORK_QUALITY_SQL.replace(
    "FROM probe_results",
    "FROM (SELECT * FROM probe_results UNION ALL SELECT * FROM late_results)",
)

IP_VERSION_DAILY_QUALITY_SQL = f"""
SELECT event_date, ip_version,
{_MEASURES_SQL}
FROM ({_SILVER}) s WHERE {_COMPLETE}
GROUP BY 1, 2
"""

OUTAGE_STREAKS_SQL = f"""
WITH h AS (
  SELECT event_date, event_hour, prb_id, dst_addr,
    CAST(SUM(is_success) AS BIGINT) AS succ, CAST(SUM(is_failed) AS BIGINT) AS fail
  FROM ({_SILVER}) s WHERE {_COMPLETE}
  GROUP BY 1, 2, 3, 4
), o AS (
  SELECT *, (date_diff('day', DATE '1970-01-01', CAST(event_date AS DATE)) * 24 + event_hour)
    - ROW_NUMBER() OVER (PARTITION BY prb_id, dst_addr
        ORDER BY date_diff('day', DATE '1970-01-01', CAST(event_date AS DATE)) * 24 + event_hour)
    AS island,
    date_diff('day', DATE '1970-01-01', CAST(event_date AS DATE)) * 24 + event_hour AS hour_index
  FROM h WHERE succ = 0 AND fail >= 1
)
SELECT prb_id, dst_addr,
  arg_min(event_date || '-' || CAST(event_hour AS VARCHAR), hour_index) AS start_key,
  arg_max(event_date || '-' || CAST(event_hour AS VARCHAR), hour_index) AS end_key,
  CAST(COUNT(*) AS BIGINT) AS hours, CAST(SUM(fail) AS BIGINT) AS failed_measurements
FROM o GROUP BY prb_id, dst_addr, island
"""
