"""Comparisons that tell what changed and why: slower paths, firmware changes, causes of outages.

Each one first reduces the rows to sums per hour or per second, so that a
window never holds all rows of a busy probe and every mean stays a mean over
rows, not over hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import event_time
from netpulse.operators.gold import FACT_NETWORK_QUALITY_SQL, complete_key_filter, with_datetime_key
from netpulse.operators.silver import SILVER_PING_SQL as _SILVER
from netpulse.schemas import FACT_KEY

HOURS = 24


def _share(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def latency_deviation(silver: DataFrame, hours: int = HOURS) -> DataFrame:
    """Each probe-destination hour's mean latency against the same pair's in the ``hours`` before.

    The baseline covers clock hours, whether or not they have rows, and leaves
    the hour itself out.
    """
    timed = with_datetime_key(complete_key_filter(silver)).where(F.col("avg_latency_ms").isNotNull())
    hour = F.floor(F.col("event_timestamp") / 3600).alias("hour")
    hourly = timed.groupBy(*FACT_KEY, hour).agg(
        F.count(F.lit(1)).alias("measurements"), F.sum("avg_latency_ms").alias("total")
    )
    before = Window.partitionBy("prb_id", "dst_addr").orderBy("hour").rangeBetween(-hours, -1)
    compared = hourly.select(
        *FACT_KEY,
        "measurements",
        (F.col("total") / F.col("measurements")).alias("latency_ms"),
        F.coalesce(F.sum("measurements").over(before), F.lit(0)).alias("baseline_measurements"),
        F.sum("total").over(before).alias("baseline_total"),
    )
    baseline = _share(F.col("baseline_total"), F.col("baseline_measurements"))
    compared = compared.withColumn("baseline_ms", baseline).drop("baseline_total")
    return compared.withColumn(
        "latency_ratio", F.when(F.col("baseline_ms") != 0, F.col("latency_ms") / F.col("baseline_ms"))
    )


def _firmware_changes(seconds: DataFrame) -> DataFrame:
    """(prb_id, second, old_fw, new_fw) wherever a probe's firmware differs from that at its previous result.

    ``seconds`` has one row per probe and second with its ``span`` of time.  The
    rows are compared within a span; the last firmware of earlier spans is
    carried over from a table with one row per span.
    """
    spans = seconds.groupBy("prb_id", "span").agg(F.max_by("fw", "second").alias("last_fw"))
    carried = F.lag("last_fw").over(Window.partitionBy("prb_id").orderBy("span")).alias("carried")
    within = F.lag("fw").over(Window.partitionBy("prb_id", "span").orderBy("second")).alias("previous")
    rows = seconds.select("prb_id", "span", "second", "fw", within)
    rows = rows.join(spans.select("prb_id", "span", carried), ["prb_id", "span"])
    old = F.coalesce("previous", "carried")
    return rows.where(old != F.col("fw")).select("prb_id", "second", old.alias("old_fw"), F.col("fw").alias("new_fw"))


def firmware_change_effect(silver: DataFrame, hours: int = HOURS) -> DataFrame:
    """Ping outcomes and latency of a probe in the ``hours`` before and after each change of its firmware.

    Time is cut into spans as long as the windows.  A window then is the end of
    one span and the start of the next, so it is put together from running
    sums within spans: every change adds three points in time to the rows, and
    no window is computed over more than one span of one probe.
    """
    width = hours * 3600
    used = silver.where(F.col("prb_id").isNotNull() & F.col("fw").isNotNull() & F.col("event_time").isNotNull())
    sums = ["n", "good", "total", "timed"]
    seconds = used.groupBy("prb_id", F.col("event_timestamp").alias("second")).agg(
        F.max("fw").alias("fw"),
        F.count(F.lit(1)).alias("n"),
        F.sum("is_success").alias("good"),
        F.sum("avg_latency_ms").alias("total"),
        F.count("avg_latency_ms").alias("timed"),
    )
    span = F.floor(F.col("second") / width)
    changes = _firmware_changes(seconds.withColumn("span", span))
    # 0 is a change itself, -1 and 1 are the ends of its windows.
    point = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("point")
    points = changes.select("*", F.col("second").alias("changed"), point)
    points = points.withColumn("second", F.col("second") + F.col("point") * width)
    rows = seconds.drop("fw").unionByName(points, allowMissingColumns=True).withColumn("span", span)
    near = Window.partitionBy("prb_id", "span")
    # Both sums grow row by row: one that shrinks towards the end of the span would be added up anew for every row.
    earlier = near.orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    later = near.orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.select(
        "prb_id", "changed", "old_fw", "new_fw", "point",
        *[F.sum(c).over(earlier).alias(f"earlier_{c}") for c in sums],
        *[F.sum(c).over(later).alias(f"later_{c}") for c in sums],
    ).where(F.col("point").isNotNull())

    def part(side: str, name: str) -> Column:
        first, last = (-1, 0) if side == "before" else (0, 1)
        chosen = F.when(F.col("point") == first, F.col(f"later_{name}")).when(F.col("point") == last, F.col(f"earlier_{name}"))
        return F.coalesce(F.sum(chosen), F.lit(0)).alias(f"{side}_{name}")

    sides = ("before", "after")
    whole = summed.groupBy("prb_id", "changed", "old_fw", "new_fw").agg(*[part(side, c) for side in sides for c in sums])
    measures = [
        column
        for side in sides
        for column in (
            F.col(f"{side}_n").alias(f"{side}_measurements"),
            _share(F.col(f"{side}_good"), F.col(f"{side}_n")).alias(f"{side}_availability"),
            _share(F.col(f"{side}_total"), F.col(f"{side}_timed")).alias(f"{side}_latency_ms"),
        )
    ]
    return whole.select("prb_id", event_time("changed").alias("changed_at"), "old_fw", "new_fw", *measures)


def outage_causes(fact: DataFrame) -> DataFrame:
    """Whether the destination, the probe or only the path between them was down, for every outage hour.

    An outage of the path is one where other probes reach the destination and
    the probe reaches other destinations in the same hour.
    """
    reached = F.col("successful_measurements") >= 1
    failed = (F.col("successful_measurements") == 0) & (F.col("failed_measurements") >= 1)
    rows = fact.where(reached | failed).select(*FACT_KEY, reached.cast("int").alias("reached"))

    def others(by: str, name: str) -> list[Column]:
        """Over the rows of the same hour and ``by``, but for the row itself, which was not reached."""
        same = Window.partitionBy("datetime_key", by)
        total, up = F.count(F.lit(1)).over(same) - 1, F.sum("reached").over(same)
        return [total.alias(f"other_{name}"), up.alias(f"other_{name}_reached")]

    counted = rows.select("*", *others("dst_addr", "probes")).select("*", *others("prb_id", "destinations"))
    probes, destinations = F.col("other_probes_reached"), F.col("other_destinations_reached")
    cause = (
        F.when((probes > 0) & (destinations > 0), "path")
        .when((destinations > 0) & (F.col("other_probes") > 0), "destination")
        .when((probes > 0) & (F.col("other_destinations") > 0), "probe")
        .otherwise("unclear")
    )
    return counted.where("reached = 0").drop("reached").withColumn("cause", cause)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over a view named probe_results.
# ---------------------------------------------------------------------------
LATENCY_DEVIATION_SQL = f"""
WITH used AS (
  SELECT event_date || '-' || event_hour AS datetime_key, prb_id, dst_addr, avg_latency_ms,
    date_trunc('hour', event_time) AS hour
  FROM ({_SILVER}) WHERE event_time IS NOT NULL AND prb_id IS NOT NULL AND dst_addr IS NOT NULL
    AND avg_latency_ms IS NOT NULL
), hours AS (
  SELECT datetime_key, prb_id, dst_addr, hour, COUNT(*) AS measurements, AVG(avg_latency_ms) AS latency_ms
  FROM used GROUP BY ALL
), compared AS (
  SELECT h.datetime_key, h.prb_id, h.dst_addr, h.measurements, h.latency_ms,
    COUNT(u.avg_latency_ms) AS baseline_measurements, AVG(u.avg_latency_ms) AS baseline_ms
  FROM hours h LEFT JOIN used u ON u.prb_id = h.prb_id AND u.dst_addr = h.dst_addr
    AND u.hour < h.hour AND u.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT *, CASE WHEN baseline_ms <> 0 THEN latency_ms / baseline_ms END AS latency_ratio FROM compared
"""

FIRMWARE_CHANGE_EFFECT_SQL = f"""
WITH used AS (
  SELECT * FROM ({_SILVER}) WHERE event_time IS NOT NULL AND prb_id IS NOT NULL AND fw IS NOT NULL
), states AS (
  SELECT prb_id, event_time, MAX(fw) AS fw FROM used GROUP BY ALL
), steps AS (
  SELECT *, LAG(fw) OVER (PARTITION BY prb_id ORDER BY event_time) AS old_fw FROM states
), changes AS (
  SELECT prb_id, event_time AS changed_at, old_fw, fw AS new_fw FROM steps WHERE old_fw <> fw
), near AS (
  SELECT c.*, u.event_time < c.changed_at AS early, u.is_success, u.avg_latency_ms
  FROM changes c JOIN used u ON u.prb_id = c.prb_id
    AND u.event_time >= c.changed_at - INTERVAL 24 HOUR AND u.event_time < c.changed_at + INTERVAL 24 HOUR
)
SELECT prb_id, changed_at, old_fw, new_fw,
  COUNT(*) FILTER (early), AVG(is_success) FILTER (early), AVG(avg_latency_ms) FILTER (early),
  COUNT(*) FILTER (NOT early), AVG(is_success) FILTER (NOT early), AVG(avg_latency_ms) FILTER (NOT early)
FROM near GROUP BY ALL
"""

OUTAGE_CAUSES_SQL = f"""
WITH hours AS (
  SELECT datetime_key, prb_id, dst_addr, successful_measurements > 0 AS up
  FROM ({FACT_NETWORK_QUALITY_SQL}) WHERE successful_measurements > 0 OR failed_measurements > 0
), counted AS (
  SELECT datetime_key, prb_id, dst_addr,
    (SELECT COUNT(*) FROM hours o WHERE o.datetime_key = h.datetime_key AND o.dst_addr = h.dst_addr AND o.prb_id <> h.prb_id) AS probes,
    (SELECT COUNT(*) FROM hours o WHERE o.up AND o.datetime_key = h.datetime_key AND o.dst_addr = h.dst_addr) AS probes_up,
    (SELECT COUNT(*) FROM hours o WHERE o.datetime_key = h.datetime_key AND o.prb_id = h.prb_id AND o.dst_addr <> h.dst_addr) AS targets,
    (SELECT COUNT(*) FROM hours o WHERE o.up AND o.datetime_key = h.datetime_key AND o.prb_id = h.prb_id) AS targets_up
  FROM hours h WHERE NOT up
)
SELECT *, CASE
  WHEN probes_up > 0 AND targets_up > 0 THEN 'path'
  WHEN targets_up > 0 AND probes > 0 THEN 'destination'
  WHEN probes_up > 0 AND targets > 0 THEN 'probe'
  ELSE 'unclear' END AS cause
FROM counted
"""
