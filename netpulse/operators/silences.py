"""Periods in which a probe delivered nothing, which rates over its rows can't show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import event_time

MINUTES = 15
DAY = 86_400


def probe_silences(raw: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """One row per period of more than ``minutes`` between two successive results of a probe, of any type.

    ``other_results`` counts what all other probes delivered strictly within
    it; 0 means that the whole feed was silent.

    No window holds more than a day of one probe, or of the feed, by the
    second: what came before a day is carried over from tables with one row
    per day.
    """
    used = raw.where(F.col("prb_id").isNotNull() & event_time("event_timestamp").isNotNull())
    day = F.floor(F.col("second") / DAY)
    counts = used.groupBy("prb_id", F.col("event_timestamp").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("day", day)

    last = counts.groupBy("prb_id", "day").agg(F.max("second").alias("last"))
    carried = F.lag("last").over(Window.partitionBy("prb_id").orderBy("day")).alias("carried")
    previous = F.lag("second").over(Window.partitionBy("prb_id", "day").orderBy("second")).alias("previous")
    ends = counts.select("prb_id", "day", "second", previous).join(last.select("prb_id", "day", carried), ["prb_id", "day"])
    silences = ends.select("prb_id", F.coalesce("previous", "carried").alias("start"), F.col("second").alias("stop"))
    silences = silences.where(F.col("stop") - F.col("start") > minutes * 60)

    # Results of the whole feed before and up to each second.  Years 1 to 9999 have 3.7 million days.
    feed = counts.groupBy("day", "second").agg(F.sum("n").alias("n"))
    days = feed.groupBy("day").agg(F.sum("n").alias("total"))
    earlier = (F.sum("total").over(Window.partitionBy(F.lit(0)).orderBy("day")) - F.col("total")).alias("earlier")
    today = F.sum("n").over(Window.partitionBy("day").orderBy("second")).alias("today")
    feed = feed.select("day", "second", "n", today).join(days.select("day", earlier), "day")
    until = F.col("earlier") + F.col("today")
    # The probe itself has no result within its silence.
    silences = silences.join(feed.select(F.col("second").alias("start"), until.alias("at_start")), "start")
    silences = silences.join(feed.select(F.col("second").alias("stop"), (until - F.col("n")).alias("before_stop")), "stop")
    return silences.select(
        "prb_id",
        event_time("start").alias("last_seen"),
        event_time("stop").alias("seen_again"),
        (F.col("stop") - F.col("start")).alias("silent_seconds"),
        (F.col("before_stop") - F.col("at_start")).alias("other_results"),
    )


PROBE_SILENCES_SQL = """
WITH used AS (
  SELECT prb_id, event_timestamp AS t FROM probe_results
  WHERE prb_id IS NOT NULL AND event_timestamp BETWEEN -62135596800 AND 253402300799
), gaps AS (
  SELECT prb_id, lag(t) OVER (PARTITION BY prb_id ORDER BY t) AS a, t AS b
  FROM (SELECT DISTINCT prb_id, t FROM used)
), totals AS (
  SELECT t, sum(count(*)) OVER (ORDER BY t) AS upto, count(*) AS n FROM used GROUP BY t
)
SELECT g.prb_id, make_timestamp(a * 1000000) AS last_seen, make_timestamp(b * 1000000) AS seen_again,
  b - a AS silent_seconds, CAST(y.upto - y.n - x.upto AS BIGINT) AS other_results
FROM gaps g JOIN totals x ON x.t = g.a JOIN totals y ON y.t = g.b
WHERE b - a > 900
"""
