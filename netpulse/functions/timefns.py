"""Wall-clock time parts of epoch-second result times.

Nothing here depends on the session time zone: epoch seconds are added to a
zone-less (TIMESTAMP_NTZ) epoch, converted to the requested zone explicitly,
and dates and hours are read from the zone-less value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of years 1..9999 in UTC, as epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
# Largest UTC offset of any zone is under 15 hours; a 2-day margin keeps the
# zone conversion itself far inside Spark's timestamp range.
_ZONE_MARGIN_SECONDS = 2 * 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ in ``tz`` of an epoch-second count.

    NULL when the input is NULL or the local time falls outside years 1-9999
    (for example a millisecond count sent as seconds).
    """
    s = _col(epoch_seconds).cast("bigint")
    utc = F.timestamp_add("SECOND", s, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), utc)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    in_range = s.between(MIN_EPOCH_SECONDS - _ZONE_MARGIN_SECONDS, MAX_EPOCH_SECONDS + _ZONE_MARGIN_SECONDS)
    guarded = F.when(in_range, local)
    return F.when(F.year(guarded).between(1, 9999), guarded)


def event_date(t: Column | str) -> Column:
    """'yyyy-MM-dd' of a TIMESTAMP_NTZ value."""
    return _col(t).cast("date").cast("string")


def event_hour(t: Column | str) -> Column:
    """Hour of day, 0-23, of a TIMESTAMP_NTZ value."""
    return F.hour(_col(t)).cast("int")


def epoch_date(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd' of an epoch-second count in ``tz``; NULL outside years 1-9999."""
    return event_date(event_time(epoch_seconds, tz))


def datetime_key(date: Column | str, hour: Column | str) -> Column:
    """Hour key: date, '-', unpadded hour ('2026-02-03-7'); NULL if either is NULL.

    The hour is not padded, so keys do not sort in time order: sort by date
    and hour instead.
    """
    return F.concat(_col(date), F.lit("-"), _col(hour).cast("string"))


def date_parts(date: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day as integers from characters 1-4, 6-7 and 9-10."""
    d = _col(date)
    return (
        F.substring(d, 1, 4).try_cast("int"),
        F.substring(d, 6, 2).try_cast("int"),
        F.substring(d, 9, 2).try_cast("int"),
    )


def day_period(hour: Column | str) -> Column:
    """'night' 0-5, 'morning' 6-11, 'afternoon' 12-17, 'evening' otherwise (NULL too)."""
    h = _col(hour)
    return (
        F.when(h.between(0, 5), F.lit("night"))
        .when(h.between(6, 11), F.lit("morning"))
        .when(h.between(12, 17), F.lit("afternoon"))
        .otherwise(F.lit("evening"))
    )
