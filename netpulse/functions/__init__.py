"""Column -> Column building blocks shared by batch and streaming jobs."""

from netpulse.functions.measures import (
    clean_latency,
    ip_version,
    is_failed,
    is_success,
    packet_loss,
)
from netpulse.functions.timefns import (
    date_parts,
    datetime_key,
    day_period,
    epoch_date,
    event_date,
    event_hour,
    event_time,
)

__all__ = [
    "clean_latency",
    "date_parts",
    "datetime_key",
    "day_period",
    "epoch_date",
    "event_date",
    "event_hour",
    "event_time",
    "ip_version",
    "is_failed",
    "is_success",
    "packet_loss",
]
