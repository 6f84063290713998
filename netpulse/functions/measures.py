"""Per-result measures of a ping: address family label, latency, loss, outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept in packet loss, so that batch, streaming and SQL agree.
LOSS_SCALE = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_version(af: Column | str) -> Column:
    """'IPv4' for family 4, 'IPv6' for 6, 'UNKNOWN' for anything else, NULL included."""
    af = _col(af)
    return F.when(af == 4, F.lit("IPv4")).when(af == 6, F.lit("IPv6")).otherwise(F.lit("UNKNOWN"))


def clean_latency(x: Column | str) -> Column:
    """A round-trip time in ms, or NULL when it is negative (no reply) or NaN.

    Zero is a real latency and is kept.  The NaN guard matters because Spark
    orders NaN above every number, so ``NaN >= 0`` alone would be true.
    """
    x = _col(x)
    return F.when((x >= 0) & ~F.isnan(x), x)


def packet_loss(sent: Column | str, rcvd: Column | str) -> Column:
    """Lost share of the packets sent, ``(sent - rcvd) / sent``, when ``sent > 0``.

    Not clamped: more replies than packets (duplicates) give a negative loss
    and a NULL ``rcvd`` gives NULL.  Both counts are widened to 64 bits before
    subtracting so that extreme counters cannot overflow, and the quotient is
    rounded to a fixed number of decimals.
    """
    sent, rcvd = _col(sent), _col(rcvd)
    quotient = (sent.cast("bigint") - rcvd.cast("bigint")) / sent.cast("bigint")
    return F.when(sent > 0, F.round(quotient, LOSS_SCALE))


def is_success(rcvd: Column | str) -> Column:
    """1 if at least one reply came back, else 0 (NULL and negative counts give 0)."""
    return F.when(_col(rcvd) > 0, F.lit(1)).otherwise(F.lit(0))


def is_failed(rcvd: Column | str) -> Column:
    """1 if exactly zero replies came back, else 0.

    Not the complement of :func:`is_success`: a NULL or negative reply count
    is neither a success nor a failure.
    """
    return F.when(_col(rcvd) == 0, F.lit(1)).otherwise(F.lit(0))
