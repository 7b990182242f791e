"""Epoch-aligned time buckets.

Integer arithmetic (``x - pmod(x, size)``) keeps bucket edges exact for any
sign of the input and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_bucket(c, size_ms: int) -> Column:
    """Start (epoch milliseconds) of the ``size_ms`` bucket holding epoch-ms value ``c``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(size_ms))


def ms_to_timestamp(c) -> Column:
    return F.timestamp_millis(_col(c))


def timestamp_bucket(c, size_us: int) -> Column:
    """Start of the epoch-aligned ``size_us`` (microseconds) bucket holding timestamp ``c``."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))
