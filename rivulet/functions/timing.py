"""Time bucketing on microseconds since the epoch.

Buckets are half-open intervals aligned to the epoch, computed with integer
arithmetic (``pmod`` keeps the floor right for instants before 1970), so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(_col(ts))


def epoch_micros_utc(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ column read as UTC."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts_ntz))


def floor_div(x: Column, n: int) -> Column:
    """Floor of x / n for BIGINT x and a positive integer n, as BIGINT.

    ``x - pmod(x, n)`` is an exact multiple of n, so the division is exact for
    any |x| below 2**53 (microseconds up to the year 2255).
    """
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("bigint")


def bucket_index(micros: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding the instant."""
    return floor_div(micros, seconds * MICROS_PER_SECOND)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start (TIMESTAMP) of the epoch-aligned ``seconds`` bucket holding ``ts``."""
    us = epoch_micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def interval(seconds: int) -> str:
    """A duration as Spark's interval text, e.g. ``"2 seconds"``."""
    return f"{seconds} seconds"
