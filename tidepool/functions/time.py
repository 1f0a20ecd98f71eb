"""Column expressions for event time, windows and time buckets.

Event times are epoch milliseconds in a ``long`` column.  A tumbling window of
``size`` ms holds ``[start, start + size)`` with ``start = floor(ts / size) * size``;
``pmod`` keeps that floor for times before the epoch as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``."""
    ts = col_of(ts_ms)
    return (ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))).cast("bigint")


def event_time(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a Spark timestamp, for watermarks and ``F.window``."""
    return F.timestamp_millis(col_of(ts_ms))


def utc_format(ts: str | Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              col_of(ts).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def minute_bucket(ts: str | Column) -> Column:
    """Processing-time bucket name ``yyyy-MM-dd--HH-mm`` in UTC."""
    return utc_format(ts, "yyyy-MM-dd--HH-mm")
