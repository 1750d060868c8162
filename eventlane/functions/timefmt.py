"""Report formatting of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond report format of the window jobs, rendered in the session time zone (UTC).
REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def format_instant(col: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, REPORT_FORMAT)


def millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the representable range."""
    c = F.col(col) if isinstance(col, str) else col
    limit = 9_223_372_036_854_775  # Long.MAX_VALUE microseconds, in milliseconds
    return F.when(c.between(-limit, limit), F.timestamp_millis(c))


def floor_millis(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms`` (floor for negatives)."""
    return ms - F.pmod(ms, F.lit(size_ms))
