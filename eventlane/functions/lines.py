"""Parsing of ``key,epochMillis`` socket lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlane.functions.text import comma_fields
from eventlane.functions.timefmt import millis_to_ts


def timed_line_columns(line: Column | str = "line", fields: Column | None = None
                       ) -> dict[str, Column]:
    """key, event_ms, event_time and ok for a ``key,millis`` line.

    The line is split at every comma (trailing empty fields dropped). It is
    accepted when at least two fields remain and the second, with surrounding
    spaces removed, is a base-10 64-bit integer with an optional minus sign.
    The key is the first field as written; later fields are ignored. Pass the
    already split ``fields`` to avoid splitting the line once per output column.
    """
    c = F.col(line) if isinstance(line, str) else line
    fields = comma_fields(c) if fields is None else fields
    second = F.trim(F.get(fields, 1))
    millis = second.try_cast("long")
    ok = F.coalesce((F.size(fields) >= 2) & F.regexp_like(second, F.lit(r"^-?[0-9]+\z"))
                    & millis.isNotNull(), F.lit(False))
    return {
        "key": F.when(ok, F.get(fields, 0)),
        "event_ms": F.when(ok, millis),
        "event_time": F.when(ok, millis_to_ts(millis)),
        "ok": ok,
    }
