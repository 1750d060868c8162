"""Bounded-disorder watermarks over an arrival log, and the rows they make late.

The watermark before a row is ``max(0, largest event time of all earlier rows,
any key) - delay``. A row is late, and dropped by a windowed job, when its
window's last millisecond is at or behind that watermark: ``end - 1 <= watermark``.
This is the deterministic form of a watermark advanced after every row.

The running maximum over the whole arrival order is computed per arrival bucket
plus the maxima of earlier buckets (see ``ordered.running``), so no task sees
every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions.timefmt import millis_to_ts
from eventlane.operators.ordered import running, sequence_bucket
from eventlane.operators.windows import epoch_window


def flag_late(rows: DataFrame, order_col: str, ms_col: str, window_ms: int, delay_ms: int,
              seen_ms: int = 0) -> DataFrame:
    """Add window_start_ms, window_end_ms, watermark_ms and ``late``.

    ``rows`` are the accepted rows of an arrival log; ``order_col`` is the arrival
    order and ``ms_col`` the event time in epoch milliseconds, any 64-bit integer. A window
    whose end is beyond 64 bits has none, and its rows are never late. ``seen_ms`` is the
    largest event time of rows that came before these.
    """
    scanned = running(rows, [], [order_col], sequence_bucket(order_col),
                      {"_seen_max": ("max", ms_col)}, inclusive=False)
    start, end = epoch_window(F.col(ms_col), window_ms)
    watermark = F.greatest(F.coalesce(F.col("_seen_max"), F.lit(0)), F.lit(max(seen_ms, 0))) - F.lit(delay_ms)
    return (scanned.withColumn("window_start_ms", start).withColumn("window_end_ms", end)
            .withColumn("watermark_ms", watermark)
            .withColumn("late", F.coalesce(F.col("window_end_ms") - 1 <= F.col("watermark_ms"), F.lit(False)))
            .drop("_seen_max"))


def window_stats(flagged: DataFrame, key_col: str, ms_col: str) -> DataFrame:
    """Per (key, window) over kept rows: n, first and last event time (windows open at
    the end of input included)."""
    kept = flagged.where(~F.col("late"))
    agg = kept.groupBy(key_col, "window_start_ms").agg(
        F.count("*").alias("n"), F.min(ms_col).alias("_first"), F.max(ms_col).alias("_last"),
        F.max("window_end_ms").alias("_end"))
    return agg.select(
        F.col(key_col).alias("key"), millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts("_end").alias("window_end"), "n",
        millis_to_ts("_first").alias("first_time"),
        millis_to_ts("_last").alias("last_time"))
