"""Gap-based sessions per key, split by time so a hot key is not one task.

Rows of a key sorted by time form a new session wherever the gap to the previous
row exceeds ``gap``; rows exactly ``gap`` apart share a session. A session ends at
its last row's time plus ``gap``.

Rows are first sessionized within (key, time bucket). Only the first and last
partial session of each bucket can continue across a bucket edge, so those
boundary partials (at most two per bucket) are chained per key; every other
partial is already a whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.timefmt import millis_to_ts
BUCKET_MS = 300_000


def _local(df: DataFrame, keys: list[str], ms: Column, gap_ms: int, bucket_ms: int) -> DataFrame:
    # The key travels as one struct column (null fields compare equal), so every
    # step partitions and joins on the same columns.
    b = (df.withColumn("_key", F.struct(*keys)).withColumn("_ms", ms)
         .withColumn("_sb", F.floor(F.col("_ms") / bucket_ms).cast("long")))
    w = Window.partitionBy("_key", "_sb").orderBy("_ms")
    prev = F.lag("_ms").over(w)
    flagged = b.withColumn("_new", prev.isNull() | (F.col("_ms") - prev > gap_ms))
    started = F.max(F.when(F.col("_new"), F.col("_ms"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flagged.withColumn("_ls", started).drop("_new")


def _session_of_partials(partials: DataFrame, gap_ms: int) -> DataFrame:
    """Map every partial (keys, _sb, _ls) to its session start ``_ss``."""
    wb = Window.partitionBy("_key", "_sb")
    edges = partials.withColumn("_first", F.min("_ls").over(wb)).withColumn(
        "_lastp", F.max("_ls").over(wb))
    boundary = edges.where((F.col("_ls") == F.col("_first")) | (F.col("_ls") == F.col("_lastp")))
    wk = Window.partitionBy("_key").orderBy("_ls")
    prev_end = F.lag("_last").over(wk)
    chained = boundary.withColumn("_new", prev_end.isNull() | (F.col("_ls") - prev_end > gap_ms))
    merged = chained.withColumn("_ms_start", F.max(F.when(F.col("_new"), F.col("_ls"))).over(
        wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    mapping = merged.select("_key", "_sb", "_ls", "_ms_start")
    return (partials.join(mapping, ["_key", "_sb", "_ls"], "left")
            .withColumn("_ss", F.coalesce("_ms_start", "_ls")).drop("_ms_start"))


def sessions(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
             bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per session: keys, session_start, session_end, rows."""
    local = _local(df, keys, F.unix_millis(F.col(time_col)), gap_ms, bucket_ms)
    partials = local.groupBy("_key", "_sb", "_ls").agg(F.max("_ms").alias("_last"),
                                                        F.count("*").alias("_n"))
    mapped = _session_of_partials(partials, gap_ms)
    out = mapped.groupBy("_key", "_ss").agg(F.max("_last").alias("_end"),
                                            F.sum("_n").alias("rows"))
    return out.select(*[F.col("_key")[k].alias(k) for k in keys],
                      millis_to_ts("_ss").alias("session_start"),
                      millis_to_ts(F.col("_end") + gap_ms).alias("session_end"), "rows")


def session_members(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Every input row with its session_start and session_end."""
    local = _local(df, keys, F.unix_millis(F.col(time_col)), gap_ms, bucket_ms)
    partials = local.groupBy("_key", "_sb", "_ls").agg(F.max("_ms").alias("_last"))
    mapped = _session_of_partials(partials, gap_ms)
    ends = mapped.groupBy("_key", "_ss").agg(F.max("_last").alias("_end"))
    spans = mapped.join(ends, ["_key", "_ss"]).select("_key", "_sb", "_ls", "_ss", "_end")
    out = local.join(spans, ["_key", "_sb", "_ls"])
    return out.select(*df.columns, millis_to_ts("_ss").alias("session_start"),
                      millis_to_ts(F.col("_end") + gap_ms).alias("session_end"))
