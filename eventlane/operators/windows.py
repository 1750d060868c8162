"""Count windows and epoch-aligned time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.operators.ordered import running


def firings(row_no: Column, size: int, slide: int) -> Column:
    """Numbers of all firings that a key's ``row_no``-th row belongs to, once they happen."""
    first = F.ceil(row_no / F.lit(slide)).cast("long")
    last = F.floor((row_no + F.lit(size - 1)) / F.lit(slide)).cast("long")
    # with size < slide some rows are in no firing; a sequence would then run backwards
    return F.when(first <= last, F.sequence(first, last))


def count_window_members(df: DataFrame, keys: list[str], order: list[Column | str],
                         bucket: Column, size: int = 5, slide: int = 3) -> DataFrame:
    """Sliding count windows per key: the key's ``slide``-th, 2·``slide``-th, … row fires
    a window of its last ``size`` rows (fewer at the start).

    Returns one row per (input row, firing it belongs to) with ``fire_no`` (1, 2, …)
    and the row's position ``row_no`` in its key. Rows after a key's last firing
    belong to no window. Each row joins at most ceil(size/slide) firings, so the
    membership is an explode of a short array, never a collected list.
    """
    numbered = running(df, keys, order, bucket, {"row_no": ("count", F.lit(1))},
                       key_totals={"_key_rows": ("count", F.lit(1))})
    fires = F.filter(firings(F.col("row_no"), size, slide),
                     lambda f: f * slide <= F.col("_key_rows"))
    return (numbered.withColumn("fire_no", F.explode(fires)).drop("_key_rows"))


def epoch_window(ms: Column, size_ms: int) -> tuple[Column, Column]:
    """Start and end (epoch milliseconds) of the tumbling window holding ``ms``; null where a
    bound is beyond 64 bits."""
    into = F.pmod(ms, F.lit(size_ms))
    return F.try_subtract(ms, into), F.try_add(ms, F.lit(size_ms) - into)
