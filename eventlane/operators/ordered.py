"""Running aggregates in a per-key order, without sending a whole key to one task.

A running count, sum or maximum per key in some order is a window function, but
``Window.partitionBy(key)`` puts every row of a key in one task: a hot key that
holds a third of the data would be processed serially. Here the order is cut
into *buckets* (ranges of the ordering column, e.g. an arrival sequence or a time
range): rows are windowed per (key, bucket), the small table of per-bucket totals
is scanned per key, and each row adds the totals of the buckets before its own.
Work per task is bounded by the bucket size, not by the size of a key.

The bucket expression must not decrease along the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of an arrival sequence per bucket: bounds the rows any one task windows.
SEQUENCE_BUCKET = 1 << 20
# Time range per bucket for time-ordered scans: small enough that a hot key's rows
# in one bucket fit one task, large enough that a key spans few buckets.
TIME_BUCKET_SECONDS = 300

_PARTIAL = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def sequence_bucket(col: Column | str, width: int = SEQUENCE_BUCKET) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def time_bucket(col: Column | str, seconds: int = TIME_BUCKET_SECONDS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + local
    if kind == "sum":
        return F.when(before.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def running(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
            measures: dict[str, tuple[str, Column | str]], inclusive: bool = True,
            key_totals: dict[str, tuple[str, Column | str]] | None = None,
            before: DataFrame | None = None) -> DataFrame:
    """Add running measures per key along ``order``.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``count``,
    ``sum``, ``max`` or ``min``; ``count`` counts rows (nulls included). With
    ``inclusive`` the current row is part of its own running value, otherwise
    only earlier rows are. ``key_totals`` adds whole-key totals the same way
    (for example the number of rows of each key).

    ``before`` continues from earlier rows that are not in ``df``: it has ``keys`` and, for
    each measure and total, its value over those rows.

    Running sums and extremes are null while every value so far is null.
    """
    key_totals = key_totals or {}
    cols = {name: (kind, F.col(c) if isinstance(c, str) else c)
            for name, (kind, c) in {**measures, **key_totals}.items()}
    # The key travels as one struct column: struct equality treats null fields as
    # equal, so a null key is a group of its own, and the window, the bucket totals
    # and the join back all use the same partitioning (one shuffle of the rows).
    kc = ["_key"] if keys else []
    b = df.withColumn("_bucket", bucket)
    if keys:
        b = b.withColumn("_key", F.struct(*keys))
    frame_end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*kc, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))

    def value(kind, c):
        return F.lit(1) if kind == "count" else c

    local = b.select("*", *[_PARTIAL[kind](value(kind, c)).over(w_local).alias(f"_l_{name}")
                            for name, (kind, c) in cols.items() if name in measures])
    totals = b.groupBy(*kc, "_bucket").agg(
        *[_PARTIAL[kind](value(kind, c)).alias(f"_t_{name}") for name, (kind, c) in cols.items()])
    if before is not None:  # a bucket before all others
        totals = totals.unionByName(before.select(
            F.struct(*keys).alias("_key"), F.lit(None).cast("long").alias("_bucket"),
            *[F.col(name).alias(f"_t_{name}") for name in cols]))
    w_before = (Window.partitionBy(*kc).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*kc)
    prefix = totals.select(
        *kc, "_bucket",
        *[_MERGE[kind](f"_t_{name}").over(w_before).alias(f"_p_{name}")
          for name, (kind, _) in cols.items() if name in measures],
        *[_MERGE[kind](f"_t_{name}").over(w_all).alias(name)
          for name, (kind, _) in cols.items() if name in key_totals])
    joined = local.join(prefix, [*kc, "_bucket"])
    out = joined.select(
        *df.columns,
        *[_combine(kind, F.col(f"_p_{name}"), F.col(f"_l_{name}")).alias(name)
          for name, (kind, _) in cols.items() if name in measures],
        *[F.col(name) for name in key_totals])
    return out
