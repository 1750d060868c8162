"""Exact order statistics per key without gathering a key's values in one task.

Radix selection: a 64-bit value is split into three order-preserving digits
(its top 22 bits, then two 21-bit digits). Each pass counts rows per (key,
digit) among the rows that match the digits chosen so far, finds the digit
holding the target position with a running count over that small histogram,
and narrows the target rank. Every pass aggregates before shuffling, and no
histogram has more than 2^22 entries per key, however many rows or distinct
values a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_LOW = 1 << 21
_MID = 1 << 42


def _digits(v: Column) -> list[Column]:
    high = F.shiftright(v, 42)                             # signed, monotone in v
    rest = v - high * F.lit(_MID)                          # 0 .. 2^42 - 1
    return [high, F.shiftright(rest, 21), F.pmod(rest, F.lit(_LOW))]


def _pick(hist: DataFrame, keys: list[str], digit: str) -> DataFrame:
    """From (keys, digit, _cnt, _rank): the digit holding position _rank and the rank
    left within it."""
    w = Window.partitionBy(*keys).orderBy(digit)
    upto = F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    h = hist.withColumn("_upto", upto)
    hit = h.where((F.col("_upto") - F.col("_cnt") <= F.col("_rank"))
                  & (F.col("_rank") < F.col("_upto")))
    return hit.select(*keys, digit, (F.col("_rank") - (F.col("_upto") - F.col("_cnt")))
                      .alias("_rank"))


def order_statistic(df: DataFrame, keys: list[str], value: str, rank: Column,
                    out: str) -> DataFrame:
    """Per key, the value at 0-based position ``rank`` (an expression of ``_n``, the
    key's count of non-null values) in ascending order."""
    # The key travels as one struct column (null fields compare equal).
    user_keys, keys = keys, ["_key"]
    vals = df.where(F.col(value).isNotNull()).select(
        F.struct(*user_keys).alias("_key"),
        *[d.alias(f"_d{i}") for i, d in enumerate(_digits(F.col(value)))])
    chosen = None
    for i in range(3):
        digit = f"_d{i}"
        rows = vals if chosen is None else vals.join(
            chosen.select(*keys, *[f"_d{j}" for j in range(i)]),
            [*keys] + [f"_d{j}" for j in range(i)])
        hist = rows.groupBy(*keys, *[f"_d{j}" for j in range(i + 1)]).agg(
            F.count("*").alias("_cnt"))
        if chosen is None:
            hist = hist.withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys)))
            hist = hist.withColumn("_rank", rank.cast("long")).drop("_n")
        else:
            hist = hist.join(chosen, [*keys] + [f"_d{j}" for j in range(i)])
        picked = _pick(hist, keys, digit)
        if chosen is not None:
            picked = picked.join(chosen.drop("_rank"), keys)
        chosen = picked
    result = (F.col("_d0") * F.lit(_MID) + F.col("_d1") * F.lit(_LOW) + F.col("_d2"))
    return chosen.select(*[F.col("_key")[k].alias(k) for k in user_keys], result.alias(out))


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per key, the value at 0-based position floor((n-1)/2) in ascending order."""
    return order_statistic(df, keys, value, F.floor((F.col("_n") - 1) / 2), out)
