"""Values of whole groups for each of their rows, with large groups spread over tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that a group is dealt to.
PARTS = 64


def with_group_value(rows: DataFrame, key: str, by: str, merge: Callable[[Column], Column],
                     value: str | Column, name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``merge`` of ``value`` over their group, and the groups with this value.

    Rows with the same ``key`` are a group. They are dealt to parts by their column ``by``;
    each part has its own value first, then the group merges those of its parts and hands the
    result back to them. ``merge`` must give the same over parts as over rows: a sum, a
    minimum or a maximum. Rows with a null key are left out.
    """
    value = F.col(value) if isinstance(value, str) else value
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    parts = dealt.groupBy(key, "_part").agg(merge(value).alias("_value"))
    groups = parts.groupBy(key).agg(merge(F.col("_value")).alias(name), F.collect_list("_part").alias("_parts"))
    handed = groups.select(key, name, F.explode("_parts").alias("_part"))
    return dealt.join(handed, [key, "_part"]).drop("_part"), groups.drop("_parts")
