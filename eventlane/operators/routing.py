"""Explicit routing of rows to partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, partitions: int, target: Column) -> DataFrame:
    """Place each row physically in partition ``target`` (0 .. partitions-1).

    ``repartitionById`` uses the value as the partition number directly; hashing
    it (``repartition(n, col)``) could put both parities in one partition.
    """
    return df.repartitionById(partitions, target.cast("int"))


def parity(value: Column) -> Column:
    """value modulo 2 with a non-negative result: negative odd values give 1."""
    return F.pmod(value, F.lit(2)).cast("int")


def route_by_parity(df: DataFrame, value_col: str) -> DataFrame:
    """Even values to partition 0, odd values to partition 1, tagged with the
    partition that physically holds each row."""
    routed = route(df, 2, parity(F.col(value_col)))
    return routed.select(F.col(value_col).alias("value"),
                         F.spark_partition_id().alias("partition"))
