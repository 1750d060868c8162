"""Delimited text output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited(df: DataFrame, columns: list[str], sep: str = "\t") -> Column:
    """One text line per row: the columns' text joined by ``sep`` (which may be empty).

    An empty separator writes ``("java", 2)`` as ``java2``; such lines cannot be
    split back, which is accepted for output meant for reading by eye.
    """
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])


def write_text(df: DataFrame, path: str, columns: list[str], sep: str = "\t",
               mode: str = "errorifexists") -> None:
    """Write rows as delimited text lines to the folder ``path``, a part file for each task."""
    out = df.select(delimited(df, columns, sep).alias("value"))
    out.write.mode(mode).text(path)
