"""Columns that are computed once for each row, whatever reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with its columns ``names`` fixed.

    Filters move below plain projections, where every mention of a column computes it again.
    They don't move below the one-row array that is opened here.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names)))).select(*df.columns)
