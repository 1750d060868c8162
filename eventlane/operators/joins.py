"""Joins against derived lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is replicated to every task. Above it the join
# falls back to a shuffle join, where adaptive execution can still split skew.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is bounded.

    ``rows`` is the small side's known row count; otherwise it is counted, an
    action over the small side only (the big side is not touched).
    """
    rows = small.count() if rows is None else rows
    side = F.broadcast(small) if rows <= row_limit else small
    return big.join(side, on, how)
