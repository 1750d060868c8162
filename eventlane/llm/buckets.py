"""Comparing the members of hash buckets of any size in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of a bucket that are compared in one piece.
BLOCK = 512
_KEYS = ("bucket", "low", "high")


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of whole pieces with the rows at which the pieces begin and end."""
    held = None
    for last, batch in _marked(batches):
        if batch is not None and batch.num_rows:
            batch = _large(batch)
            held = batch if held is None else pa.concat_batches([held, batch])
        if held is None:
            continue
        key = np.stack([held[c].to_numpy() for c in _KEYS])
        cuts = np.r_[0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, held.num_rows]
        cuts = cuts if last else cuts[:-1]
        if len(cuts) > 1:
            yield held.slice(0, cuts[-1]), cuts
            held = held.slice(cuts[-1]) if cuts[-1] < held.num_rows else None


def _large(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with binary columns that may hold more than 2 GiB when batches are joined."""
    return batch.cast(pa.schema([f.with_type(pa.large_binary()) if pa.types.is_binary(f.type) else f
                                 for f in batch.schema]))


def _marked(batches):
    for batch in batches:
        yield False, batch
    yield True, None


def compare_in_blocks(members: DataFrame, member: str, columns: list[str],
                      compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None],
                      schema: str, across: bool = True) -> DataFrame:
    """Apply ``compare`` to the members of each bucket, at most two blocks at a time.

    ``members`` has ``bucket`` (long), ``size`` (rows of that bucket), the id column ``member``
    and ``columns``. A bucket's rows are dealt to blocks by their id; with ``across`` each pair
    of blocks meets in one piece, otherwise each block is a piece of its own. ``compare`` gets
    a batch of whole pieces, with the columns ``block``, ``member`` and ``columns``, and the
    rows where they begin and end; it returns rows of ``schema`` or None.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = members.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    if across:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
            "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    else:
        rows = rows.select("*", F.col("block").alias("low"), F.col("block").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in _whole_pieces(batches):
            if (found := compare(batch, cuts)) is not None:
                yield found

    return (rows.select(*_KEYS, "block", member, *columns).repartition(*_KEYS)
            .sortWithinPartitions(*_KEYS).mapInArrow(run, schema))


def partners(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a piece with the rows it meets: later ones of its own block, or those of
    the second block. Every pair comes once."""
    sides = np.unique(block)
    right = np.flatnonzero(block == sides[-1])
    for i in np.flatnonzero(block == sides[0]):
        yield i, right[right > i] if len(sides) == 1 else right
