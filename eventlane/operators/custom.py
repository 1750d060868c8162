"""Caller-supplied functions applied to whole windows (keyed or not)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _groups(pdf: pd.DataFrame, bounds: list[int], frames: bool) -> Iterator[pd.DataFrame | dict[str, list]]:
    """The rows between each two ``bounds``, as DataFrames or as dicts of lists."""
    if frames:
        for start, end in zip(bounds, bounds[1:]):
            yield pdf.iloc[start:end].reset_index(drop=True)
        return
    columns = {name: pdf[name].tolist() for name in pdf.columns}
    for start, end in zip(bounds, bounds[1:]):
        yield {name: values[start:end] for name, values in columns.items()}


def _per_group(fn: Callable, group_cols: list[str], frames: bool):
    """Run ``fn`` on each group of a partition sorted by ``group_cols``.

    Arrow batches may cut a group in two; the last (possibly incomplete) group of
    a batch is carried into the next one, so each group reaches ``fn`` whole while
    memory holds one batch and one group.
    """
    def emit(results: list) -> Iterator[pd.DataFrame]:
        frames = [r for r in results if isinstance(r, pd.DataFrame)]
        rows = [row for r in results if not isinstance(r, pd.DataFrame)
                for row in ([r] if isinstance(r, dict) else r)]
        if rows:
            frames.append(pd.DataFrame(rows))
        if frames:
            yield pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            ids = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist()]
            yield from emit([fn(group) for group in _groups(pdf, bounds, frames)])
            carry = pdf.iloc[bounds[-1]:]
        if carry is not None:
            yield from emit([fn(group) for group in _groups(carry, [0, len(carry)], frames)])
    return run


def apply_per_window(df: DataFrame, time_col: str, size: str,
                     fn: Callable, schema: str, keys: Sequence[str] = (),
                     frames: bool = True) -> DataFrame:
    """Group rows by ``keys`` and the tumbling window of ``time_col`` and call ``fn`` once
    per group with all its rows (plus ``window_start``/``window_end``) as a pandas
    DataFrame; whatever it returns (a DataFrame, one row as a dict, or a list of
    dicts) is emitted. Without ``frames`` it gets a dict of one list per column instead:
    for windows of a few rows, making a DataFrame takes far longer than most functions.

    Rows are hash-partitioned by group and sorted within partitions, then many
    small windows travel to Python in each Arrow batch. One group is one window of
    one key, so its size is bounded by the arrival rate over ``size``.
    """
    w = F.window(time_col, size)
    group_cols = [*keys, "window_start", "window_end"]
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    ordered = framed.repartition(*keys, "window_start").sortWithinPartitions(*group_cols)
    return ordered.mapInPandas(_per_group(fn, group_cols, frames), schema)
