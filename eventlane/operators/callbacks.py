"""Caller-supplied Python logic as Arrow-batched pandas functions.

Column expressions are the fast path; these helpers exist for logic that only a
Python function can express. Each moves rows to Python in Arrow batches, never
one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_values(col: Column | str, fn: Callable, return_type: str) -> Column:
    """A scalar function applied element-wise to a column (vectorized over each batch)."""
    c = F.col(col) if isinstance(col, str) else col

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn)
    return apply(c)


def keep_where(df: DataFrame, col: str, predicate: Callable[[object], bool]) -> DataFrame:
    """Rows whose ``col`` satisfies a Python predicate; a null answer drops the row."""
    return df.where(F.coalesce(map_values(col, predicate, "boolean"), F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Zero or more output rows (dicts matching ``schema``) per input row."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=names)
    return df.mapInPandas(run, schema)


def reduce_by(df: DataFrame, key: str, value: str, fn: Callable, value_type: str,
              out: str = "value") -> DataFrame:
    """Grouped reduce with a caller's associative binary function.

    Each Arrow batch first reduces its own rows per key (map-side combine); the
    partials, at most one per key and batch, are then merged per key. Values stay
    Python objects, so 64-bit integers next to nulls keep all digits. Null values
    are skipped; a key whose values are all null reduces to null.
    """
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {out} {value_type}"
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def reduced(keys: list, values: list) -> dict:
        acc: dict = {}
        for k, v in zip(keys, values):
            known = acc.get(k)
            acc[k] = known if v is None else v if known is None else fn(known, v)
        return acc

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            acc = reduced(batch[key].to_pylist(), batch[value].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip((acc, acc.values()), kinds.types)], kinds.names)

    def merge(rows: pa.Table) -> pa.Table:
        acc = reduced(rows[key].to_pylist(), rows[out].to_pylist())
        return pa.table([pa.array(list(c), t) for c, t in zip((acc, acc.values()), kinds.types)], kinds.names)

    partials = df.select(key, value).mapInArrow(partial, schema)
    return partials.groupBy(key).applyInArrow(merge, schema)


# Keys that a task merges entries of before it hands them on.
OPEN_KEYS = 100_000


def merge_entries(df: DataFrame, split: Callable[[dict], list[tuple]], rewrite: Callable[[tuple], tuple],
                  reject: Callable[[tuple], bool], merge: Callable[[tuple, tuple], tuple],
                  schema: str) -> DataFrame:
    """One entry per key, from four functions of the caller.

    ``split`` turns a row (a dict) into entries, tuples of ``schema`` that begin with their key;
    ``rewrite`` changes an entry, ``reject`` drops it, and ``merge`` makes one of two entries
    with the same key. It must be associative and commutative. Values stay Python objects.
    Tasks merge before the shuffle, for at most ``OPEN_KEYS`` keys at a time, and after it
    along sorted keys, so neither a frequent key nor many keys fill a task's memory.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def rows(entries) -> pa.RecordBatch:
        columns = list(zip(*entries)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.types)], kinds.names)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_entries: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                for entry in map(rewrite, split(row)):
                    if not reject(entry):
                        known = open_entries.get(entry[0])
                        open_entries[entry[0]] = entry if known is None else merge(known, entry)
            if len(open_entries) > OPEN_KEYS:
                yield rows(open_entries.values())
                open_entries = {}
        yield rows(open_entries.values())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None and last[0] == entry[0]:
                    last = merge(last, entry)
                else:
                    done += [last] if last is not None else []
                    last = entry
            yield rows(done)
        yield rows([last] if last is not None else [])

    key = kinds.names[0]
    return (df.mapInArrow(partial, schema).repartition(key).sortWithinPartitions(key)
            .mapInArrow(whole, schema))
