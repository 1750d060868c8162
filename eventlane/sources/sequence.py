"""A streaming source that counts 1, 2, 3, … in several parts at the same time.

Offsets are the last number counted, so a restarted stream goes on where its checkpoint ends.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Numbers in one Arrow batch.
ROWS = 1 << 16


class Range(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class SequenceReader(DataSourceStreamReader):
    """Counts to ``end``; with ``per_second`` only as far as the clock says since ``since``."""

    def __init__(self, options: dict):
        self.end, self.parts = int(options["end"]), int(options.get("parts", "4"))
        self.per_second = float(options.get("per_second", "0"))
        self.since = float(options.get("since", "0"))

    def initialOffset(self) -> dict:
        return {"last": 0}

    def latestOffset(self) -> dict:
        due = int((time.time() - self.since) * self.per_second) if self.per_second else self.end
        return {"last": min(self.end, max(0, due))}

    def partitions(self, start: dict, end: dict) -> list[Range]:
        first, n = start["last"], max(0, end["last"] - start["last"])
        cuts = [first + n * i // self.parts for i in range(self.parts + 1)]
        return [Range(a + 1, b) for a, b in zip(cuts, cuts[1:]) if b > a]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        for first in range(partition.first, partition.last + 1, ROWS):
            values = range(first, min(first + ROWS, partition.last + 1))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64())], ["value"])

    def commit(self, end: dict) -> None:
        pass


class SequenceSource(DataSource):
    """``spark.readStream.format("sequence").option("end", n).option("parts", 4)``."""

    @classmethod
    def name(cls) -> str:
        return "sequence"

    def schema(self) -> str:
        return "value long"

    def streamReader(self, schema) -> SequenceReader:
        return SequenceReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SequenceSource)
