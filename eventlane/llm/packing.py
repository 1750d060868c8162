"""Packing tokenised documents into training sequences by bounded-space online best fit.

Each task fills the sequences of its own rows. It keeps a fixed number of open bins; a
piece goes to the fullest bin that still holds it, found in a bitset keyed by free space.
When all bins are open and none fits, the fullest closes and a new one opens.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.tokens import END_ID, encoder, vocabulary_path
from eventlane.sources.tables import read_table

LENGTH = 2048
OPEN_BINS = 4096
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
          "offset long")


class BestFit:
    """Places pieces in bins of ``capacity``; a bin is (number, free space)."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
        self.present = 0  # bit f is set when a bin with f free exists
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        bins = self.free[free]
        number = bins.pop()
        if not bins:
            self.present &= ~(1 << free)
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and its offset there."""
        fitting = self.present >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.open_bins:
                self._take((self.present & -self.present).bit_length() - 1)
                self.open -= 1
            number, free = self.opened, self.capacity
            self.opened += 1
            self.open += 1
        left = free - length
        if left:
            self.free[left].append(number)
            self.present |= 1 << left
        else:
            self.open -= 1
        return number, self.capacity - free


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole ones, after a first that may be shorter."""
    start, size = 0, length % capacity or min(length, capacity)
    while start < length:
        yield start, size
        start, size = start + size, capacity


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = LENGTH,
                   open_bins: int = OPEN_BINS) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), sequence_id
    and offset (where it begins in that sequence). Each document ends with id 0, so an empty or
    null text is one token. Only documents longer than ``capacity`` are cut. Rows are packed as
    they come, repeated and null doc_ids included.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, bins = encoder(vocabulary), BestFit(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), model.encode_all(batch["text"])):
                ids += end
                for i, (start, size) in enumerate(cut(len(ids) // 4, capacity)):
                    number, offset = bins.place(size)
                    rows.append((doc_id, i, start, size, crc32(ids[4 * start : 4 * (start + size)]),
                                 first + number, offset))
            if rows:
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text")).mapInArrow(pack, PIECES)


def packed_documents(spark, tables: str) -> DataFrame:
    """All ``documents`` in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables, "documents", ["doc_id", "text"]),
                          vocabulary_path())
