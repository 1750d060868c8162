"""Token ids in files of bit-packed blocks.

Every id takes the bits that the largest id of the vocabulary needs. A file table has one row
for each block: whole documents, about ``BLOCK_IDS`` ids, with the place where each document
ends, so that any document can be read alone. Spark writes and reads the rows as Parquet, on
any storage it reaches, and a lost task's file is written again.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.llm.tokens import END_ID, encoder, vocabulary_path
from eventlane.session import scratch_path
from eventlane.sources.tables import read_table

BLOCK_IDS = 1 << 17
BLOCKS = "shard int, block int, bits int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"


def _overlaps(bits: int) -> list[tuple[int, int, int]]:
    """Eight ids fill ``bits`` bytes: (byte, id, shift) wherever the two overlap; the id is
    shifted right by ``shift`` to meet the byte."""
    return [(byte, i, 8 * byte - i * bits) for byte in range(bits) for i in range(8)
            if i * bits < 8 * byte + 8 and 8 * byte < (i + 1) * bits]


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids in ``bits`` bits each, lowest bit first, in whole groups of eight."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint32)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for byte, i, shift in _overlaps(bits):
        value = groups[:, i] >> np.uint32(shift) if shift >= 0 else groups[:, i] << np.uint32(-shift)
        packed[:, byte] |= value.astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive); only the groups that hold them are read."""
    first = start // 8
    data = np.frombuffer(packed, np.uint8)[first * bits : -(-end // 8) * bits].reshape(-1, bits)
    groups = np.zeros((len(data), 8), np.uint32)
    for byte, i, shift in _overlaps(bits):
        value = data[:, byte].astype(np.uint32)
        groups[:, i] |= value << np.uint32(shift) if shift >= 0 else value >> np.uint32(-shift)
    groups &= np.uint32(2**bits - 1)
    return groups.reshape(-1)[start - 8 * first : end - 8 * first]


def write_token_blocks(documents: DataFrame, path: str, vocabulary: str,
                       block_ids: int = BLOCK_IDS) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids below ``path`` by doc_id.

    Each document ends with id 0. Null and empty texts have that id alone. Documents without
    a doc_id come first; those that repeat one are ordered by their text.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard, block = encoder(vocabulary), TaskContext.get().partitionId(), 0
        bits, end = max(1, (model.vocabulary_size - 1).bit_length()), END_ID.to_bytes(4, "little")
        doc_ids, parts, ends = [], [], [0]

        def row() -> pa.RecordBatch:
            packed = pack_bits(np.frombuffer(b"".join(parts), "<u4"), bits)
            values = [shard, block, bits, ends[-1], doc_ids, ends[1:], packed]
            kinds = [pa.int32()] * 3 + [pa.int64()] + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)],
                ["shard", "block", "bits", "n_ids", "doc_ids", "ends", "packed"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), model.encode_all(batch["text"])):
                parts.append(ids + end)
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(parts[-1]) // 4)
                if ends[-1] >= block_ids:
                    yield row()
                    doc_ids, parts, ends, block = [], [], [0], block + 1
        if parts:
            yield row()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of token blocks back from their packed ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its ids
    as little-endian unsigned 32-bit numbers).
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.array([0, *block["ends"]])
                ids = unpack_bits(block["packed"], block["bits"], 0, int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends) - 1, block["shard"], np.int32)),
                     pa.array(np.full(len(ends) - 1, block["block"], np.int32)),
                     pa.array(block["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(np.diff(ends)),
                     pa.array([crc32(ids[4 * i : 4 * j]) for i, j in zip(ends, ends[1:])], pa.int64())],
                    ["shard", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # ids before each file, then before each block of it: a row for each file in one task
    files = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))
    inside = blocks.select("shard", "block", (F.sum("n_ids").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")).alias("inside"))
    places = inside.join(files, "shard").select(
        "shard", "block", (F.col("inside") + F.col("earlier")).alias("before"))
    # the blocks are read where they lie; only the documents' rows meet the places
    documents = blocks.mapInArrow(
        unpack, "shard int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return documents.join(places, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all ``documents`` as token blocks and read them back."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(read_table(spark, tables, "documents", ["doc_id", "text"]), path,
                       vocabulary_path())
    return read_token_blocks(spark, path)
