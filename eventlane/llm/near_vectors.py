"""Near-duplicate vectors: Euclidean p-stable hashing proposes pairs, exact cosines decide.

Each table hashes a unit vector to its steps along random directions. Vectors that share a
table's bucket are compared in double precision. The more vectors, the more directions a
table has, so that a vector meets few unrelated ones in any table; the number of tables
follows from the share of pairs that may be missed. Equal vectors stand in for each other, and
a pair that shares several tables counts in the first, so links are counted without ever
being listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.buckets import compare_in_blocks, partners
from eventlane.llm.components import connected_components
from eventlane.llm.words import mix
from eventlane.session import materialize
from eventlane.sources.tables import read_table

WIDTH = 2.0  # of a step along a direction
# Unrelated vectors that a vector meets in a table, and pairs with just the least cosine that
# meet in no table, both on average.
STRANGERS, MISSED = 0.05, 0.01
# A bucket's key has its table above so many bits of hash.
TABLE_BITS = 48


def _same_step(cosine: float) -> float:
    """The chance that unit vectors with this cosine fall in one step along a direction."""
    r = WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, least: float) -> tuple[int, int]:
    """The number of tables, and of directions in each, for so many vectors."""
    directions = math.ceil(math.log(max(vectors, 2) / STRANGERS) / -math.log(_same_step(0)))
    return math.ceil(math.log(MISSED) / math.log1p(-_same_step(least) ** directions)), directions


@lru_cache(maxsize=4096)
def _directions(size: int, table: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([size, table])
    return rng.standard_normal((size, count)), rng.uniform(0, WIDTH, count)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and a digest of each; bad vectors have none."""
    for batch in batches:
        rows = []
        for vector in batch["vector"]:
            # scaled first, so that squares neither overflow nor vanish
            x = np.array(vector.as_py() or [], float)  # a null component becomes NaN
            top = np.abs(x).max() if len(x) else 0
            if not 0 < top < np.inf:
                rows.append((None, None))
                continue
            x = x / top
            unit = (x / np.sqrt(x @ x)).tobytes()
            rows.append((unit, blake2b(unit, digest_size=16).digest()))
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], *(pa.array(c, pa.binary()) for c in list(zip(*rows)) or [[]] * 2)],
            ["vec_id", "unit", "same"])


def _hashed(tables: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bucket of each vector in each table."""
        for batch in batches:
            units = batch["unit"].to_pylist()
            sizes = np.array([len(u) // 8 for u in units])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = np.frombuffer(b"".join(units[i] for i in rows)).reshape(len(rows), size)
                keys = np.empty((len(rows), tables), np.uint64)
                for table in range(tables):
                    directions, shift = _directions(int(size), table, count)
                    cells = np.floor((unit @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64)
                    key = np.full(len(rows), size, np.uint64)
                    for cell in cells.T:
                        key = mix(key * np.uint64(31) + cell)
                    keys[:, table] = (key >> np.uint64(64 - TABLE_BITS)) | np.uint64(table << TABLE_BITS)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * tables
                yield pa.RecordBatch.from_arrays(
                    [batch["class"].take(pa.array(rows)),
                     pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())], ["class", "keys"])
    return run


def _by_table(keys: list[np.ndarray], tables: int) -> np.ndarray:
    """A row of keys by table for each vector; where it has none, a number no other row has."""
    out = np.repeat(-1 - np.arange(len(keys))[:, None], tables, axis=1)
    for row, key in zip(out, keys):
        at = key >> TABLE_BITS
        row[at[at < tables]] = key[at < tables]
    return out


def _worth_comparing(units: list[bytes], cuts: np.ndarray, least: float) -> np.ndarray:
    """Begin and end of each piece, without pieces of two vectors that are clearly not near."""
    pieces = np.stack([cuts[:-1], cuts[1:]], axis=1)
    if len({len(u) for u in units}) > 1:
        return pieces
    unit = np.frombuffer(b"".join(units)).reshape(len(units), -1)
    two = np.flatnonzero(pieces[:, 1] - pieces[:, 0] == 2)
    first = pieces[two, 0]
    cosines = np.einsum("ij,ij->i", unit[first], unit[first + 1])
    return np.delete(pieces, two[cosines < least - 1e-9], axis=0)


def _linked(least: float):
    def compare(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch | None:
        ids, copies, block, bucket = (
            batch[c].to_numpy() for c in ("vec_id", "copies", "block", "bucket"))
        units, keys = batch["unit"].to_pylist(), batch["keys"]
        out = []
        for start, end in _worth_comparing(units, cuts, least):
            if end - start < 2 or len({len(u) for u in units[start:end]}) > 1:
                continue
            unit = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
            own, n, key = ids[start:end], copies[start:end], None
            links, group = np.zeros(end - start, np.int64), np.arange(end - start)
            for i, other in partners(block[start:end]):
                near = other[unit[other] @ unit[i] >= least]
                if not len(near):
                    continue
                if key is None:  # of the tables before this one
                    key = _by_table([keys[j].values.to_numpy() for j in range(start, end)],
                                    int(bucket[start]) >> TABLE_BITS)
                near = near[~(key[near] == key[i]).any(axis=1)]
                if len(near):
                    links[i] += n[near].sum()
                    links[near] += n[i]
                    group[np.isin(group, group[near])] = group[i]
            found = np.flatnonzero(links)
            if len(found):  # a link to one member of each group joins the same vectors
                out.append(np.stack([own[found], own[group[found]], links[found]]))
        if not out:
            return None
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)],
                                          ["a", "b", "links"])
    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    ``vectors`` has vec_id and vector (an array of numbers); other columns are ignored.
    Returns for each row vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether it is that vector). Vectors that are
    null, empty or zero, or hold a null or a non-finite component, link with nothing, nor do
    vectors of different lengths. Rows without a vec_id are kept, without links.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("vector").cast("array<double>").alias("vector"))
    units = materialize(rows.mapInArrow(_units, "vec_id long, unit binary, same binary"), "vectors")
    good = units.where("same is not null and vec_id is not null")
    classes = materialize(good.groupBy("same").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("unit").alias("unit")).withColumn(
        "class", F.monotonically_increasing_id()), "classes")
    hashed = materialize(classes.select("class", "unit").mapInArrow(
        _hashed(*table_sizes(classes.count(), least)), "class long, keys array<long>"), "keys")
    banded = hashed.select("class", F.explode("keys").alias("bucket"))
    shared = materialize(banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("class").alias("a"), F.max("class").alias("b")).where("size > 1"), "buckets")
    # most buckets that are shared hold two vectors, which are known already
    pairs = shared.where("size = 2").select(F.explode(F.array("a", "b")).alias("class"), "bucket", "size")
    larger = banded.join(shared.where("size > 2").select("bucket", "size"), "bucket")
    # vectors travel to the buckets that they share, with the keys of these alone
    places = pairs.unionByName(larger).groupBy("class").agg(
        F.collect_list(F.struct("bucket", "size")).alias("places"))
    members = classes.join(places, "class").select(
        F.col("first").alias("vec_id"), "copies", "unit", F.col("places.bucket").alias("keys"),
        F.inline("places"))
    found = materialize(compare_in_blocks(
        members, "vec_id", ["copies", "unit", "keys"], _linked(least),
        "a long, b long, links long"), "links")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    first = good.select("vec_id", "same").join(
        classes.select("same", "first", "copies"), "same")
    groups = connected_components(found.select("a", "b").unionByName(
        first.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))))
    counted = first.join(linked, "first", "left").select(
        F.col("vec_id").alias("id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n")).groupBy("id").agg(
        F.max("n").alias("n"))
    return units.select("vec_id").join(counted, F.col("vec_id") == F.col("id"), "left").join(
        groups, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark, tables: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.9 or more."""
    vectors = read_table(spark, tables, "embeddings", ["vec_id", "embedding"])
    return near_vectors(vectors.withColumnRenamed("embedding", "vector"), 0.9)
