"""Near-duplicate documents: MinHash bands propose pairs, signatures prune them in batches
by posterior probability, and the full shingle sets confirm the rest.

Texts with equal shingle sets are put together first and stand in for each other. Then
buckets of the bands are compared in three passes, each over fewer documents:

1. every document with the first one of its block of the bucket: most copies link here;
2. documents of a bucket that are not yet linked, each with its likeliest partner in another
   component;
3. all remaining pairs of different components, where the full shingle sets come along. Pairs
   are confirmed there and then, and those whose components the piece has joined already are
   left out.

No pass returns more pairs than a few for each document it compares, so a group of thousands
of copies costs a link for each, not for each pair, while no two components that a link joins
stay apart. A pair that shares several buckets is compared in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.buckets import compare_in_blocks, partners
from eventlane.llm.components import connected_components
from eventlane.llm.words import mix, shingle_hashes, word_hashes
from eventlane.session import materialize
from eventlane.sources.tables import read_table

BANDS, BAND_SIZE = 28, 6
SIGNATURE = BANDS * BAND_SIZE
# Signature values compared before each pruning.
BATCHES = (24, 56, 96, SIGNATURE)
# Chance to prune a pair that is as alike as asked for.
MISS = 1e-5

_RNG = np.random.default_rng(4)
_FLIP = _RNG.integers(0, 2**32, (SIGNATURE, 1), dtype=np.uint32)
_SPREAD = _RNG.integers(0, 2**32, (SIGNATURE, 1), dtype=np.uint32) | np.uint32(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(out, ((values[i : i + 1024] ^ _FLIP) * _SPREAD).min(axis=1), out=out)
    return out


def least_matches(compared: int, percent: int, miss: float = MISS) -> int:
    """Fewest equal values of ``compared`` with which a pair may still be ``percent`` alike.

    With a uniform prior, P(likeness >= t | m of n equal) = P(Binomial(n + 1, t) <= m).
    """
    t, below = percent / 100, 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


SIGNED = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _signed(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = np.unique(shingle_hashes(word_hashes((text.as_py() or "").encode()), words))
                if not len(found):
                    rows.append((doc_id.as_py(), 0, None, None, None, None))
                    continue
                signature = _signature(found)
                keys = np.zeros(BANDS, np.uint64) + band_no
                for part in signature.reshape(BANDS, BAND_SIZE).T:
                    keys = mix(keys * np.uint64(31) + part)
                both = np.array([found.sum(), mix(found ^ np.uint64(77)).sum()]).view(np.int64)
                rows.append((doc_id.as_py(), len(found), int(both[0]), int(both[1]),
                             keys.view(np.int64), signature.tobytes()))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return sign


STAR, BEST, ALL = "star", "best", "all"


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two whole shingle sets are ``percent`` alike."""
    few, many = sorted((len(x), len(y)))
    if 100 * few < percent * many:
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (few + many - shared)


def _joining(a: np.ndarray, b: np.ndarray, own: np.ndarray, sets: list, percent: int) -> list[int]:
    """Which of the pairs (a, b) are links that join components not joined by earlier ones."""
    joined: dict[int, int] = {}

    def component(x: int) -> int:
        while (up := joined.get(x, x)) != x:
            joined[x] = x = joined.get(up, up)
        return x

    found = []
    for k, (i, j, x, y) in enumerate(zip(a.tolist(), b.tolist(), own[a].tolist(), own[b].tolist())):
        x, y = component(x), component(y)
        if x != y and _alike(np.frombuffer(sets[i], np.uint64), np.frombuffer(sets[j], np.uint64), percent):
            joined[x] = y
            found.append(k)
    return found


def _compare(percent: int, way: str):
    """Pairs of different components (``own``) of a piece that may be ``percent`` alike; in the
    last pass, those that are and that join all components with a link between them."""
    floors = [least_matches(n, percent) for n in BATCHES]

    def pairs(ids, own, block, band, sign, sets) -> np.ndarray:
        if way == STAR:
            a = np.flatnonzero(own != own[np.argmin(ids)])
            b, equal, done = np.full(len(a), np.argmin(ids)), np.zeros(len(a), np.int64), 0
        else:
            found, done = [], BATCHES[0]
            for i, other in partners(block):  # one row at a time: memory stays small
                other = other[own[other] != own[i]]
                equal = (sign[other, :done] == sign[i, :done]).sum(axis=1)
                near = equal >= floors[0]
                found.append(np.stack([np.full(near.sum(), i), other[near], equal[near]]))
            a, b, equal = np.concatenate(found, axis=1)
        for n, floor in zip(BATCHES, floors):
            if n > done:
                equal = equal + (sign[a, done:n] == sign[b, done:n]).sum(axis=1)
                a, b, equal, done = a[equal >= floor], b[equal >= floor], equal[equal >= floor], n
        if way != STAR and len(a):
            first = np.concatenate([
                (sign[x] == sign[y]).reshape(-1, BANDS, BAND_SIZE).all(axis=2).argmax(axis=1) == band[0]
                for x, y in zip(np.array_split(a, len(a) // 4096 + 1), np.array_split(b, len(a) // 4096 + 1))])
            a, b, equal = a[first], b[first], equal[first]
        if way == BEST and len(a):  # each document with its likeliest partner
            a, b, equal = np.r_[a, b], np.r_[b, a], np.r_[equal, equal]
            order = np.lexsort((ids[b], -equal, a))
            a, b = a[order], b[order]
            first = np.r_[True, a[1:] != a[:-1]]
            a, b = a[first], b[first]
        if way == ALL and len(a):
            order = np.argsort(-equal, kind="stable")  # likely links first: they spare the others
            a, b = a[order], b[order]
            joining = _joining(a, b, own, sets, percent)
            a, b = a[joining], b[joining]
        return np.stack([np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b])])

    def compare(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch | None:
        ids, own, block, band = (batch[c].to_numpy() for c in ("doc_id", "own", "block", "band"))
        sign = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        sets = batch["shingles"].to_pylist()
        found = [pairs(*(x[i:j] for x in (ids, own, block, band, sign, sets)))
                 for i, j in zip(cuts, cuts[1:]) if j - i > 1]
        if not found:
            return None
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return compare


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                    for pair in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(
        confirm, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are ``percent`` alike or more.

    Returns for each row of ``documents`` (doc_id, text; other columns are ignored) its
    doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept
    (whether it is that document). Texts that are null, empty or blank have no shingles and
    link with nothing; shorter texts than a shingle count as one. Rows that repeat a doc_id
    are one node with the links of each. Rows without a doc_id link with nothing and are
    kept, with a null component.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(shingle_hashes(word_hashes((t.as_py() or "").encode()), words))
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.sum() for x in found], pa.uint64()).view(pa.int64()),
                 pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "set_a", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    signed = materialize(texts.mapInArrow(_signed(words), SIGNED), "signatures")
    present = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(present.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first")), "classes")
    copies = present.select("doc_id", "set_a", "set_b").join(
        classes.select("set_a", "set_b", "first"), ["set_a", "set_b"]).where(
        "doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    banded = present.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id",
                          "left_semi").select("doc_id", "set_a", F.posexplode("bands").alias("band", "bucket"))
    banded = materialize(banded.distinct(), "bands")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "bucket"), "members")
    nodes = members.select("doc_id").distinct()
    # rows that repeat a doc_id with another text are told apart by the sum of its hashes
    text = ["doc_id", "set_a"]
    sets = materialize(texts.join(nodes, "doc_id", "left_semi").mapInArrow(
        shingles, "doc_id long, set_a long, shingles binary"), "shingles")
    signs = present.select(*text, "signature").join(nodes, "doc_id", "left_semi")
    signs = materialize(signs.dropDuplicates(text), "member-signatures")

    own = members.withColumn("own", F.col("doc_id"))
    links = copies
    for way in (STAR, BEST, ALL):
        rows = own.join(signs, text)
        if way == ALL:
            rows = rows.join(sets.dropDuplicates(text), text)
        else:
            rows = rows.withColumn("shingles", F.lit(None).cast("binary"))
        pairs = compare_in_blocks(
            rows, "doc_id", ["own", "band", "signature", "shingles"], _compare(percent, way),
            "a long, b long", across=way != STAR).distinct()
        links = materialize(links.unionByName(
            pairs if way == ALL else _confirmed(pairs, sets, percent)), "links")
        groups = connected_components(links)
        if way != ALL:
            own = members.join(groups, members["doc_id"] == groups["node"], "left").select(
                "bucket", "band", *text, F.coalesce("component", "doc_id").alias("own"), "size")
            mixed = own.groupBy("bucket").agg(F.min("own").alias("x"), F.max("own").alias("y")).where(
                "x <> y").select("bucket")
            own = materialize(own.join(mixed, "bucket", "left_semi"), "members")
    return signed.select("doc_id", "n_shingles").join(
        groups, signed["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark, tables: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]), 3, 85)
