"""The prefix trie of conversations: which openings they share, and what sharing saves.

Each node is a distinct sequence of first turns. Conversations are range-partitioned by
their first turns and cut into pieces of bounded size. A piece is a matrix with a row for
each conversation and a column for each depth, holding the ids of turns, padded with 0. It is
sorted by its columns; where a column, or one before it, changes from row to row, a node
starts, and one ``reduceat`` sums up all nodes of the piece. Nodes that may go on in another
piece, those on the first turns of its first and last row, are put together afterwards.

A node is named by its smallest conversation, its owner. A conversation owns its nodes from
some depth on. With that depth known from a first pass, whatever is to be summed over a
subtree is a sum over conversations, which a second pass makes in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import mix
from eventlane.operators.joins import join_small
from eventlane.session import materialize

# First turns that conversations are range-partitioned by.
LEADING = 4
# Cells of a matrix, at most; a longer conversation is a matrix of its own.
CELLS = 1 << 20
# Larger than any depth or conversation.
NEVER = 2**63 - 1
# Ids of conversations are put together in ranges of so many before they are hashed.
TOGETHER = 4096

SUMS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
NODE = ("open boolean, depth long, key_a long, key_b long, parent_a long, parent_b long, "
        "conv_id long, first_end long, parent long, " + ", ".join(f"{c} long" for c in SUMS))
_NAMES = [c.split()[0] for c in NODE.split(", ")]


def _conversations(turns: DataFrame) -> DataFrame:
    """A row for each conversation: two hashes and the length of every turn, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).alias("size")))
    return turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", *[F.col(f"turns.{c}").alias(c) for c in ("a", "b", "size")])


def _pieces(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Rows whose padded matrix has at most ``most`` cells, or one long row."""
    start = 0
    while start < len(lengths):
        cells = np.maximum.accumulate(lengths[start:]) * np.arange(1, len(lengths) - start + 1)
        end = start + max(1, int(np.searchsorted(cells, most, "right")))
        yield slice(start, end)
        start = end


def _nodes(conv: np.ndarray, owned: np.ndarray, leaf: np.ndarray, lengths: np.ndarray,
           a: np.ndarray, b: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """All nodes of a piece; ``a``, ``b`` and ``size`` hold the turns of all rows in a line."""
    n, width = len(conv), int(lengths.max()) + 1
    inside = np.arange(1, width) <= lengths[:, None]

    def padded(values: np.ndarray, kind) -> np.ndarray:
        out = np.zeros((n, width), kind)
        out[:, 1:][inside] = values
        return out

    # a turn's id is its rank among the turns of the piece; the root is turn 1 of all rows
    order = np.lexsort((b, a))
    ids = np.empty(len(a), np.int32)
    ids[order] = np.cumsum(np.r_[True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)][: len(a)])
    turns = padded(ids, np.int32)
    turns[:, 0] = 1
    place = np.arange(width, dtype=np.uint64) * np.uint64(2)
    keys = [np.cumsum(padded(mix(x.view(np.uint64)), np.uint64) * (mix(place + np.uint64(i)) | np.uint64(1)),
                      axis=1).view(np.int64) for i, x in enumerate((a, b))]
    edges = turns[[0, -1], : LEADING + 1]

    rows = np.lexsort(turns.T[::-1])
    turns, conv, owned, leaf, lengths = (x[rows] for x in (turns, conv, owned, leaf, lengths))
    first = np.ones((n, width), bool)
    first[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    start = np.flatnonzero(first.T)
    depth, row = np.divmod(start, n)

    depths = np.arange(width)
    left = padded(size, np.int64)[rows][:, ::-1].cumsum(axis=1)[:, ::-1]  # from this depth on
    unowned = left - np.take_along_axis(np.c_[left, np.zeros(n, np.int64)],
                                        np.minimum(owned, width)[:, None], axis=1)
    deeper = (owned[:, None] <= depths + 1) & (lengths[:, None] > depths)
    sums = [np.add.reduceat(np.broadcast_to(x, (n, width)).T.ravel(), start) for x in (
        np.ones((n, 1), np.int64), (lengths[:, None] == depths).astype(np.int64),
        deeper.astype(np.int64), leaf[:, None], np.maximum(unowned, 0))]
    ending = np.where(lengths[:, None] == depths, conv[:, None], NEVER)
    least, first_end = (np.minimum.reduceat(np.broadcast_to(x, (n, width)).T.ravel(), start)
                        for x in (conv[:, None], ending))

    node = (np.cumsum(first.T.ravel()) - 1).reshape(width, n)
    above = np.maximum(depth - 1, 0)
    parent = node[above, row]
    shared = np.zeros((n, min(width, LEADING + 1)), bool)
    for edge in edges:
        shared |= np.logical_and.accumulate(turns[:, : LEADING + 1] == edge, axis=1)
    open_ = shared[row, np.minimum(depth, shared.shape[1] - 1)]
    key_a, key_b = (k[rows] for k in keys)
    out = [open_, depth, key_a[row, depth], key_b[row, depth], key_a[row, above], key_b[row, above],
           least, first_end, least[parent], *sums]
    real = turns[row, depth] > 0
    return [x[real] for x in out]


def _in_pieces(cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["a"].value_lengths().to_numpy().astype(np.int64)
            for rows in _pieces(lengths + 1, cells):
                part = batch.slice(rows.start, rows.stop - rows.start)
                found = _nodes(*(part[c].to_numpy() for c in ("conv_id", "owned", "leaf")), lengths[rows],
                               *(part[c].flatten().to_numpy() for c in ("a", "b", "size")))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], _NAMES)
    return run


def _all_nodes(conversations: DataFrame, name: str, cells: int) -> DataFrame:
    """One row for each node, open ones put together from all their pieces."""
    nodes = materialize(conversations.withColumn("lead", F.slice("a", 1, LEADING)).repartitionByRange(
        "lead", "conv_id").sortWithinPartitions("lead", "conv_id").select(
        "conv_id", "owned", "leaf", "a", "b", "size").mapInArrow(_in_pieces(cells), NODE), name)
    whole = nodes.where("open").groupBy("depth", "key_a", "key_b").agg(
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.min("conv_id").alias("conv_id"), F.min("first_end").alias("first_end"), *[F.sum(c).alias(c) for c in SUMS]).withColumn("open", F.lit(True))
    return nodes.where("not open").unionByName(whole, allowMissingColumns=True)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each end, whose rows follow one another in order."""
    current, digest, out = None, None, []
    for batch in batches:
        for a, b, depth, first, ids in zip(*(batch[c].to_pylist() for c in (
                "end_a", "end_b", "depth", "first", "ids"))):
            if current and current[0] == (a, b, depth):
                digest.update(b"," + ids.encode())
                continue
            if current:
                out.append((current[1], digest.hexdigest()))
            current, digest = ((a, b, depth), first), sha256(ids.encode())
        yield _digests(out)
        out = []
    if current:
        yield _digests([(current[1], digest.hexdigest())])


def _digests(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string()))],
                                      ["first", "ends_sha256"])


def _endings(conversations: DataFrame) -> DataFrame:
    """The smallest of the conversations that end at a node, with a hash of all their ids."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    parts = conversations.groupBy(
        F.xxhash64("a").alias("end_a"), F.xxhash64("b").alias("end_b"), F.size("a").cast("long").alias("depth"),
        F.floor(F.col("conv_id") / TOGETHER).alias("part")).agg(F.min("conv_id").alias("first"), ids.alias("ids"))
    return parts.repartition("end_a", "end_b", "depth").sortWithinPartitions(
        "end_a", "end_b", "depth", "first").drop("part").mapInArrow(
        _hashed, "first long, ends_sha256 string")


def prefix_trie(turns: DataFrame, cells: int = CELLS) -> DataFrame:
    """The trie of conversations given by their ``turns``: conv_id, turn, role and text.

    Returns a row for each distinct sequence of first turns, the empty one (the root)
    included: conv_id (the smallest conversation that starts with it), depth (its number of
    turns), parent_conv_id (the parent's conv_id, null for the root), n_convs (conversations
    that start with it), n_ends (those that end with it), n_children, n_leaves (nodes without
    children in its subtree, itself included), saved_tokens (code points of turns in its
    subtree that need not be read again because an earlier conversation shares them) and
    ends_sha256 (of the ids of conversations that end with it, in order, joined by commas).

    Turns are compared by role and text, ordered by turn (null first), then by a hash where
    turns repeat. A null role or text counts as empty; a row with neither is no turn, and
    a conversation of such rows alone has none. Rows without a conv_id are left out; other
    columns are ignored. Without conversations there is no node. A conversation takes about
    20 bytes a turn in a task's memory.
    """
    rows = materialize(_conversations(turns), "conversations")
    first = _all_nodes(rows.withColumns({"owned": F.lit(NEVER), "leaf": F.lit(0).cast("long")}), "openings", cells)
    owners = first.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min("depth").alias("owned"), F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaf"))
    known = rows.join(owners, F.col("conv_id") == F.col("owner"), "left").drop("owner").fillna(
        {"owned": NEVER, "leaf": 0})
    nodes = materialize(_all_nodes(known, "nodes", cells), "trie")
    parents = materialize(nodes.where("open and n_convs > 1").select(
        (F.col("depth") + 1).alias("below"), F.col("key_a").alias("of_a"), F.col("key_b").alias("of_b"),
        F.col("conv_id").alias("shared_parent")), "parents")
    joined = join_small(nodes, parents, (F.col("depth") == F.col("below")) & (F.col("parent_a") == F.col("of_a"))
                        & (F.col("parent_b") == F.col("of_b")))
    # a parent with one conversation is that conversation's own
    parent = F.when(F.col("depth") > 0, F.coalesce("shared_parent", "parent", "conv_id"))
    ends = _endings(rows)
    return joined.join(ends, F.col("first_end") == F.col("first"), "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), *SUMS,
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
