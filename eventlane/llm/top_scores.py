"""Exact search for the vectors with the highest inner products, by global histograms.

Every query is scored against every candidate, block by block, several times. Each time,
blocks count their scores in ``BINS`` equal bins of the range that a query's k-th highest
score lies in; the counts of all blocks together tell its bin, which is the next range.
When the k-th score is known, a last pass lets through what reaches it, and ties go to the
smaller vec_id. Only counts and a few rows of each block and query are ever moved.

Components are whole multiples of 1 / ``STEPS``, so that scores are integers and equal on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.session import materialize
from eventlane.sources.tables import read_table

STEPS = 256
BINS = 1024
# Rows that are scored against each other in one group, and queries scored at a time.
QUERIES, CANDIDATES, AT_ONCE = 1024, 8192, 64
# Scores stay below this size, so that ranges of them fit in 64 bits.
LARGEST = 2.0**61
LOWEST = -(2**63)
# Up to here a double holds every integer.
EXACT = 2**53


def _on_grid(vectors: DataFrame) -> DataFrame:
    """Vectors in whole steps, one row a vec_id, without those that take no part."""
    parts = F.col("vector").cast("array<double>")
    bound = F.floor(F.sqrt(F.lit(LARGEST) / F.size("vector")))
    grid = F.transform(parts, lambda x: F.greatest(-bound, F.least(bound, F.floor(
        F.greatest(F.lit(-1e18), F.least(F.lit(1e18), x * STEPS))))))
    whole = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & whole & (F.size("vector") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), grid.alias("grid"))
    length = F.sqrt(F.aggregate("grid", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return rows.groupBy("vec_id").agg(F.max("grid").alias("grid")).select(
        "vec_id", "grid", F.size("grid").alias("size"), length.alias("length"))


def _column(piece: pa.Table, name: str) -> np.ndarray:
    return piece[name].to_numpy()


def _scored(piece: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """A few queries at a time: their rows, the candidates' ids, all scores, and which count
    (a query isn't its own candidate)."""
    asked = _column(piece, "asked")
    queries, candidates = (piece.filter(pa.array(side)) for side in (asked, ~asked))
    if not queries.num_rows or not candidates.num_rows:
        return
    ids = _column(candidates, "vec_id")
    x, y = (np.concatenate([c.flatten().to_numpy() for c in t["grid"].chunks]).reshape(t.num_rows, -1)
            for t in (queries, candidates))
    if float(abs(x).max()) * float(abs(y).max()) * x.shape[1] < EXACT:
        x, y = x.astype(float), y.astype(float)  # as exact, and much faster
    for i in range(0, len(x), AT_ONCE):
        some = queries.slice(i, AT_ONCE)
        scores = (x[i : i + AT_ONCE] @ y.T).astype(np.int64)
        yield some, ids, scores, _column(some, "vec_id")[:, None] != ids


def _count(piece: pa.Table) -> pa.Table:
    """Scores in each bin of each query's range, from the top down to where a block alone
    has as many as are wanted: the k-th score of all can't lie below."""
    out = [np.empty((3, 0), np.int64)]
    for some, _, scores, valid in _scored(piece):
        low, high, wanted = (_column(some, c)[:, None] for c in ("low", "high", "wanted"))
        row, column = np.nonzero(valid & (scores >= low) & (scores < high))
        width = -((low - high) // BINS)
        bins = (scores[row, column] - low[row, 0]) // np.maximum(width, 1)[row, 0]
        counts = np.bincount(row * BINS + bins, minlength=len(low) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, bins = np.nonzero((counts > 0) & (above < wanted))
        out.append(np.stack([_column(some, "vec_id")[row], bins, counts[row, bins]]))
    return pa.table(dict(zip(("vec_id", "bin", "n"), np.concatenate(out, axis=1))))


def _reach(k: int):
    def reach(piece: pa.Table) -> pa.Table:
        """Up to ``k`` candidates for each query that reach its k-th score."""
        out = [np.empty((3, 0), np.int64)]
        for some, ids, scores, valid in _scored(piece):
            row, column = np.nonzero(valid & (scores >= _column(some, "low")[:, None]))
            order = np.lexsort((ids[column], -scores[row, column], row))
            row, column = row[order], column[order]
            first = np.searchsorted(row, row)
            row, column = (x[np.arange(len(row)) - first < k] for x in (row, column))
            out.append(np.stack([_column(some, "vec_id")[row], ids[column], scores[row, column]]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1))))
    return reach


def _narrower(ranges: DataFrame, counted: DataFrame) -> DataFrame:
    """Each query's range cut down to the bin of its k-th score; all scores where there are
    fewer than k."""
    down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    so_far = counted.groupBy("vec_id", "bin").agg(F.sum("n").alias("n")).withColumn(
        "so_far", F.sum("n").over(down))
    placed = ranges.join(so_far.join(ranges.select("vec_id", "wanted"), "vec_id").where(
        "so_far >= wanted and so_far - n < wanted").select(
        "vec_id", "bin", (F.col("so_far") - F.col("n")).alias("above")), "vec_id", "left")
    width = F.expr(f"(high - low + {BINS - 1}) div {BINS}")
    low = F.coalesce(F.col("low") + F.col("bin") * width, F.lit(LOWEST))
    return placed.select("vec_id", low.alias("low"), F.when(F.col("bin").isNull(), LOWEST).otherwise(
        F.least("high", low + width)).alias("high"), (F.col("wanted") - F.coalesce("above", F.lit(0))).alias("wanted"))


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both have vec_id and vector (an array of numbers); other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score (in steps of 1 / ``STEPS`` squared), ties by
    vec_id; all candidates where there are fewer than ``k``. A query isn't a candidate for
    itself, and only vectors of its length are. Rows without a vec_id take no part, nor do
    vectors that are null, empty or hold a null or non-finite component. Of rows that repeat
    a vec_id the one with the greatest vector counts. Components so large that scores would
    not fit in 64 bits are cut to the largest that do.
    """
    asked = materialize(_on_grid(queries), "queries")
    others = materialize(_on_grid(candidates), "candidates")
    n_asked = asked.count()
    n_others, longest = others.agg(F.count("*"), F.max("length")).first()
    blocks = max(1, ceil(n_asked / QUERIES)), max(1, ceil(n_others / CANDIDATES))

    # by the Cauchy-Schwarz inequality no score is beyond the product of both lengths
    reach = F.ceil(F.col("length") * (longest or 0.0) * (1 + 1e-9)) + 1
    ranges = asked.select("vec_id", (-reach).alias("low"), (reach + 1).alias("high"),
                          F.lit(k).cast("long").alias("wanted"))
    ranges = materialize(ranges, "score-ranges")

    def pieces(ranges: DataFrame):
        sides = []
        for rows, own, other in ((asked.join(ranges, "vec_id"), 0, 1), (others, 1, 0)):
            names = ("query_block", "candidate_block")
            sides.append(rows.drop("length").withColumns({
                "asked": F.lit(own == 0), names[own]: F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int"),
                names[other]: F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))}))
        return sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(
            "query_block", "candidate_block", "size")

    widest = ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1
    while widest > 1:
        counted = pieces(ranges).applyInArrow(_count, "vec_id long, bin long, n long")
        ranges = materialize(_narrower(ranges, counted), "score-ranges")
        widest = ceil(widest / BINS)
    found = pieces(ranges).applyInArrow(_reach(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables: str) -> DataFrame:
    """The five highest scores among ``embeddings`` for every fiftieth vector."""
    vectors = read_table(spark, tables, "embeddings", ["vec_id", "embedding"]).withColumnRenamed(
        "embedding", "vector")
    return top_scores(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
