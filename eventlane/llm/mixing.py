"""Mixing sources to target weights by capped water-filling.

Sources share a number of words by weight. None may give more than ``epochs`` times its
own words; what a source can't give goes to the others by weight, until no target is above
its limit. Whole repetitions of a source take every document; the rest is filled with
documents in a seeded order, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.session import materialize
from eventlane.sources.tables import read_table

EPOCHS = 3
WEIGHTS = (5, 2, 1)
SEED = 5
# Parts of a source's seeded order; only the part where its target is reached is sorted.
PARTS = 4096

_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs without ASCII white space in a text; none in a null text."""
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, "[ \\x09-\\x0D]+"))).otherwise(0).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, spacing kept."""
    parts = F.regexp_extract_all(text, F.lit("[ \\x09-\\x0D]*[^ \\x09-\\x0D]+"), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")


def water_filling(sources: DataFrame, total: Column, epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): its share of ``total`` by weight,
    at most ``epochs`` times its size.

    Sources reach their limits in the order of limit over weight, so one pass in that order
    finds which do: those whose fair share of what the earlier ones leave is above the limit.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), "weight", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ready = sources.withColumn("limit", F.col("source_size") * F.lit(float(epochs))).select(
        "*", ((total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              / F.sum("weight").over(rest)).alias("level"))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    # the first source below its limit sets the level for all after it
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ready.withColumn("level", level).withColumn("target", F.coalesce(
        F.least("limit", F.col("level") * F.col("weight")), "limit")).drop("limit", "level")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                epochs: float = EPOCHS, seed: int = SEED) -> DataFrame:
    """What a mix takes of each of ``documents`` (doc_id, source, size and any others).

    The sources, in code point order with null last, have ``weights`` in turn and share the
    words (``size``) of all documents. Returns a row for each document: ``document`` (all its
    columns), source_size, target (of its source), repeats (whole repetitions) and extra (words
    of a last repetition, from the start of the text). The same rows and seed give the same
    mix. Null sizes count as 0; documents without words are taken 0 times.
    """
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    part = F.shiftrightunsigned("draw", 65 - PARTS.bit_length())
    drawn = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.col("source").cast("string").alias("source"), size.alias("words"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), size).alias("draw")).withColumn("part", part)
    parts = drawn.groupBy("source", "part").agg(F.sum("words").alias("part_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size")).select(
        "*", weight.alias("weight"), F.sum("source_size").over(Window.partitionBy()).alias("total"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = water_filling(sources, F.col("total"), epochs).select(
        "source", "source_size", "target", repeats.alias("repeats"),
        F.round(F.col("target") - repeats * F.col("source_size")).cast("long").alias("rest"))

    # the part of each source's order in which the last repetition ends, and the words before it
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    ends = parts.select(F.col("source").alias("name"), "part", before.alias("before"), "part_size").join(
        sources, F.col("name").eqNullSafe(F.col("source"))).where(
        "before < rest and rest <= before + part_size").select(
        "name", F.col("part").alias("last_part"), "before")
    plan = materialize(sources.join(ends, F.col("name").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("name"), "source_size", "target", "repeats", "rest",
        F.coalesce("last_part", F.lit(-1)).alias("last_part"), "before"), "mix")

    joined = drawn.join(plan, F.col("source").eqNullSafe(F.col("name")))
    columns = ["document", "source_size", "target", "repeats"]
    whole = joined.where("part <> last_part").select(
        *columns, F.when(F.col("part") < F.col("last_part"), F.col("words")).otherwise(0).alias("extra"))
    so_far = F.sum("words").over(Window.partitionBy("name").orderBy("draw", "words").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("words")
    partly = joined.where("part = last_part").withColumn("so_far", so_far).select(
        *columns, F.greatest(F.lit(0), F.least("words", F.col("rest") - F.col("before") - F.col("so_far")))
        .alias("extra"))
    return whole.unionByName(partly)


def mixed_documents(spark, tables: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes of each."""
    sized = materialize(read_table(spark, tables, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_sources(sized).select(
        "document.doc_id", "document.size", "source_size", "target",
        (F.col("repeats") * F.col("document.size") + F.col("extra")).alias("taken"))
