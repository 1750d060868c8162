"""Dropping lines that recur across documents, by a tree of line templates.

The tree has a fixed depth: lines first part by their number of words, then by their
``LEADING`` first words, with runs of digits made alike. Only leaves that many documents
reach go on. In such a leaf, a word that few of its lines have in its place is a variable
field, and lines that agree in all other places are one template. Templates that recur in
``RECURRING`` documents are dropped.

Exact and near copies of a document count once: their lines recur too, but copies are for
deduplication of documents to settle; here they would lose all their text. A document is a
copy when little of a sample of its word sequences is its own, that is, stands in no
document before it (by hash of the text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.spread import with_group_value
from eventlane.session import materialize
from eventlane.sources.tables import read_table

LEADING = 3
RECURRING = 4
# A word is fixed when at least this many different lines of the leaf, or this share of them,
# have it in its place; a template has fixed words in at least so large a part.
FIXED_LINES, FIXED_SHARE, FIXED_PART = 4, 0.5, 0.6
# So many word sequences are sampled of a document; a copy has less than this part of them
# for its own.
SAMPLED, OWN_PART = 64, 1 / 2
# Texts with more characters a word are written without spaces: characters count as words.
LONG_WORDS = 16


def _masked(line: Column) -> Column:
    """The line without outer blanks, its runs of digits made alike."""
    return F.regexp_replace(F.btrim(line, F.lit(" \t\r")), "[0-9]+", "#")


def _leaf(masked: Column) -> Column:
    """The leaf of a masked line: its number of words and its first words; none if blank."""
    words = F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit("")))
    return F.when(masked != "", F.xxhash64(words, F.substring_index(masked, " ", LEADING)))


def _masked_lines(documents: DataFrame) -> DataFrame:
    """Each line that isn't blank, masked, with its document's text key and its leaf."""
    masked = F.transform(F.split("text", "\n", -1), _masked)
    lines = documents.where("text is not null").select("key", F.posexplode(masked).alias("line", "masked"))
    return lines.select("key", "line", _leaf(F.col("masked")).alias("leaf"), "masked").where("leaf is not null")


def _sampled(documents: DataFrame) -> DataFrame:
    """The leaves of each text, and the smallest hashes of its sequences of four words."""
    spaced = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    rows = documents.where("text is not null").select(
        "key", "text", spaced.alias("words"), F.transform(F.split("text", "\n", -1), _masked).alias("masked"))
    words = F.when(F.length("text") > LONG_WORDS * F.size("words"), F.split("text", "")).otherwise(F.col("words"))
    rows = rows.select("key", F.transform("masked", _leaf).alias("leaves"),
                       F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    for step in (1, 2):  # pairs of words, then pairs of pairs
        later = F.slice("hashes", 1 + step, F.greatest(F.size("hashes"), F.lit(1)))
        rows = rows.select("key", "leaves", F.zip_with("hashes", later, lambda x, y: F.xxhash64(x, y)).alias("hashes"))
    whole = F.slice("hashes", 1, F.greatest(F.size("hashes") - 3, F.lit(1)))
    return rows.select(F.col("key.a").alias("of"), F.array_distinct("leaves").alias("leaves"),
                       F.slice(F.sort_array(F.array_distinct(whole)), 1, SAMPLED).alias("sample"))


def _originals(sampled: DataFrame) -> DataFrame:
    """The texts that aren't copies: each sequence belongs to the first text that has it."""
    own = sampled.select("of", F.explode("sample").alias("sequence")).groupBy("sequence").agg(
        F.min("of").alias("of")).groupBy("of").agg(F.count("*").alias("own"))
    sizes = sampled.groupBy("of").agg(F.max(F.size("sample")).alias("size"))
    return own.join(sizes, "of").where(F.col("own") >= OWN_PART * F.col("size")).select("of")


def drop_recurring_lines(documents: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """Drop lines whose template recurs across ``documents``.

    Returns a row for each row: ``document`` (all columns, text without the dropped lines),
    n_lines and n_dropped. The other lines and their order stay. Null texts stay null and empty
    ones empty; blank lines are never dropped. A text may lose all its lines.
    """
    # equal texts lose the same lines: the text is the key, whatever other columns hold
    key = F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("n"))
    texts = documents.select("text", key.alias("key"))
    sampled = materialize(_sampled(texts), "samples")
    originals = materialize(_originals(sampled), "originals")

    def recurs(what: str, places: DataFrame) -> DataFrame:
        return places.distinct().join(originals, "of", "left_semi").groupBy(what).count().where(
            F.col("count") >= recurring).select(what)

    leaves = recurs("leaf", sampled.select("of", F.explode("leaves").alias("leaf")).where("leaf is not null"))
    # lines of leaves that recur, by content: text moves for these alone
    found = materialize(_masked_lines(texts).join(leaves, "leaf", "left_semi").select(
        "key", "line", "leaf", "masked", F.xxhash64("masked").alias("content")), "lines")
    contents = found.groupBy("leaf", "content").agg(F.first("masked").alias("masked"))
    words = contents.select("leaf", "content", F.posexplode(F.split("masked", " ")).alias("place", "word"))
    counted = words.groupBy("leaf", "place", F.xxhash64("word").alias("word")).count()
    # each content has one word in the first place
    first = F.when(F.col("place") == 0, F.col("count")).otherwise(0)
    fixed = with_group_value(counted, "leaf", "word", F.sum, first, "contents")[0].where(
        (F.col("count") >= FIXED_LINES) | (F.col("count") >= FIXED_SHARE * F.col("contents"))).select(
        "leaf", "place", "word", F.lit(True).alias("fixed"))
    placed = words.select("leaf", "content", "place", F.xxhash64("word").alias("word")).join(
        fixed, ["leaf", "place", "word"], "left")
    # a sum of place and word hashes names the template, whatever order its words arrive in
    part = F.when(F.col("fixed"), F.xxhash64("place", "word")).otherwise(F.xxhash64("place")).cast("decimal(38,0)")
    templates = placed.groupBy("leaf", "content").agg(
        F.sum(part).alias("template"), F.avg(F.coalesce("fixed", F.lit(False)).cast("int")).alias("part"))
    templates = materialize(templates.select("leaf", "content", F.when(
        F.col("part") >= FIXED_PART, F.xxhash64("leaf", "template")).otherwise(F.xxhash64("leaf", "content"))
        .alias("template")), "templates")
    placed = found.select("key", "line", "leaf", "content").join(templates, ["leaf", "content"])
    dropped = recurs("template", placed.select(F.col("key.a").alias("of"), "template"))
    dropped = placed.join(dropped, "template", "left_semi").groupBy(F.col("key").alias("of")).agg(
        F.collect_set("line").alias("dropped"))

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                            key.alias("key")).join(dropped, F.col("key") == F.col("of"), "left")
    lines = F.split("document.text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(kept)
    return rows.select(F.col("document").withField("text", text).alias("document"),
                       F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                       F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")
                       .alias("n_dropped"))


def documents_without_recurring_lines(spark, tables: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, tables, "documents", ["doc_id", "text"])).select(
        "document.*", "n_lines", "n_dropped")
