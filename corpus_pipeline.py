"""From raw documents to packed training sequences, in stages that Spark writes and rereads.

Each stage takes the session, the documents that the one before kept, and the folder of
tables, and returns documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.line_templates import drop_recurring_lines
from eventlane.llm.mixing import first_words, mix_sources, word_count
from eventlane.llm.near_duplicates import near_duplicates
from eventlane.llm.packing import pack_documents
from eventlane.llm.tokens import vocabulary_path
from eventlane.llm.toxicity import REJECTED, insults_of_labels, score_toxicity
from eventlane.session import intermediate_tables, materialize
from eventlane.sources.tables import read_table


# Columns that exist for a moment only, under names that no table has.
TEXT, KEPT = "corpus_pipeline text", "corpus_pipeline kept"


def _with_text(documents: DataFrame, text) -> DataFrame:
    """Replace the text, and its length where the documents state one."""
    changed = documents.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) \
        if "n_chars" in documents.columns else changed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    insults = insults_of_labels(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return score_toxicity(docs, insults, docs.columns).where(F.col("score") < REJECTED).select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs; documents stay, even without text."""
    kept = drop_recurring_lines(docs).select("document.*")
    return _with_text(kept, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias(KEPT)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(KEPT)), "left_semi").withColumn(
        TEXT, F.xxhash64("text")).dropDuplicates(["doc_id", TEXT]).drop(TEXT)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"),
                       word_count(F.col("text")).alias("size"))
    taken = mix_sources(rows).select("document.*", "repeats", "extra")
    copies = taken.where("repeats > 0 or extra > 0").withColumn("copy", F.explode(F.sequence(
        F.lit(1), (F.col("repeats") + (F.col("extra") > 0).cast("int")).cast("int"))))
    # the last copy may hold a part of the words
    text = F.when((F.col("copy") > F.col("repeats")) & (F.col("extra") < F.col("size")),
                  first_words(F.col("row.text"), F.col("extra"))).otherwise(F.col("row.text"))
    return _with_text(copies.select("row.*", text.alias(TEXT)), F.col(TEXT)).drop(TEXT)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared
    checkpoint folder, so a later stage never repeats an earlier one. What a stage writes on
    its way is deleted when its result is there."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        with intermediate_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"), lasting=True)
    return STAGES[-1][1](spark, docs, sf_dir)
