"""Batch jobs over plain records: people to filter and (word, n) pairs to reduce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.session import scratch_path
from eventlane.sinks.text import write_text
from eventlane.sources.tables import read_table


def render_person(name: str = "name", age: str = "age"):
    """``People{name='NAME', age=AGE}``; a null name prints as ``null`` without quotes."""
    shown = F.when(F.col(name).isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("'"), F.col(name), F.lit("'")))
    return F.concat(F.lit("People{name="), shown, F.lit(", age="), F.col(age).cast("string"),
                    F.lit("}"))


def filter_people(spark: SparkSession, base: str) -> DataFrame:
    """People strictly older than 20, each rendered as a text line (repeats kept)."""
    people = read_table(spark, base, "people", ["name", "age"])
    kept = people.where(F.col("age") > 20)
    return kept.select("name", "age", render_person().alias("rendered"))


def reduce_by_key(pairs: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Grouped reduce with addition: the 64-bit sum of ``value`` per exact ``key``.

    Null values are skipped and an all-null group sums to null; the sum is
    combined map-side, so hot keys do not gather in one task.
    """
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def reduce_pairs(spark: SparkSession, base: str) -> DataFrame:
    """One total per distinct word of the (word, n) pairs."""
    return reduce_by_key(read_table(spark, base, "word_pairs", ["word", "n"]), "word", "n")


def text_sink_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write reduced pairs with an empty field delimiter, then read the lines back."""
    totals = reduce_pairs(spark, base).where(F.col("word").isNotNull() & F.col("total").isNotNull())
    path = scratch_path(spark, "reduced-pairs-text")
    write_text(totals, path, ["word", "total"], sep="")
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# Expected-result SQL (DuckDB dialect) used by the test suite.
FILTER_PEOPLE_SQL = """
SELECT name, age,
       'People{name=' || CASE WHEN name IS NULL THEN 'null' ELSE '''' || name || '''' END
       || ', age=' || age::VARCHAR || '}' AS rendered
FROM people WHERE age > 20
"""

REDUCE_PAIRS_SQL = "SELECT word, sum(n::BIGINT)::BIGINT AS total FROM word_pairs GROUP BY word"

TEXT_SINK_ROUNDTRIP_SQL = """
SELECT word || total::VARCHAR AS line
FROM (SELECT word, sum(n::BIGINT)::BIGINT AS total FROM word_pairs GROUP BY word)
WHERE word IS NOT NULL AND total IS NOT NULL
"""
