"""A table function for SQL that turns lines of text into phrases of n words.

    SELECT * FROM phrases(TABLE(SELECT source, part, at, line FROM numbered_lines), 3)

Its output columns word_1 to word_n follow from n.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import StringType, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

from eventlane.functions.text import WHITESPACE
from eventlane.operators.ordered import running, sequence_bucket

# First words of the phrases that one call of the function makes.
PART_WORDS = 100_000
_SPACES = re.compile(f"{WHITESPACE}+")


@udtf
class Phrases:
    """Phrases that begin in one part of a text: ``at`` is the number of words before a line,
    and part p has the lines with the words from p * PART_WORDS on."""

    @staticmethod
    def analyze(lines: AnalyzeArgument, n: AnalyzeArgument) -> AnalyzeResult:
        if not lines.isTable or not n.isConstantExpression or n.value is None or n.value < 1:
            raise ValueError("phrases needs a table of lines and a constant number of words from 1 on")
        schema = StructType()
        for i in range(n.value):
            schema = schema.add(f"word_{i + 1}", StringType())
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn("source"), PartitioningColumn("part")],
                             orderBy=[OrderingColumn("at"), OrderingColumn("line_no"), OrderingColumn("line_id")])

    def __init__(self):
        self.last: list[str] = []

    def eval(self, row, n: int) -> Iterator[tuple]:
        words = [w for w in _SPACES.split(row["line"]) if w]
        # words of this line that phrases of the part may have, by their place in the text
        low, high = row["part"] * PART_WORDS, (row["part"] + 1) * PART_WORDS + n - 1
        words = words[max(0, low - row["at"]) : max(0, high - row["at"])]
        text = self.last + words
        yield from (tuple(text[i : i + n]) for i in range(len(text) - n + 1))
        self.last = text[max(0, len(text) - n + 1) :]


def _words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, WHITESPACE), lambda w: w != ""))


def numbered_lines(lines: DataFrame, n: int) -> DataFrame:
    """``lines`` (source, line_no, line_id, line) as the table function takes them: with the words
    before each in its source, and in each part that has words of it. A long text is so dealt
    to many tasks."""
    counted = lines.withColumn("words", _words(F.col("line")).cast("long"))
    placed = running(counted, ["source"], ["line_no", "line_id"], sequence_bucket("line_no"),
                     {"so_far": ("sum", "words")}).where("words > 0").withColumn("at", F.col("so_far") - F.col("words"))
    first = F.greatest(F.lit(0), F.expr(f"(at - {n - 1}) div {PART_WORDS}"))
    return placed.select("source", "line_no", "line_id", "line", "at", F.explode(
        F.sequence(first, F.expr(f"(so_far - 1) div {PART_WORDS}"))).alias("part"))


def register(spark: SparkSession) -> None:
    """Make ``phrases`` callable from SQL."""
    spark.udtf.register("phrases", Phrases)
