"""Batch jobs over text lines from files, a socket feed and a topic."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.functions import phrases
from eventlane.functions.text import WHITESPACE, space_tokens, whitespace_tokens
from eventlane.operators import sessions
from eventlane.operators.callbacks import merge_entries
from eventlane.operators.ordered import running, sequence_bucket
from eventlane.operators.windows import count_window_members
from eventlane.session import scratch_path
from eventlane.sinks.text import write_text
from eventlane.sources.lines import read_lines
from eventlane.sources.tables import read_table

LINE_COLUMNS = ["line_id", "feed", "arrived_at", "line"]
SESSION_GAP_MS = 5_000
# Share of all tokens above which a word is a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def _lines(spark: SparkSession, base: str, feed: str | None = None) -> DataFrame:
    df = read_table(spark, base, "text_lines", LINE_COLUMNS)
    return df.where(F.col("feed") == feed) if feed else df


def count_words(lines: DataFrame, tokens) -> DataFrame:
    """(word, count) over the tokens of every line; hot words are combined map-side."""
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of the file lines, split on single spaces."""
    return count_words(_lines(spark, base, "file"), space_tokens)


def word_count_batch(spark: SparkSession, base: str, sep: str = "\t") -> DataFrame:
    """The whole batch word count: count the file lines' space-split words, write one text
    output of ``word<sep>count`` lines, and return the counts read back from it.

    The count is the digits after the last separator, so words may hold the
    separator themselves; with an empty separator the lines cannot be split back
    and the counts are returned as computed.
    """
    counts = word_counts(spark, base)
    path = scratch_path(spark, "word-count")
    write_text(counts, path, ["word", "count"], sep)
    if not sep:
        return counts
    written = spark.read.option("lineSep", "\n").text(path)
    # DOTALL and \z: words may hold carriage returns and other line terminators.
    pattern = f"(?s)^(.*){re.escape(sep)}(-?[0-9]+)\\z"
    return written.select(F.regexp_extract("value", pattern, 1).alias("word"),
                          F.regexp_extract("value", pattern, 2).cast("long").alias("count"))


def word_count_job(spark: SparkSession, lines_path: str, output_path: str, sep: str = "\t"
                   ) -> None:
    """The whole batch job: read text files, count space-split words, write ``word<sep>count``
    lines as one text output."""
    write_text(count_words(read_lines(spark, lines_path), space_tokens), output_path, ["word", "count"], sep)


def word_count_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of all lines, split on single whitespace characters."""
    return count_words(_lines(spark, base), whitespace_tokens)


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """One row per token occurrence of the file lines with the word's count so far,
    computed in batch (the streaming job keeps the counts in keyed state)."""
    toks = _lines(spark, base, "file").select(
        "line_id", F.posexplode(space_tokens("line")).alias("pos", "word"))
    out = running(toks, ["word"], ["line_id", "pos"], sequence_bucket("line_id"),
                  {"running_count": ("count", F.lit(1))})
    return out.select("line_id", F.col("pos").cast("int"), "word", "running_count")


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def line_entries(row: dict) -> list[tuple]:
    """(piece, 1, line, line) for each piece of a line between white space."""
    return [(piece, 1, row["line_id"], row["line_id"])
            for piece in re.split(r"[ \t\n\x0b\f\r]", row["line"] or "")]


def plain_word(entry: tuple) -> tuple:
    """The entry with its word in lower case, without punctuation around it."""
    return (entry[0].strip(',.!?;"').translate(_LOWER), *entry[1:])


def joined_entries(a: tuple, b: tuple) -> tuple:
    return a[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3])


def custom_word_index(spark: SparkSession, base: str) -> DataFrame:
    """Each word of all lines with its occurrences and its first and last line, built from
    Python functions that a caller can replace."""
    return merge_entries(_lines(spark, base).select("line_id", "line"), line_entries, plain_word,
                         lambda entry: not entry[0], joined_entries,
                         "word string, occurrences long, first_line long, last_line long")


def sliding_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Socket-feed word counts in 2 s windows starting every 1 s of arrival time."""
    toks = _lines(spark, base, "socket").select(
        "arrived_at", F.explode(whitespace_tokens("line")).alias("word"))
    agg = toks.groupBy(F.window("arrived_at", "2 seconds", "1 second").alias("w"), "word").agg(
        F.count("*").alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "count")


def _nonempty_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    toks = lines.select(*keep, F.explode(whitespace_tokens("line")).alias("word"))
    return toks.where(F.col("word") != "")


def top_words_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """The three most frequent socket-feed words of each one-minute window."""
    toks = _nonempty_tokens(_lines(spark, base, "socket"), "arrived_at")
    counts = toks.groupBy(F.window("arrived_at", "1 minute").start.alias("window_start"),
                          "word").agg(F.count("*").alias("count"))
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "count")


def approx_distinct_words_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: token count and a HyperLogLog++ estimate of distinct words."""
    toks = _nonempty_tokens(_lines(spark, base), "arrived_at")
    return toks.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start")).agg(
        F.approx_count_distinct("word", 0.01).alias("distinct_words"),
        F.count("*").alias("tokens"))


def approx_frequent_words(spark: SparkSession, base: str) -> DataFrame:
    """Words above 0.5% of all tokens, with their counts.

    Counts are exact (a combined aggregation); the total comes from a map-only
    pass that sums per-line token counts.
    """
    lines = _lines(spark, base)
    tokens = F.filter(whitespace_tokens("line"), lambda t: t != "")
    total = lines.select(F.sum(F.size(tokens)).alias("n")).first()["n"] or 0
    counts = _nonempty_tokens(lines).groupBy("word").agg(F.count("*").alias("count"))
    return counts.where(F.col("count") > F.lit(HEAVY_HITTER_SHARE * total))


def count_windows(spark: SparkSession, base: str) -> DataFrame:
    """Socket lines keyed by their text: every third line of a key fires its last five."""
    lines = _lines(spark, base, "socket").select("line_id", "line")
    members = count_window_members(lines, ["line"], ["line_id"], sequence_bucket("line_id"))
    return members.select("line", "fire_no", "line_id")


def session_members(spark: SparkSession, base: str) -> DataFrame:
    """Socket lines keyed by text in sessions closed by 5 s without that key."""
    lines = _lines(spark, base, "socket").select("line_id", "line", "arrived_at")
    out = sessions.session_members(lines, ["line"], "arrived_at", SESSION_GAP_MS)
    return out.select("line", "session_start", "session_end", "line_id")


def sliding_window_members(spark: SparkSession, base: str) -> DataFrame:
    """Members of each 10 s window sliding every 5 s, socket lines keyed by text."""
    lines = _lines(spark, base, "socket")
    win = lines.select("line", "line_id", F.window("arrived_at", "10 seconds", "5 seconds")
                       .alias("w"))
    return win.select("line", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "line_id")


def list_image(lines: DataFrame, order_col: str, key: str) -> DataFrame:
    """Contents of a list after pushing every row to its head in ``order_col`` order:
    position 0 is the last row."""
    numbered = running(lines, [], [order_col], sequence_bucket(order_col),
                       {"_k": ("count", F.lit(1))}, key_totals={"_n": ("count", F.lit(1))})
    return numbered.select(F.lit(key).alias("list_key"),
                           (F.col("_n") - F.col("_k")).alias("position"),
                           F.col("line").alias("value"))


def socket_list_image(spark: SparkSession, base: str) -> DataFrame:
    """The list ``m_word`` after pushing every socket line to its head, newest first,
    computed directly from the lines (the relay job builds it through a list sink)."""
    return list_image(_lines(spark, base, "socket").select("line_id", "line"), "line_id", "m_word")


# Expected-result SQL (DuckDB dialect) for the exact jobs above, used by the test suite.
_SPACE_SPLIT = r"""CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""
_WS_SPLIT = r"""CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END"""

WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_SPACE_SPLIT}) AS word FROM text_lines WHERE feed = 'file')
GROUP BY word
"""

WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WS_SPLIT}) AS word FROM text_lines) GROUP BY word
"""

RUNNING_WORD_COUNT_FILE_SQL = f"""
WITH toks AS (
  SELECT line_id, unnest(range(len({_SPACE_SPLIT})::BIGINT))::INTEGER AS pos, unnest({_SPACE_SPLIT}) AS word
  FROM text_lines WHERE feed = 'file')
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM toks
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH toks AS (
  SELECT epoch_ms(arrived_at) AS ms, unnest({_WS_SPLIT}) AS word FROM text_lines WHERE feed = 'socket'),
win AS (SELECT word, unnest([ms - ms % 1000, ms - ms % 1000 - 1000]) AS ws FROM toks)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end, word, count(*) AS count
FROM win GROUP BY ws, word
"""

TOP_WORDS_PER_MINUTE_SQL = f"""
WITH toks AS (
  SELECT date_trunc('minute', arrived_at) AS window_start, unnest({_WS_SPLIT}) AS word
  FROM text_lines WHERE feed = 'socket'),
counts AS (SELECT window_start, word, count(*) AS count FROM toks WHERE word <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
           FROM counts)
SELECT window_start, rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 3
"""

COUNT_WINDOWS_SQL = """
WITH numbered AS (
  SELECT line, line_id, row_number() OVER (PARTITION BY line ORDER BY line_id) AS k,
         count(*) OVER (PARTITION BY line) AS cnt
  FROM text_lines WHERE feed = 'socket'),
members AS (
  SELECT *, unnest(range(ceil(k / 3.0)::BIGINT, floor((k + 4) / 3.0)::BIGINT + 1)) AS f FROM numbered)
SELECT line, f AS fire_no, line_id FROM members WHERE f * 3 <= cnt
"""

SESSION_MEMBERS_SQL = """
WITH s AS (
  SELECT line, line_id, epoch_ms(arrived_at) AS ms FROM text_lines WHERE feed = 'socket'),
g AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY line ORDER BY ms, line_id) <= 5000
                 THEN 0 ELSE 1 END AS new FROM s),
n AS (SELECT *, sum(new) OVER (PARTITION BY line ORDER BY ms, line_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT line, epoch_ms(min(ms) OVER (PARTITION BY line, sid)) AS session_start,
       epoch_ms(max(ms) OVER (PARTITION BY line, sid) + 5000) AS session_end, line_id
FROM n
"""

SLIDING_WINDOW_MEMBERS_SQL = """
WITH s AS (SELECT line, line_id, epoch_ms(arrived_at) AS ms FROM text_lines WHERE feed = 'socket'),
w AS (SELECT line, line_id, unnest([ms - ms % 5000, ms - ms % 5000 - 5000]) AS ws FROM s)
SELECT line, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, line_id FROM w
"""

RELAY_LINES_TO_LIST_SQL = """
SELECT 'm_word' AS list_key, row_number() OVER (ORDER BY line_id DESC) - 1 AS position, line AS value
FROM text_lines WHERE feed = 'socket'
"""

CUSTOM_WORD_INDEX_SQL = r"""
SELECT word, count(*) AS occurrences, min(line_id) AS first_line, max(line_id) AS last_line
FROM (SELECT line_id, translate(trim(piece, ',.!?;"'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz') AS word
      FROM (SELECT line_id, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]')) AS piece FROM text_lines))
WHERE word <> '' GROUP BY word
"""


def phrase_counts(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """How often each phrase of ``n`` words stands in the files, counted in SQL."""
    lines = read_table(spark, base, "text_lines", ["feed", "source", "line_no", "line_id", "line"])
    phrases.register(spark)
    words = ", ".join(f"word_{i + 1}" for i in range(n))
    return spark.sql(f"SELECT {words}, count(*) AS count FROM phrases(TABLE({{lines}}), {n}) GROUP BY {words}",
                     lines=phrases.numbered_lines(lines.where("feed = 'file'").drop("feed"), n))


def distinctive_words(files: DataFrame, most: int = 10) -> DataFrame:
    """The words that set each text file apart: up to ``most`` by occurrences x ln(files / files
    with the word), without words that every file has.

    ``files`` has source (which file) and line. Words are pieces between white space without
    the punctuation around them, A-Z in lower case. Ties go to the first in code-point order.
    """
    pieces = files.select("source", F.explode(F.split("line", WHITESPACE)).alias("piece"))
    word = F.translate(F.btrim("piece", F.lit(',.!?;"')), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = pieces.select("source", word.alias("word")).where("word <> ''").groupBy("source", "word").agg(
        F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files_with_word"))
    n_files = counts.select("source").distinct().agg(F.count("*").alias("n_files"))
    scored = counts.join(spread, "word").join(F.broadcast(n_files)).where("files_with_word < n_files").withColumn(
        "score", F.round(F.col("occurrences") * F.log(F.col("n_files") / F.col("files_with_word")), 6))
    best = Window.partitionBy("source").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "source", "rank", "word", "occurrences", "files_with_word", "score")


# Expected-result SQL (DuckDB dialect) for the two jobs above.
_FILE_WORDS = r"""
lines AS (SELECT * FROM text_lines WHERE feed = 'file'),
pieces AS (SELECT source, line_no, line_id, unnest(string_split_regex(line, '[ \t\n\x0B\f\r]')) AS w,
                  generate_subscripts(string_split_regex(line, '[ \t\n\x0B\f\r]'), 1) AS i FROM lines)
"""

PHRASE_COUNTS_SQL = "WITH" + _FILE_WORDS + """,
runs AS (SELECT w AS word_1, lead(w) OVER o AS word_2, lead(w, 2) OVER o AS word_3
         FROM pieces WHERE w <> '' WINDOW o AS (PARTITION BY source ORDER BY line_no, line_id, i))
SELECT word_1, word_2, word_3, count(*) AS count FROM runs WHERE word_3 IS NOT NULL GROUP BY ALL
"""

DISTINCTIVE_WORDS_SQL = "WITH" + _FILE_WORDS + """,
words AS (SELECT source, translate(trim(w, ',.!?;"'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
          FROM pieces),
counts AS (SELECT source, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files_with_word,
         (SELECT count(DISTINCT source) FROM counts) AS files FROM counts),
ranked AS (
  SELECT *, round(occurrences * ln(files / files_with_word), 6) AS score FROM scored WHERE files_with_word < files)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY score DESC, encode(word))::INTEGER AS rank, word,
       occurrences, files_with_word, score
FROM ranked QUALIFY rank <= 10
"""
