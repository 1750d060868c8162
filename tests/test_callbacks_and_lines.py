"""Caller-supplied functions, line sources and the text sink."""

import os

from pyspark.sql import functions as F

from oracle import assert_same
from eventlane.operators.callbacks import flat_map, keep_where, map_values, reduce_by
from eventlane.plans import records as R
from eventlane.plans import text as X
from eventlane.session import scratch_path
from eventlane.sources.lines import read_lines, socket_lines, stream_lines
from eventlane.streaming.replay import run_available


def test_map_filter_flat_map_match_column_forms(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None), (4, "c")], "id long, line string")
    got = df.select("id", map_values("line", lambda s: None if s is None else s.upper(), "string")
                    .alias("u")).orderBy("id").collect()
    assert [r.u for r in got] == ["A B", "", None, "C"]
    kept = keep_where(df, "line", lambda s: s is not None and len(s) > 1).collect()
    assert [r.id for r in kept] == [1]
    words = flat_map(df, lambda r: [{"id": r["id"], "word": w} for w in (r["line"] or "").split()],
                     "id long, word string").collect()
    assert sorted((r.id, r.word) for r in words) == [(1, "a"), (1, "b"), (4, "c")]


def test_reduce_by_caller_function_equals_sum(spark, sf001, duck001):
    pairs = spark.read.parquet(os.path.join(sf001, "word_pairs.parquet")).repartition(5)
    got = reduce_by(pairs.withColumn("n", F.col("n").cast("long")), "word", "n",
                    lambda a, b: a + b, "long", "total")
    assert_same(got, duck001, R.REDUCE_PAIRS_SQL)


def test_reduce_by_with_max(spark):
    df = spark.createDataFrame([("a", 3), ("a", 9), ("b", None), ("a", 1), (None, 4)],
                               "k string, v long").repartition(3)
    got = {r.k: r.value for r in reduce_by(df, "k", "v", max, "long").collect()}
    assert got == {"a": 9, "b": None, None: 4}


def test_word_count_job_writes_one_text_output(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # made-up text files for the test
    (src / "a.txt").write_text("java scala java\n\nx  y\n")
    (src / "b.txt").write_text("java\n")
    out = str(tmp_path / "out")
    X.word_count_job(spark, str(src), out, sep="")
    lines = sorted(r.line for r in read_lines(spark, out).collect())
    # the empty line and the double space each give one empty token
    assert lines == ["2", "java3", "scala1", "x1", "y1"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_text_files_read_once_as_a_stream(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # made-up text files for the test
    (src / "a.txt").write_text("a b a\n")
    (src / "b.txt").write_text("b\n")
    counts = (stream_lines(spark, str(src), 1).select(F.explode(F.split("line", " ")).alias("w"))
              .groupBy("w").count())
    writer = counts.writeStream.outputMode("complete").format("memory").queryName("file_words")
    run_available(writer, scratch_path(spark, "file-words-check"))
    assert {(r.w, r["count"]) for r in spark.table("file_words").collect()} == {("a", 2), ("b", 2)}


def test_socket_reader_schema(spark):
    df = socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["line", "arrived_at"]
