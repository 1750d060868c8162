"""Operators on small inputs built here, including odd rows, against direct computations."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlane.functions.lines import timed_line_columns
from eventlane.functions.text import space_tokens, whitespace_tokens, java_split
from eventlane.functions.timefmt import format_instant
from eventlane.operators import lateness, quantiles, routing, sessions
from eventlane.operators.ordered import running, sequence_bucket, time_bucket
from eventlane.operators.windows import count_window_members
from eventlane.plans.records import render_person
from eventlane.session import intermediate_tables, materialize


def test_intermediate_tables_go_and_lasting_ones_stay(spark):
    with intermediate_tables(spark):
        on_the_way = materialize(spark.range(5), "on-the-way")
        result = materialize(on_the_way.where("id > 2"), "result", lasting=True)
        gone = on_the_way.inputFiles()[0]
    assert result.count() == 2 and not os.path.exists(gone.removeprefix("file://"))


def test_tokenizers_follow_java_split(spark):
    lines = ["a b a", " a  b ", "a\tb", "", "  ", "x\r", None]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(space_tokens("line").alias("s"), whitespace_tokens("line").alias("w")).collect()
    assert [r.s for r in got] == [["a", "b", "a"], ["", "a", "", "b"], ["a\tb"], [""], [], ["x\r"],
                                  None]
    assert [r.w for r in got] == [["a", "b", "a"], ["", "a", "", "b"], ["a", "b"], [""], [], ["x"],
                                  None]


def test_comma_split_keeps_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("XA,,XB,",), (",XA",), (",,",), ("",), ("a\n,",)], "v string")
    got = [r[0] for r in df.select(java_split("v", ",")).collect()]
    assert got == [["XA", "", "XB"], ["", "XA"], [], [""], ["a\n"]]


def test_parse_timed_lines_examples(spark):
    lines = ["a,1000,x", "a", "a,", "a,x", "a\t1000", "", ",1000", "b, 42 ", "c,+5", "d,-7",
             "e,99999999999999999999", "f,12ms"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    cols = timed_line_columns("line")
    got = df.select(cols["key"], cols["event_ms"], cols["ok"]).collect()
    assert [tuple(r) for r in got] == [
        ("a", 1000, True), (None, None, False), (None, None, False), (None, None, False),
        (None, None, False), (None, None, False), ("", 1000, True), ("b", 42, True),
        (None, None, False), ("d", -7, True), (None, None, False), (None, None, False)]


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_running_matches_plain_window(spark, width):
    rnd = random.Random(width)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "b", "c", None]),
             None if rnd.random() < 0.2 else rnd.randint(-50, 50)) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running(df, ["k"], ["seq"], sequence_bucket("seq", width),
                  {"cnt": ("count", F.lit(1)), "total": ("sum", "v"), "top": ("max", "v")},
                  key_totals={"n": ("count", F.lit(1))})
    prev = running(df, ["k"], ["seq"], sequence_bucket("seq", width),
                   {"seen": ("max", "v")}, inclusive=False)
    w = Window.partitionBy("k").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.count(F.lit(1)).over(upto).alias("cnt"),
                     F.sum("v").over(upto).alias("total"), F.max("v").over(upto).alias("top"),
                     F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("seen"))
    got = out.join(prev.select("seq", "seen"), "seq").select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_count_windows_golden(spark):
    df = spark.createDataFrame([(i, "k") for i in range(1, 11)], "seq long, key string")
    got = count_window_members(df, ["key"], ["seq"], sequence_bucket("seq", 2))
    fires = {}
    for r in got.collect():
        fires.setdefault(r.fire_no, []).append(r.seq)
    assert {f: sorted(v) for f, v in fires.items()} == {1: [1, 2, 3], 2: [2, 3, 4, 5, 6],
                                                         3: [5, 6, 7, 8, 9]}


def _ts(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


@pytest.mark.parametrize("bucket_ms", [2_000, 3_600_000])
def test_sessions_golden_and_split(spark, bucket_ms):
    rows = [("k", _ts(ms)) for ms in (0, 4999, 9999, 15000)] + [("j", _ts(ms)) for ms in (1, 5001)]
    df = spark.createDataFrame(rows, "key string, t timestamp")
    got = sessions.sessions(df, ["key"], "t", 5000, bucket_ms).collect()
    spans = sorted((r.key, r.session_start, r.session_end, r.rows) for r in got)
    assert spans == [("j", _ts(1), _ts(10001), 2), ("k", _ts(0), _ts(14999), 3),
                     ("k", _ts(15000), _ts(20000), 1)]
    members = sessions.session_members(df, ["key"], "t", 5000, bucket_ms).collect()
    assert len(members) == len(rows)


def test_sessions_chain_across_many_buckets(spark):
    rnd = random.Random(5)
    ms, rows = 0, []
    for _ in range(400):
        ms += rnd.choice([100, 900, 4000, 5000, 5001, 12000])
        rows.append(("hot", _ts(ms)))
    df = spark.createDataFrame(rows, "key string, t timestamp")
    got = sorted((r.session_start, r.rows) for r in sessions.sessions(df, ["key"], "t", 5000, 7000)
                 .collect())
    want, start, prev, n = [], None, None, 0
    for _, t in rows:
        if prev is None or (t - prev) > timedelta(milliseconds=5000):
            if start is not None:
                want.append((start, n))
            start, n = t, 0
        prev, n = t, n + 1
    want.append((start, n))
    assert got == want


def test_lateness_golden_two_second_window(spark):
    arrivals = [10000, 13500, 10500, 14000, 11000, 11500, 20000]
    df = spark.createDataFrame([(i + 1, "k", ms) for i, ms in enumerate(arrivals)],
                               "seq long, key string, ms long")
    flagged = lateness.flag_late(df, "seq", "ms", 2000, 2000).orderBy("seq").collect()
    assert [r.late for r in flagged] == [False, False, False, False, True, True, False]
    stats = lateness.window_stats(lateness.flag_late(df, "seq", "ms", 2000, 2000), "key", "ms")
    first = stats.orderBy("window_start").first()
    line = spark.createDataFrame([first]).select(F.concat(
        F.lit("startTime:"), format_instant("window_start"), F.lit("...endTime:"),
        format_instant("window_end"), F.lit("...firstTime:"), format_instant("first_time"),
        F.lit("...lastTime:"), format_instant("last_time"))).first()[0]
    assert line == ("startTime:1970-01-01 00:00:10.000...endTime:1970-01-01 00:00:12.000..."
                    "firstTime:1970-01-01 00:00:10.000...lastTime:1970-01-01 00:00:10.500")


def test_lateness_shared_watermark_edge(spark):
    arrivals = [("a", 30000), ("a", 32999), ("b", 31000), ("a", 42998), ("a", 31500),
                ("b", 42999), ("a", 30500)]
    df = spark.createDataFrame([(i + 1, k, ms) for i, (k, ms) in enumerate(arrivals)],
                               "seq long, key string, ms long")
    flagged = lateness.flag_late(df, "seq", "ms", 3000, 10000)
    assert [r.seq for r in flagged.where("late").collect()] == [7]
    stats = {(r.key, r.n) for r in lateness.window_stats(flagged, "key", "ms")
             .where(F.col("window_start") == _ts(30000)).collect()}
    assert stats == {("a", 3), ("b", 1)}


def test_lower_median_matches_sorted_position(spark):
    rnd = random.Random(3)
    big = [-(1 << 62), (1 << 62) + 12345, 1_772_409_876_428_000, -1]
    rows = [(rnd.choice(["hot", "hot", "x", "y"]),
             rnd.choice([rnd.randint(-5000, 5000), 7, 7, rnd.choice(big), rnd.randint(0, 1 << 44)]))
            for _ in range(500)] + [("single", 42), ("nulls", None), ("nulls", 5), (None, 9),
                                    (None, 1), (None, 4)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in quantiles.lower_median(df, ["k"], "v").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        want[k] = vals[(len(vals) - 1) // 2]
    assert got == want


def test_parity_routing_places_rows(spark):
    df = spark.createDataFrame([(v,) for v in range(-3, 4)], "v long")
    got = routing.route_by_parity(df, "v").collect()
    assert {r.value: r.partition for r in got} == {-3: 1, -2: 0, -1: 1, 0: 0, 1: 1, 2: 0, 3: 1}
    physical = routing.route(df, 2, routing.parity(F.col("v"))).rdd.glom().collect()
    assert sorted(physical[0]) == [(-2,), (0,), (2,)]
    assert sorted(physical[1]) == [(-3,), (-1,), (1,), (3,)]


def test_render_person(spark):
    df = spark.createDataFrame([("jack", 30), (None, 40)], "name string, age int")
    assert [r[0] for r in df.select(render_person()).collect()] == [
        "People{name='jack', age=30}", "People{name=null, age=40}"]


def test_time_bucket_is_monotone(spark):
    df = spark.createDataFrame([(_ts(0),), (_ts(299_999),), (_ts(300_000),)], "t timestamp")
    assert [r[0] for r in df.select(time_bucket("t", 300)).collect()] == [0, 0, 1]


def test_apply_per_window_sees_each_window_whole(spark):
    from eventlane.operators.custom import apply_per_window

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [("k" if i % 3 else None, _ts(i * 400)) for i in range(200)]
        df = spark.createDataFrame(rows, "key string, t timestamp")

        def summary(pdf):
            import pandas as pd
            return pd.DataFrame({"key": [pdf["key"].iloc[0]], "start": [pdf["window_start"].iloc[0]],
                                 "n": [len(pdf)]})

        got = apply_per_window(df, "t", "2 seconds", summary,
                               "key string, start timestamp, n long", ["key"]).collect()
        want = df.groupBy("key", F.window("t", "2 seconds").start.alias("start")).count().collect()
        assert sorted((r.key or "", r.start, r.n) for r in got) == sorted(
            (r.key or "", r.start, r["count"]) for r in want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
