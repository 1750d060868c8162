"""Streams with timers, carried windows, a second input, a committing sink and a counting source.
All rows that don't come from the tables are made up for the test."""

import random
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from test_streaming import same_frames
from eventlane.plans import envelopes, text, timed
from eventlane.sinks.committed import read_committed, write_committed
from eventlane.streaming import card_tests, lookup_stream, parity, presence, state_audit, upsert
from eventlane.streaming.corrections import corrected_windows
from eventlane.streaming.state import timer_state

START = datetime(2026, 3, 2, tzinfo=timezone.utc)

WITH_SQL = [(presence.client_presence_log, presence.CLIENT_PRESENCE_LOG_SQL),
            (card_tests.unfollowed_card_tests, card_tests.UNFOLLOWED_CARD_TESTS_SQL),
            (upsert.student_upsert, upsert.STUDENT_UPSERT_SQL),
            (state_audit.account_state_audit, state_audit.ACCOUNT_STATE_AUDIT_SQL),
            (parity.stream_parity_routing, parity.STREAM_PARITY_ROUTING_SQL),
            (text.phrase_counts, text.PHRASE_COUNTS_SQL)]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_equals_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_silence_ends_activity_by_the_clock(spark, tmp_path):
    schema, out = "client string, at timestamp", str(tmp_path / "out")
    spark.createDataFrame([("a", datetime.now(timezone.utc))], schema).write.parquet(str(tmp_path / "in"))
    events = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    with timer_state(spark):
        query = (presence.activity_changes(events, "client", "at", 5, clock=True).coalesce(1).writeStream
                 .format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
                 .trigger(processingTime="1 second").start())
    try:  # no other event comes
        for _ in range(90):
            time.sleep(1)
            changes = spark.read.schema("name string, changed_at timestamp, active boolean").parquet(out).collect() \
                if (tmp_path / "out" / "_spark_metadata").exists() else []
            if len(changes) == 2:
                break
    finally:
        query.stop()
    on, off = sorted(changes, key=lambda r: r.changed_at)
    assert (on.active, off.active) == (True, False) and off.changed_at - on.changed_at == timedelta(seconds=5)


def test_idle_accounts_leave_no_state(spark, tmp_path):
    payments = [(1, 7, 0, 0.5), (2, 7, 600, None), (3, 7, 1300, 0.5), (4, 8, 10, float("nan")), (5, 8, 20, -3.0),
                (6, 9, 0, 0.2), (7, 9, 0, 0.3)]
    schema, rng = "txn_id long, account_id long, txn_ts timestamp, amount double", random.Random(1)
    rows = [(i, a, START + timedelta(seconds=s), x) for i, a, s, x in payments * 2]
    rng.shuffle(rows)
    stream = card_tests.unfollowed(spark.readStream.schema(schema).parquet(str(tmp_path / "in*")))
    out = str(tmp_path / "out")
    with timer_state(spark):
        for i, part in enumerate((rows[:5], rows[5:], [(0, None, START + timedelta(days=9), None)])):
            spark.createDataFrame(part, schema).write.parquet(str(tmp_path / f"in{i}"))
            stream.writeStream.format("parquet").option("path", out).option(
                "checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.txn_id for r in spark.read.parquet(out).collect()) == [3, 5, 7]
    left = spark.read.format("statestore").option("stateVarName", "seen").load(str(tmp_path / "ck"))
    assert {r.key.account_id for r in left.collect()} <= {None}


def windows_by_hand(rows, slack=60_000):
    """Publications and late rows, deciding row by row."""
    seen, windows, out, late = 0, {}, [], []

    def publish(key, window):
        window["version"] += 1
        times = window["times"]
        out.append((*key, window["version"], len(times), min(times), max(times)))

    for seq, key, ms in rows:
        start, watermark = ms - ms % 3000, max(0, seen) - 10_000
        window = windows.setdefault((key, start), {"version": 0, "times": []})
        end = start + 2999
        if end <= watermark and not window["version"] and window["times"]:
            publish((key, start), window)
        if end > watermark or watermark < end + slack:
            window["times"].append(ms)
            if end <= watermark:
                publish((key, start), window)
        else:
            late.append(seq)
        seen = max(seen, ms)
    for key, window in windows.items():
        if not window["version"] and window["times"]:
            publish(key, window)
    return sorted(out), late


@pytest.mark.parametrize("slices", [2, 5])
def test_corrected_windows_equal_a_row_by_row_version(spark, tmp_path, slices):
    rng, now, rows = random.Random(4), 1_700_000_000_000, []
    for seq in range(0, 1200, 2):
        now += rng.choice((0, 100, 4000))
        rows.append((seq, rng.choice("aab"), now - rng.choice((0, 0, 500, 15_000, 50_000, 100_000))))
    lines = [(s, f"{k},{ms}") for s, k, ms in rows] + [(101, "a"), (301, f"a,{2**63 - 1}")]
    spark.createDataFrame(lines, "arrival_seq long, line string").withColumn(
        "arrived_at", F.current_timestamp()).write.parquet(str(tmp_path / "timed_lines.parquet"))
    windows = corrected_windows(spark, str(tmp_path), slices)
    got = windows.published(spark).select("key", *[F.unix_millis(c) if "_" in c else c for c in (
        "window_start", "version", "n", "first_time", "last_time")]).collect()
    assert (sorted(map(tuple, got)), sorted(r.arrival_seq for r in windows.too_late(spark).collect())) == \
        windows_by_hand(rows)


def test_without_corrections_the_stream_equals_the_batch_jobs(spark, odd):
    windows = corrected_windows(spark, odd, 3, corrected_for_ms=0)
    same_frames(windows.published(spark).drop("batch_id"), timed.window_summaries(spark, odd))
    same_frames(windows.too_late(spark).drop("batch_id"), timed.late_rows(spark, odd))


@pytest.mark.parametrize("reads_first", [-1, 1])
def test_late_areas_do_not_depend_on_which_stream_is_faster(spark, odd, duck_odd, reads_first):
    assert_same(lookup_stream.late_area_matches(spark, odd, reads_first), duck_odd, lookup_stream.LATE_AREA_MATCHES_SQL)


def test_records_wait_for_the_lookup_stream(spark, odd):
    same_frames(lookup_stream.clean_enrich_two_streams(spark, odd, -1), envelopes.clean_enrich_batch(spark, odd))


def test_rows_appear_only_when_all_are_written(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(20, numPartitions=4)
    write_committed(rows.where("id < 10"), path, 0)
    broken = rows.select(F.when(F.col("id") == 19, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_committed(broken, path, 1)
    assert read_committed(spark, path, "id long").count() == 10
    for _ in range(2):  # a batch that runs again counts once
        write_committed(rows.where("id >= 10"), path, 1)
    write_committed(rows.where("false"), path, 2)
    assert sorted(r.id for r in read_committed(spark, path, "id long").collect()) == list(range(20))


@pytest.mark.parametrize("parts,stops", [(1, (3, 11)), (5, (0, 2, 2, 11))])
def test_counting_goes_on_after_a_stop(spark, tmp_path, parts, stops):
    for stop in stops:
        parity.count_and_route(spark, str(tmp_path), stop, parts)
    delivered = spark.read.schema("value long, partition int").parquet(str(tmp_path / "out")).drop("batch_id").collect()
    assert sorted(map(tuple, delivered)) == [(i, i % 2) for i in range(1, 12)]


def test_phrases_of_long_texts_and_of_any_length(spark, tmp_path):
    rng = random.Random(2)
    lines = [" ".join(rng.choices("abcd", k=rng.choice((0, 1, 2, 700)))) for _ in range(1200)]
    rows = [("file", "x", i, i, line) for i, line in enumerate(lines)] + [("file", "y", 1, 5000, "a b"), ("topic", "x", 1, 1, "z")]
    spark.createDataFrame(rows, "feed string, source string, line_no long, line_id long, line string").write.parquet(
        str(tmp_path / "text_lines.parquet"))
    words = " ".join(lines).split()
    assert len(words) > 2 * 100_000  # more than two parts
    for n in (2, 4):
        want = Counter(zip(*[words[i:] for i in range(n)])) + Counter([("a", "b")] if n == 2 else [])
        assert {tuple(r)[:-1]: r["count"] for r in text.phrase_counts(spark, str(tmp_path), n).collect()} == want


def test_distinctive_words_leave_out_what_every_file_has(spark):
    files = spark.createDataFrame([("x", "The cat, the cat."), ("x", ""), ("y", "the dog"), ("z", " .")], "source string, line string")
    got = text.distinctive_words(files).collect()
    assert {tuple(r) for r in got} == {("x", 1, "cat", 2, 1, 1.386294), ("y", 1, "dog", 1, 1, 0.693147)}
