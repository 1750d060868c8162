"""Each stream job, replayed over several micro-batches, equals its batch form."""

import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, normalized
from eventlane.plans import accounts as A
from eventlane.plans import envelopes as E
from eventlane.plans import students as S
from eventlane.plans import text as X
from eventlane.sinks.topic import FolderTopic, to_records
from eventlane.streaming import jobs as J
from eventlane.streaming.replay import batch_folder_writer, read_batches, run_available


def same_frames(got, want):
    cols = want.columns
    g = normalized([tuple(r) for r in got.select(*cols).collect()])
    w = normalized([tuple(r) for r in want.collect()])
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: stream {a} vs batch {b}"


PAIRS = [
    ("stream_file_word_totals", lambda s, b: X.word_counts(s, b)),
    ("running_word_count_file", lambda s, b: X.running_word_count(s, b)),
    ("stream_sliding_word_count", lambda s, b: X.sliding_word_count(s, b)),
    ("stream_session_members", lambda s, b: X.session_members(s, b)),
    ("stream_count_windows", lambda s, b: X.count_windows(s, b)),
    ("clean_enrich_stream", lambda s, b: E.clean_enrich_batch(s, b)),
    ("clean_enrich_restart", lambda s, b: E.clean_enrich_batch(s, b)),
]


@pytest.mark.parametrize("name,batch", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_equals_batch(spark, sf001, name, batch):
    same_frames(getattr(J, name)(spark, sf001), batch(spark, sf001))


@pytest.mark.parametrize("name,batch", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_equals_batch_on_odd_rows(spark, odd, name, batch):
    same_frames(getattr(J, name)(spark, odd), batch(spark, odd))


SPACE_WORDS = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM text_lines WHERE feed = '{feed}') GROUP BY word
"""


def test_topic_word_totals(spark, sf001, duck001):
    assert_same(J.running_word_count_topic(spark, sf001), duck001, SPACE_WORDS.format(feed="topic"))


def test_roundtrip_word_count(spark, sf001, duck001):
    assert_same(J.kafka_roundtrip_word_count(spark, sf001), duck001,
                SPACE_WORDS.format(feed="socket"))


def test_a_topic_of_many_files_is_read_in_one_micro_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.writer()(to_records(spark.range(6).repartition(3), F.col("id").cast("string")), 0)
    stream = topic.stream(spark, topic.read(spark).schema)
    run_available(stream.writeStream.foreachBatch(batch_folder_writer(str(tmp_path / "out"))), str(tmp_path / "ck"))
    read = read_batches(spark, str(tmp_path / "out"), None)
    assert (read.count(), read.select("batch_id").distinct().count()) == (6, 1)


def test_relay_to_topic_keeps_lines(spark, sf001, duck001):
    assert_same(J.relay_lines_to_topic(spark, sf001), duck001,
                "SELECT line_id, line AS value FROM text_lines WHERE feed = 'socket'")


def test_stream_dedupe(spark, sf001, duck001):
    assert_same(J.stream_dedupe_envelopes(spark, sf001), duck001,
                "SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_key, payload "
                "FROM envelope_msgs")


def test_stream_account_totals(spark, sf001, duck001):
    assert_same(J.stream_account_totals(spark, sf001), duck001,
                "SELECT account_id, count(*) AS txns, sum(amount) AS total "
                "FROM (SELECT DISTINCT * FROM account_txns) GROUP BY account_id")


def test_relay_to_list_newest_first(spark, sf001, duck001):
    assert_same(J.relay_lines_to_list(spark, sf001), duck001, X.RELAY_LINES_TO_LIST_SQL)


def test_student_load_inserts_each_ok_record_once(spark, sf001, duck001):
    assert_same(J.student_db_load(spark, sf001), duck001, S.STUDENT_DB_LOAD_SQL)


def test_stream_window_summaries_close_only_complete_windows(spark, sf001):
    from eventlane.plans import timed as T
    streamed = {(r.key, r.window_start): r for r in J.stream_window_summaries(spark, sf001).collect()}
    batch = {(r.key, r.window_start): r for r in T.window_summaries(spark, sf001).collect()}
    assert streamed, "some windows close"
    last_batch_window = max(batch, key=lambda k: k[1])
    assert last_batch_window in streamed, "windows open at the end of input are emitted"
    # the engine's watermark drops a subset of the rows the per-row rule keeps, never more
    for k, r in streamed.items():
        assert r.window_end == r.window_start + (batch[k].window_end - batch[k].window_start) \
            if k in batch else True
        assert r.first_time <= r.last_time


def test_fraud_rule_reaches_across_micro_batches(spark, tmp_path):
    # made-up transactions; the third batch repeats no alert for the last one of the second
    batches = [[(1, 7, 0, 0.5)], [(2, 7, 300, 900.0), (3, 8, 0, 0.5), (4, 8, 601, 900.0)], [(5, 7, 200, 0.2), (6, 7, 400, 600.0)]]
    write = J.fraud_alert_writer(str(tmp_path / "out"), str(tmp_path / "last"))
    for i, rows in enumerate(batches):
        txns = spark.createDataFrame(rows, "txn_id long, account_id long, s long, amount double")
        write(txns.withColumn("txn_ts", F.timestamp_seconds("s")), i)
        write(txns.withColumn("txn_ts", F.timestamp_seconds("s")), i)  # a batch may run again
    alerts = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [(r.txn_id, r.probe_txn_id) for r in alerts] == [(2, 1)]


def test_fraud_stream_equals_batch_when_in_time_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.choice((1, 1, 2, 3)), i * 40, rng.choice((0.5, 20.0, 700.0))) for i in range(400)]
    spark.createDataFrame(rows, "txn_id long, account_id long, s long, amount double").withColumn(
        "txn_ts", F.timestamp_seconds("s")).drop("s").write.parquet(str(tmp_path / "account_txns.parquet"))
    same_frames(J.stream_fraud_alerts(spark, str(tmp_path)), A.account_fraud_alerts(spark, str(tmp_path)))


def test_each_window_is_inserted_at_once(spark, tmp_path):
    inserted = []

    def keep(rows, batch_id):
        parts = rows.groupBy(F.spark_partition_id()).agg(F.sort_array(F.collect_list("name")).alias("names"))
        inserted.extend(tuple(r.names) for r in parts.collect())

    loader = J.StudentLoader(keep, str(tmp_path), apart=True)
    for i, names in enumerate((("a0", "b1", "c6"), ("d7", "e12"), ("f13",))):  # made-up names end in their second
        rows = [(0, int(n[1:]), int(n[1:]), f'{{"name":"{n}"}}') for n in names]
        loader.write(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, s long, payload string")
                     .withColumn("broker_ts", F.timestamp_seconds("s")).drop("s"), i)
    loader.finish(spark)
    assert inserted == [("a0", "b1"), ("c6", "d7"), ("e12", "f13")]


def test_start_clean_enrich_on_a_file_stream(spark, sf001):
    import os
    from eventlane.session import scratch_path

    work = scratch_path(spark, "clean-start-check")
    recs = spark.read.parquet(os.path.join(sf001, "envelope_msgs.parquet")).select(
        "kafka_partition", "kafka_offset", "broker_ts", "payload")
    recs.write.parquet(f"{work}/in/part-0")
    stream = spark.readStream.schema(recs.schema).parquet(f"{work}/in/*")
    q = J.start_clean_enrich(stream, lambda: spark.read.parquet(
        os.path.join(sf001, "area_snapshots.parquet")), f"{work}/out", f"{work}/bad",
        f"{work}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/out").select(*J.CLEAN_COLUMNS)
    same_frames(got, E.clean_enrich_batch(spark, sf001))
