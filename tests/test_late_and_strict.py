"""Late stream records, strict parsing and other inputs at the edges; all rows are made up."""

from pyspark.sql import functions as F

from eventlane.functions.json import envelope_columns, number_field, parse_variant
from eventlane.functions.lines import timed_line_columns
from eventlane.operators.callbacks import reduce_by
from eventlane.operators.lateness import flag_late, window_stats
from eventlane.operators.windows import count_window_members
from eventlane.plans import text, timed
from eventlane.streaming.jobs import deduplicated_records, first_deliveries


def run_batches(spark, tmp_path, schema, batches, transform):
    """Feed one file for each batch to a stream restarted from its checkpoint."""
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        (transform(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
         .awaitTermination())
    return spark.read.parquet(out)


def test_a_lagging_partition_keeps_its_records(spark, tmp_path):
    schema = "kafka_partition int, kafka_offset long, at string, payload string"
    batches = [[(0, 1, "2026-03-02 12:00:00", "a")], [(1, 1, "2026-03-02 02:00:00", "b"), (0, 1, "2026-03-02 12:00:00", "a")],
               [(1, 2, "2026-03-01 02:00:00", "c")]]
    found = run_batches(spark, tmp_path, schema, batches, lambda s: deduplicated_records(
        s.withColumn("broker_ts", F.to_timestamp("at"))))
    assert sorted(r.payload for r in found.collect()) == ["a", "b", "c"]


def test_an_old_transaction_counts(spark, tmp_path):
    batches = [[(1, "2026-03-08")], [(2, "2026-03-02"), (1, "2026-03-08")], [(3, "2026-03-01")]]
    found = run_batches(spark, tmp_path, "txn_id long, day string", batches,
                        lambda s: first_deliveries(s, ["txn_id"], "1 day"))
    assert sorted(r.txn_id for r in found.collect()) == [1, 2, 3]


def test_only_whole_objects_are_envelopes(spark):
    good = ['{"data":[]}', ' {"data":[{"a":1}]}\n']
    bad = ['{"data":[]} junk', '{"data":[]}{"data":[]}', '{"data":[]},{"data":[]}', "[]", '{"data":[{"a":1}]}],"n":{}}',
           '{"data":[]}],[0', '{"data":[]},0],[0', "", '{"data":[]', "1"]
    df = spark.createDataFrame([(p,) for p in good + bad], "payload string")
    found = {r.payload: r.reason for r in df.select("payload", envelope_columns()["reason"].alias("reason")).collect()}
    assert all(found[p] is None for p in good) and all(found[p] == "not_json" for p in bad)


def test_scores_are_json_numbers(spark):
    values = {'1.5': 1.5, '"2.5"': 2.5, '-3': -3.0, '"1e2"': 100.0, '"NaN"': None, '"Infinity"': None, '"1.5d"': None,
              'true': None, 'null': None, '""': None}
    df = spark.createDataFrame([(v, f'{{"s":{v}}}') for v in values], "v string, p string")
    found = df.select("v", number_field(parse_variant("p"), "s").alias("s")).collect()
    assert {r.v: r.s for r in found} == values


def test_times_end_with_their_digits_and_may_be_huge(spark):
    rows = [(1, "a,1000"), (2, "a,1000\r"), (3, "a,1772668800000000000"), (4, "a,x")]
    df = spark.createDataFrame(rows, "seq long, line string").select(
        "seq", *[c.alias(n) for n, c in timed_line_columns().items()])
    assert [r.ok for r in df.orderBy("seq").collect()] == [True, False, True, False]
    windows = window_stats(flag_late(df.where("ok"), "seq", "event_ms", 2000, 2000), "key", "event_ms").collect()
    assert sorted(r.n for r in windows) == [1, 1] and sum(r.window_start is None for r in windows) == 1


def test_count_windows_smaller_than_their_slide(spark):
    df = spark.createDataFrame([("k", i) for i in range(1, 8)], "key string, seq long")
    found = count_window_members(df, ["key"], ["seq"], F.lit(0), size=1, slide=3).collect()
    assert sorted((r.fire_no, r.seq) for r in found) == [(1, 3), (2, 6)]


def test_reduce_keeps_64_bit_values(spark):
    big = 9007199254740993
    df = spark.createDataFrame([("a", big), ("a", None), ("b", None), (None, 1), (None, 2)], "k string, v long")
    found = {r.k: r.value for r in reduce_by(df, "k", "v", max, "long").collect()}
    assert found == {"a": big, "b": None, None: 2}


def test_window_jobs_take_every_accepted_time(spark, tmp_path):
    least, most = -(2**63), 2**63 - 1
    lines = [(1, f"a,{least}"), (2, "a,5000"), (3, f"b,{least + 1}"), (4, f"a,{most}"), (5, "a,7000")]
    spark.createDataFrame(lines, "arrival_seq long, line string").withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(9))).write.parquet(str(tmp_path / "timed_lines.parquet"))
    base = str(tmp_path)
    # the least times are late from the start; after the greatest one, so is the last line
    windows = timed.window_summaries(spark, base).collect()
    assert sorted((r.key, r.n, r.window_start is None) for r in windows) == [("a", 1, False), ("a", 1, True)]
    assert {r.key: (r.kept, r.late) for r in timed.late_row_stats(spark, base).collect()} == {"a": (2, 2), "b": (0, 1)}
    delays = {r.key: (r.rows, r.max_delay_ms, r.median_delay_ms)
              for r in timed.device_lateness_profile(spark, base).collect()}
    assert delays == {"a": (4, most, 2000), "b": (1, most, most)}
    for job in (timed.window_extents, timed.window_extent_report, timed.window_summary_report, timed.late_rows):
        assert job(spark, base).collect()


def test_files_keep_carriage_returns_inside_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"one\rtwo one\r\none")
    text.word_count_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    written = spark.read.option("lineSep", "\n").text(str(tmp_path / "out")).collect()
    assert sorted(r.value for r in written) == ["one\t2", "one\rtwo\t1"]
