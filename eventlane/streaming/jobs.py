"""The jobs as Structured Streaming queries over replayed inputs.

Each job function stages its input as an arrival-ordered replay in a fresh folder
under the shared checkpoint root, runs the stream until the input is consumed
(``availableNow``), and returns the final contents of its output.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.functions.json import element_columns, parse_variant, text_field
from eventlane.functions.lines import timed_line_columns
from eventlane.functions.once import computed_once
from eventlane.functions.text import space_tokens, whitespace_tokens
from eventlane.operators import envelopes as env
from eventlane.operators.joins import join_small
from eventlane.operators.lookup import Lookup, prepare
from eventlane.operators.ordered import time_bucket
from eventlane.plans.accounts import adjacent_alerts
from eventlane.plans.students import LOAD_WINDOW, decode_students
from eventlane.plans.students import RECORD_KEY as STUDENT_KEY
from eventlane.sinks.topic import FolderTopic, header_value, to_records
from eventlane.sources.tables import read_table
from eventlane.streaming.carried import carried, count_window_writer, running_count_writer
from eventlane.streaming.replay import (Replay, batch_folder_writer, far_future,
                                        latest_per_key, read_batches, run_available, work_folder)


def _lines(spark: SparkSession, base: str, feed: str | None) -> DataFrame:
    df = read_table(spark, base, "text_lines", ["line_id", "feed", "arrived_at", "line"])
    return df.where(F.col("feed") == feed) if feed else df


def _word_counts(stream: DataFrame) -> DataFrame:
    return (stream.select(F.explode(space_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def _update_writer(df: DataFrame, out: str):
    return lambda: df.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out))


def _append_writer(df: DataFrame, out: str):
    return lambda: df.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out))


def _replayed_word_totals(spark: SparkSession, replay: Replay, work: str) -> DataFrame:
    counts = _word_counts(replay.stream(spark))
    replay.run(spark, _update_writer(counts, f"{work}/out"), f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/out", None), ["word"])


def stream_file_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word totals over the file lines read once as a finite stream."""
    work = work_folder(spark, "file-word-totals")
    replay = Replay(_lines(spark, base, "file").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    return _replayed_word_totals(spark, replay, work)


def running_word_count_topic(spark: SparkSession, base: str) -> DataFrame:
    """Per-word totals over topic lines read as a stream, kept in checkpointed state."""
    work = work_folder(spark, "topic-word-totals")
    replay = Replay(_lines(spark, base, "topic").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    return _replayed_word_totals(spark, replay, work)


def _relay_to_topic(spark: SparkSession, base: str, work: str) -> FolderTopic:
    """Relay job: every socket line, unchanged, as one unkeyed message on the topic."""
    replay = Replay(_lines(spark, base, "socket").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    topic = FolderTopic(f"{work}/topic")
    records = to_records(replay.stream(spark), F.col("line"), None,
                         {"line_id": F.col("line_id")})
    replay.run(spark, lambda: records.writeStream.foreachBatch(topic.writer()),
               f"{work}/relay-checkpoint")
    return topic


def relay_lines_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Messages on the topic after relaying the socket lines."""
    topic = _relay_to_topic(spark, base, work_folder(spark, "relay-topic"))
    msgs = topic.read(spark)
    return msgs.select(header_value(F.col("headers"), "line_id").cast("long").alias("line_id"),
                       F.col("value").cast("string").alias("value"))


def kafka_roundtrip_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Relay socket lines to a topic, then count words read back from it as a stream."""
    work = work_folder(spark, "topic-roundtrip")
    topic = _relay_to_topic(spark, base, work)
    schema = topic.read(spark).schema
    lines = topic.stream(spark, schema).select(F.col("value").cast("string").alias("line"))
    counts = _word_counts(lines)
    run_available(_update_writer(counts, f"{work}/out")(), f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/out", None), ["word"])


def first_deliveries(records: DataFrame, keys: list[str], window: str = "1 hour") -> DataFrame:
    """Stream records without those that repeat ``keys`` within ``window``.

    The window runs on the time of reading, not on a time in the records: a record of a
    partition that lags by hours, or of a transaction days ago, is late but never dropped.
    """
    return (records.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", window)
            .dropDuplicatesWithinWatermark(keys).drop("_read_at"))


def stream_dedupe_envelopes(spark: SparkSession, base: str, delay: str = "1 hour") -> DataFrame:
    """Each (partition, offset) passes once; seen ids expire ``delay`` after their reading."""
    work = work_folder(spark, "dedupe-envelopes")
    recs = read_table(spark, base, "envelope_msgs",
                      ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload"])
    replay = Replay(recs, f"{work}/input", F.unix_micros("broker_ts"))
    deduped = first_deliveries(replay.stream(spark), env.RECORD_KEY, delay)
    replay.run(spark, _append_writer(deduped, f"{work}/out"), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


def account_totals_stream(txns: DataFrame, delay: str = "1 day") -> DataFrame:
    """Running count and total amount of each account's distinct transactions."""
    return (first_deliveries(txns, ["txn_id"], delay)
            .groupBy("account_id").agg(F.count("*").alias("txns"), F.sum("amount").alias("total")))


def stream_account_totals(spark: SparkSession, base: str, delay: str = "1 day") -> DataFrame:
    """Per account: distinct transactions and the sum of their amounts, as a stream.

    Repeat deliveries are dropped with state on txn_id that expires ``delay`` after its
    reading, however old the transaction is.
    """
    work = work_folder(spark, "account-totals")
    txns = read_table(spark, base, "account_txns", ["txn_id", "account_id", "txn_ts", "amount"])
    replay = Replay(txns, f"{work}/input", F.col("txn_id"))
    totals = account_totals_stream(replay.stream(spark), delay)
    replay.run(spark, _update_writer(totals, f"{work}/out"), f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/out", None), ["account_id"])


def stream_sliding_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Socket words in 2 s windows every 1 s of arrival time, as an update-mode stream."""
    work = work_folder(spark, "sliding-words")
    replay = Replay(_lines(spark, base, "socket").select("line_id", "arrived_at", "line"),
                    f"{work}/input", F.col("line_id"))
    counts = (replay.stream(spark).withWatermark("arrived_at", "10 seconds")
              .select(F.window("arrived_at", "2 seconds", "1 second").alias("w"),
                      F.explode(whitespace_tokens("line")).alias("word"))
              .groupBy("w", "word").agg(F.count("*").alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "count"))
    replay.run(spark, _update_writer(counts, f"{work}/out"), f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/out", None), ["window_start", "word"])


# Key of the end-of-input marker row; real keys never contain a NUL character.
END_MARKER = "\u0000end-of-input"


def stream_session_members(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of socket lines keyed by text, 5 s gap on arrival, closed at end of input.

    The stream keeps only the bounds of open sessions in state, however long they last. Lines
    find their session afterwards, by text and time bucket.
    """
    work = work_folder(spark, "stream-sessions")
    replay = Replay(_lines(spark, base, "socket").select("line_id", "arrived_at", "line"),
                    f"{work}/input", F.col("line_id"))
    sessions = (replay.stream(spark).withWatermark("arrived_at", "0 seconds")
                .groupBy("line", F.session_window("arrived_at", "5 seconds").alias("s"))
                .agg(F.count("*").alias("lines")))
    out = sessions.select(
        "line", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"))
    # The marker is dropped in the sink, not in the query: a filter in the query
    # would be pushed below the watermark and the marker would never move it.
    drop_marker = batch_folder_writer(f"{work}/out",
                                      lambda df, _: df.where(F.col("line") != END_MARKER))
    replay.run(spark, lambda: out.writeStream.outputMode("append").foreachBatch(drop_marker),
               f"{work}/checkpoint",
               end_marker={"line": END_MARKER, "line_id": -1, "arrived_at": far_future(spark)})
    spans = read_batches(spark, f"{work}/out", None).select(
        F.col("line").alias("of"), "session_start", "session_end",
        F.explode(F.sequence(time_bucket("session_start"), time_bucket("session_end"))).alias("in"))
    lines = replay.dealt.select("line_id", "line", "arrived_at", time_bucket("arrived_at").alias("bucket"))
    return lines.join(spans, F.col("line").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))
                      & (F.col("arrived_at") >= F.col("session_start"))
                      & (F.col("arrived_at") < F.col("session_end"))).select(
        "line", "session_start", "session_end", "line_id")


def stream_count_windows(spark: SparkSession, base: str) -> DataFrame:
    """Count windows over socket lines keyed by text, with totals carried across batches."""
    work = work_folder(spark, "stream-count-windows")
    replay = Replay(_lines(spark, base, "socket").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    lines, writer = replay.stream(spark), count_window_writer(f"{work}/out", f"{work}/totals")
    replay.run(spark, lambda: lines.writeStream.foreachBatch(writer), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", None).where("fired").select("line", "fire_no", "line_id")


# Far-future instant (epoch milliseconds) carried by the end-of-input marker line.
FAR_FUTURE_MS = 253_402_214_400_000


def _timed_marker(spark: SparkSession) -> dict:
    return {"arrival_seq": -1, "arrived_at": far_future(spark),
            "line": f"{END_MARKER},{FAR_FUTURE_MS}"}


def _drop_marker_writer(out: str, key_col: str):
    return batch_folder_writer(out, lambda df, _: df.where(F.col(key_col) != END_MARKER))


def _timed_replay(spark: SparkSession, base: str, work: str) -> tuple[Replay, DataFrame]:
    lines = read_table(spark, base, "timed_lines", ["arrival_seq", "arrived_at", "line"])
    replay = Replay(lines, f"{work}/input", F.col("arrival_seq"))
    cols = timed_line_columns("line")
    parsed = replay.stream(spark).select("arrival_seq", *[c.alias(n) for n, c in cols.items()])
    return replay, parsed.where("ok")


def stream_window_extents(spark: SparkSession, base: str) -> DataFrame:
    """2 s event-time windows under a 2 s watermark: each window's bounds and first/last
    event, rows behind the engine's watermark dropped; windows still open when the
    input ends are closed by the end-of-input marker."""
    work = work_folder(spark, "stream-extents")
    replay, parsed = _timed_replay(spark, base, work)
    agg = (parsed.withWatermark("event_time", "2 seconds")
           .groupBy("key", F.window("event_time", "2 seconds").alias("w"))
           .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")))
    out = agg.select("key", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), "first_time", "last_time")
    sink = _drop_marker_writer(f"{work}/out", "key")
    replay.run(spark, lambda: out.writeStream.outputMode("append").foreachBatch(sink),
               f"{work}/checkpoint", end_marker=_timed_marker(spark))
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


def stream_window_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Per key, 3 s event-time windows under a 10 s watermark: count and first/last event;
    windows still open when the input ends are closed by the end-of-input marker."""
    work = work_folder(spark, "stream-summaries")
    replay, parsed = _timed_replay(spark, base, work)
    agg = (parsed.withWatermark("event_time", "10 seconds")
           .groupBy("key", F.window("event_time", "3 seconds").alias("w"))
           .agg(F.count("*").alias("n"), F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time")))
    out = agg.select("key", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), "n", "first_time", "last_time")
    sink = _drop_marker_writer(f"{work}/out", "key")
    replay.run(spark, lambda: out.writeStream.outputMode("append").foreachBatch(sink),
               f"{work}/checkpoint", end_marker=_timed_marker(spark))
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


class RefreshingLookup:
    """The area lookup as of the latest poll, reloaded when older than ``refresh_s``.

    ``load`` returns the snapshot history (one row per read). A failed reload keeps
    the previous history, so the last good snapshot stays in force; empty reads
    never take effect because versions skip them.
    """

    def __init__(self, load, refresh_s: float = 60.0):
        self.load, self.refresh_s = load, refresh_s
        self.lookup, self.loaded_at = None, 0.0

    def get(self) -> Lookup:
        if self.lookup is None or time.monotonic() - self.loaded_at >= self.refresh_s:
            try:
                self.lookup = prepare(self.load())
                self.loaded_at = time.monotonic()
            except Exception:
                if self.lookup is None:
                    raise
        return self.lookup


def clean_enrich_writer(lookup_source: RefreshingLookup, out: str, quarantine: str):
    """``foreachBatch`` body of the clean job: flatten, enrich, write JSON rows and quarantine.

    Both outputs go to the batch's own folder, so re-running a batch replaces them.
    """
    def write(decoded: DataFrame, batch_id: int) -> None:
        enriched = env.enrich(decoded, lookup_source.get())
        typed = computed_once(env.flatten(enriched, keep=("element",)), ["type", "score", "level"])
        fields = F.try_variant_get("element", "$", "map<string,variant>")
        json_row = F.to_json(F.map_concat(
            F.map_filter(F.coalesce(fields, F.create_map().cast("map<string,variant>")),
                         lambda k, v: ~k.isin("type", "score", "level", "area", "dt")),
            F.map_filter(F.try_variant_get(F.to_variant_object(F.struct(
                "type", "score", "level", "area", "dt")), "$", "map<string,variant>"),
                lambda k, v: ~F.is_variant_null(v))))
        (typed.select(*env.RECORD_KEY, "elem_index", "type", "score", "level", "area", "dt",
                      json_row.alias("value"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
    return _with_quarantine(write, quarantine)


def clean_message_writer(lookup_source: RefreshingLookup, deliver, quarantine: str):
    """``foreachBatch`` body of the clean job with topic output: each element goes out as one
    unkeyed JSON message. ``deliver(records, batch_id)`` takes the messages, such as
    ``FolderTopic.writer()`` or a function that calls ``write_kafka``."""
    def write(decoded: DataFrame, batch_id: int) -> None:
        messages = env.flatten_passthrough(env.enrich(decoded, lookup_source.get()))
        deliver(to_records(messages, F.col("json")), batch_id)
    return _with_quarantine(write, quarantine)


def _with_quarantine(write, quarantine: str):
    """Decode each micro-batch, hand it to ``write`` and set aside the records that are no use.

    The batch is kept while both read it, so its source and state run once.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            decoded = env.decode_envelopes(kept)
            write(decoded, batch_id)
            (decoded.where(F.col("reason").isNotNull()).select(*env.RECORD_KEY, "reason", "payload")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        finally:
            kept.unpersist()
    return process


def kafka_envelopes(kafka: DataFrame) -> DataFrame:
    """Kafka source rows as envelope records (kafka_partition, kafka_offset, broker_ts, payload)."""
    return kafka.select(F.col("partition").alias("kafka_partition"),
                        F.col("offset").alias("kafka_offset"),
                        F.col("timestamp").alias("broker_ts"),
                        F.col("value").cast("string").alias("payload"))


def deduplicated_records(records: DataFrame, redelivery_window: str = "1 hour") -> DataFrame:
    """Stream records with redelivered (partition, offset) copies dropped; seen ids are
    kept in checkpointed state for ``redelivery_window`` after their reading."""
    return first_deliveries(records, env.RECORD_KEY, redelivery_window)


def start_clean_enrich(records: DataFrame, load_snapshots, out: str, quarantine: str,
                       checkpoint: str, refresh_s: float = 60.0,
                       trigger: dict | None = None, deliver=None):
    """Start the clean-and-enrich job on a streaming source of envelope records.

    ``load_snapshots()`` returns the lookup snapshot history (for example the
    table the ``hash_snapshots`` source appends to); it is reloaded when older
    than ``refresh_s``. Rows go to ``out`` and bad records to ``quarantine``, one
    replay-safe folder per micro-batch; offsets and dedupe state live in
    ``checkpoint``. With ``deliver``, elements go out as topic messages instead (see
    ``clean_message_writer``) and ``out`` stays unused. Returns the running query.
    """
    lookup_source = RefreshingLookup(load_snapshots, refresh_s)
    writer = (clean_message_writer(lookup_source, deliver, quarantine) if deliver
              else clean_enrich_writer(lookup_source, out, quarantine))
    query = (deduplicated_records(records).writeStream.foreachBatch(writer)
             .option("checkpointLocation", checkpoint))
    if trigger:
        query = query.trigger(**trigger)
    return query.start()


def _clean_stream(spark: SparkSession, replay: Replay, snapshots_path: str, work: str,
                  slices: range) -> None:
    source = RefreshingLookup(lambda: spark.read.parquet(snapshots_path))
    records = deduplicated_records(replay.stream(spark))
    writer = clean_enrich_writer(source, f"{work}/out", f"{work}/quarantine")
    replay.run(spark, lambda: records.writeStream.foreachBatch(writer), f"{work}/checkpoint",
               slices=slices)


CLEAN_COLUMNS = ["kafka_partition", "kafka_offset", "elem_index", "type", "score", "level",
                 "area", "dt"]


def _envelope_replay(spark: SparkSession, base: str, work: str) -> Replay:
    recs = read_table(spark, base, "envelope_msgs",
                      ["kafka_partition", "kafka_offset", "broker_ts", "payload"])
    return Replay(recs, f"{work}/input", F.unix_micros("broker_ts"))


def clean_enrich_stream(spark: SparkSession, base: str) -> DataFrame:
    """The clean-and-enrich job as a stream; returns the final contents of its output."""
    work = work_folder(spark, "clean-enrich-stream")
    replay = _envelope_replay(spark, base, work)
    _clean_stream(spark, replay, f"{base.rstrip('/')}/area_snapshots.parquet", work,
                  range(replay.slices))
    return read_batches(spark, f"{work}/out", None).select(*CLEAN_COLUMNS)


def clean_enrich_restart(spark: SparkSession, base: str) -> DataFrame:
    """Run the clean stream over the first arrival slice, stop, then resume from the
    same checkpoint after the rest arrives; every row is delivered once."""
    work = work_folder(spark, "clean-enrich-restart")
    replay = _envelope_replay(spark, base, work)
    snapshots = f"{base.rstrip('/')}/area_snapshots.parquet"
    _clean_stream(spark, replay, snapshots, work, range(0, 1))
    _clean_stream(spark, replay, snapshots, work, range(1, replay.slices))
    return read_batches(spark, f"{work}/out", None).select(*CLEAN_COLUMNS)


def clean_enrich_topic(spark: SparkSession, base: str) -> DataFrame:
    """The clean-and-enrich job delivering to a topic: its messages, and the fields that a
    reader of the topic decodes from them."""
    work = work_folder(spark, "clean-enrich-topic")
    replay = _envelope_replay(spark, base, work)
    topic = FolderTopic(f"{work}/topic")
    source = RefreshingLookup(lambda: read_table(spark, base, "area_snapshots"))
    writer = clean_message_writer(source, topic.writer(), f"{work}/quarantine")
    records = deduplicated_records(replay.stream(spark))
    replay.run(spark, lambda: records.writeStream.foreachBatch(writer), f"{work}/checkpoint")
    read = topic.read(spark).select(F.col("value").cast("string").alias("value"))
    parsed = read.select("value", parse_variant("value").alias("element"))
    fields = element_columns(F.col("element"))
    return parsed.select("value", *[c.alias(n) for n, c in fields.items()],
                         text_field(F.col("element"), "area").alias("area"),
                         text_field(F.col("element"), "dt").alias("dt"))


def relay_lines_to_list(spark: SparkSession, base: str) -> DataFrame:
    """Relay job: push every socket line onto the list ``m_word``; returns the list."""
    from eventlane.sinks.lists import FolderList

    work = work_folder(spark, "relay-list")
    replay = Replay(_lines(spark, base, "socket").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    target = FolderList(f"{work}/list", "m_word")
    stream = replay.stream(spark)
    replay.run(spark, lambda: stream.writeStream.foreachBatch(target.writer("line", "line_id")),
               f"{work}/checkpoint")
    return target.read(spark)


STUDENT_TABLE_COLUMNS = ["name", "age", "create_date"]
STUDENT_ROW = "broker_ts timestamp, name string, age int, create_date string"
STUDENT_RECORD = "kafka_partition int, kafka_offset long, broker_ts timestamp, payload string"


class StudentLoader:
    """Inserts student records into a table, all records of a 5 s window of arrival as one batch.

    A window is inserted when a later record has come; until then its records go from one
    micro-batch to the next in a folder. ``table_writer`` gets each window in one partition.
    With ``apart`` it is alone there, so that a database takes it in one transaction; files of a
    micro-batch appear together anyway. Records that lag behind an inserted window make another
    batch. What can't be decoded goes to quarantine.
    """

    def __init__(self, table_writer, folder: str, apart: bool = False):
        self.table_writer, self.folder, self.apart = table_writer, folder, apart

    def write(self, batch: DataFrame, batch_id: int, end: bool = False) -> None:
        """``foreachBatch`` body; with ``end``, windows that are still open are inserted too."""
        spark = batch.sparkSession
        decoded = decode_students(batch).persist()
        try:
            decoded.where("not ok").select(*STUDENT_KEY, "payload").write.mode("overwrite").parquet(
                f"{self.folder}/quarantine/batch_id={batch_id}")
            new = decoded.where("ok").select("broker_ts", *STUDENT_TABLE_COLUMNS)
            rows = carried(spark, f"{self.folder}/open", batch_id, STUDENT_ROW).unionByName(new).withColumn(
                "load_window", F.window("broker_ts", LOAD_WINDOW))
            latest = rows.agg(F.max("broker_ts")).first()[0]
            over = F.lit(True) if end or latest is None else F.col("load_window.end") <= F.lit(latest)
            ready = self._apart(rows.where(over)) if self.apart else rows.where(over).repartition("load_window")
            self.table_writer(ready.select(*STUDENT_TABLE_COLUMNS), batch_id)
            rows.where(~over).drop("load_window").write.mode("overwrite").parquet(f"{self.folder}/open/batch_id={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/done/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    @staticmethod
    def _apart(rows: DataFrame) -> DataFrame:
        """Each window in a partition of its own."""
        numbered = rows.select("load_window").distinct().withColumn(
            "place", F.row_number().over(Window.orderBy("load_window")) - 1)
        windows = numbered.count()
        return join_small(rows, numbered, "load_window", "inner", rows=windows).repartitionById(max(1, windows), "place")

    def finish(self, spark: SparkSession) -> None:
        """Insert the last windows when the input has ended."""
        last = spark.read.parquet(f"{self.folder}/done").agg(F.max("batch_id")).first()[0]
        self.write(spark.createDataFrame([], STUDENT_RECORD), last + 1, end=True)


def student_db_load(spark: SparkSession, base: str, jdbc_url: str | None = None,
                    table: str = "students") -> DataFrame:
    """Loader job: student records from the topic, decoded, inserted window by window.

    With ``jdbc_url`` rows go to that database table (replay-safe by batch id);
    without it they go to a Parquet table under the job's folder with the same
    replay-safe semantics. Returns the final contents of the table.
    """
    from eventlane.sinks.jdbc import replay_safe_jdbc_writer

    work = work_folder(spark, "student-load")
    recs = read_table(spark, base, "student_msgs",
                      ["kafka_partition", "kafka_offset", "broker_ts", "payload"])
    replay = Replay(recs, f"{work}/input", F.unix_micros("broker_ts"))
    records = first_deliveries(replay.stream(spark), ["kafka_partition", "kafka_offset"], "1 day")
    table_writer = (replay_safe_jdbc_writer(jdbc_url, table) if jdbc_url
                    else batch_folder_writer(f"{work}/table"))
    loader = StudentLoader(table_writer, f"{work}/loader", apart=jdbc_url is not None)
    replay.run(spark, lambda: records.writeStream.foreachBatch(loader.write), f"{work}/checkpoint")
    loader.finish(spark)
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, table).select(*STUDENT_TABLE_COLUMNS)
    return read_batches(spark, f"{work}/table", None).select(*STUDENT_TABLE_COLUMNS)


LAST_TXN = "account_id long, txn_id long, txn_ts timestamp, amount double"


def fraud_alert_writer(out: str, last: str):
    """``foreachBatch`` body of the fraud rule: the batch's transactions are judged together with
    the last one of each account so far, which goes from batch to batch in ``last``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        before = carried(batch.sparkSession, last, batch_id, LAST_TXN)
        rows = batch.select(*before.columns).persist()
        try:
            known = before.unionByName(rows)
            adjacent_alerts(known).join(before.select("txn_id"), "txn_id", "left_anti").write.mode(
                "overwrite").parquet(f"{out}/batch_id={batch_id}")
            latest = known.groupBy("account_id").agg(F.max(F.struct("txn_ts", "txn_id", "amount")).alias("t"))
            latest.select("account_id", "t.txn_id", "t.txn_ts", "t.amount").write.mode("overwrite").parquet(
                f"{last}/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return process


def stream_fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The fraud rule over transactions that arrive as a stream: each is compared with the one
    before it on its account, also across micro-batches."""
    work = work_folder(spark, "fraud-alerts")
    txns = read_table(spark, base, "account_txns", ["txn_id", "account_id", "txn_ts", "amount"])
    replay = Replay(txns, f"{work}/input", F.col("txn_id"))
    stream = first_deliveries(replay.stream(spark), ["txn_id"], "1 day")
    writer = fraud_alert_writer(f"{work}/out", f"{work}/last")
    replay.run(spark, lambda: stream.writeStream.foreachBatch(writer), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


def running_word_count_file(spark: SparkSession, base: str) -> DataFrame:
    """The file lines read once as a finite stream: one row per token occurrence with the
    word's count so far, continued from batch to batch."""
    work = work_folder(spark, "running-file-words")
    replay = Replay(_lines(spark, base, "file").select("line_id", "line"), f"{work}/input",
                    F.col("line_id"))
    tokens = replay.stream(spark).select(
        "line_id", F.posexplode(space_tokens("line")).alias("pos", "word"))
    writer = running_count_writer(f"{work}/out", f"{work}/totals", "word", ["line_id", "pos"],
                                  "running_count")
    replay.run(spark, lambda: tokens.writeStream.foreachBatch(writer), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


def start_snapshot_poller(spark: SparkSession, table: str, checkpoint: str,
                          interval_s: float = 60.0, **client_options):
    """Poll the lookup hash every ``interval_s`` seconds and append each whole snapshot
    (snapshot_id, read_at, entries) to the Parquet table ``table``; failed reads are
    appended with null entries so that versioning can skip them. Returns the query.

    ``client_options`` name the hash: ``url`` and ``key`` for Redis, or ``path`` for
    a JSON object file.
    """
    from eventlane.sources.hash_source import register

    register(spark)
    reader = spark.readStream.format("hash_snapshots").option("interval", str(interval_s))
    for k, v in client_options.items():
        reader = reader.option(k, str(v))
    return (reader.load().writeStream.format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).start())
