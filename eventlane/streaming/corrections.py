"""Event-time windows of a stream whose watermark moves with every row.

The engine's own watermark moves between micro-batches, so what is late depends on where they
are cut. Here each row is judged by the largest event time of all rows before it, as the batch
jobs do, and the result is the same for any batches. From batch to batch go that event time
and the windows that rows may still change.

Rows in time are gathered until their window is over, then published together. Rows that come
a little later publish their window anew; rows that come too late for that go to a second
output. Every micro-batch writes its own folders, so a batch that runs again replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.timefmt import millis_to_ts
from eventlane.operators.lateness import flag_late
from eventlane.operators.ordered import running, sequence_bucket
from eventlane.operators.windows import epoch_window
from eventlane.plans.timed import (SUMMARY_DELAY_MS, SUMMARY_WINDOW_MS, parse_lines)
from eventlane.sources.tables import read_table
from eventlane.streaming.carried import carried
from eventlane.streaming.replay import Replay, read_batches, work_folder

CORRECTED_FOR_MS = 60_000

WINDOW = ["key", "window_start_ms", "window_end_ms"]
# A window's rows so far and how often it was published.
OPEN = ("key string, window_start_ms long, window_end_ms long, version long, n long, first_ms long, "
        "last_ms long")
PUBLISHED = ("key string, window_start timestamp, window_end timestamp, version long, n long, "
             "first_time timestamp, last_time timestamp")
TOO_LATE = ("arrival_seq long, key string, event_time timestamp, window_end timestamp, "
            "watermark timestamp")


def _published(windows: DataFrame) -> DataFrame:
    return windows.select(
        "key", *[millis_to_ts(f"{c}_ms").alias(c) for c in ("window_start", "window_end")], "version", "n",
        millis_to_ts("first_ms").alias("first_time"), millis_to_ts("last_ms").alias("last_time"))


def _together(windows: DataFrame) -> DataFrame:
    """One row a window from several that each cover a part of its rows."""
    return windows.groupBy(*WINDOW).agg(
        F.max("version").alias("version"), F.sum("n").alias("n"), F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"))


class CorrectedWindows:
    """Windows per key over a stream of ``key,millis`` lines, under ``folder``.

    ``writer()`` is the ``foreachBatch`` body for lines (arrival_seq, arrived_at, line);
    ``published`` and ``too_late`` read the two outputs. A window is corrected by rows that the
    watermark has passed by less than ``corrected_for_ms``; with 0, every late row is too late.
    Lines that can't be parsed, or whose window fits no timestamp, are ignored: they don't move
    the watermark either.
    """

    def __init__(self, folder: str, window_ms: int = SUMMARY_WINDOW_MS, delay_ms: int = SUMMARY_DELAY_MS,
                 corrected_for_ms: int = CORRECTED_FOR_MS):
        self.folder, self.window_ms, self.delay_ms = folder, window_ms, delay_ms
        self.corrected_for_ms = corrected_for_ms

    def writer(self) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, batch_id: int) -> None:
            kept = []
            try:
                self._write(parse_lines(batch).where("ok"), batch_id, kept)
            finally:
                for rows in kept:
                    rows.unpersist()
        return write

    def _save(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def _write(self, lines: DataFrame, batch_id: int, kept: list[DataFrame]) -> None:
        spark = lines.sparkSession
        seen = carried(spark, f"{self.folder}/seen", batch_id, "seen long").first()
        seen = seen["seen"] if seen else 0
        bounds = [millis_to_ts(bound).isNotNull() for bound in epoch_window(F.col("event_ms"), self.window_ms)]
        flagged = flag_late(lines.where(bounds[0] & bounds[1]), "arrival_seq", "event_ms", self.window_ms,
                            self.delay_ms, seen)
        corrects = F.col("late") & (F.col("watermark_ms") < F.col("window_end_ms") - 1 + self.corrected_for_ms)
        flagged = flagged.withColumn("corrects", corrects).persist()
        kept.append(flagged)
        now = max(seen, flagged.agg(F.max("event_ms")).first()[0] or 0)
        over = F.col("window_end_ms") - 1 <= now - self.delay_ms

        in_time = flagged.where("not late").groupBy(*WINDOW).agg(
            F.lit(0).cast("long").alias("version"), F.count("*").alias("n"), F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"))
        known = _together(carried(spark, f"{self.folder}/open", batch_id, OPEN).unionByName(in_time)).persist()
        kept.append(known)
        first = known.where(over & (F.col("version") == 0)).withColumn("version", F.lit(1).cast("long"))
        known = known.withColumn("version", F.when(over, F.greatest("version", F.lit(1))).otherwise(F.col("version")))
        corrected = running(
            flagged.where("corrects"), WINDOW, ["arrival_seq"], sequence_bucket("arrival_seq"),
            {"version": ("count", F.lit(1)), "n": ("count", F.lit(1)), "first_ms": ("min", "event_ms"),
             "last_ms": ("max", "event_ms")}, before=known).select(*[c.split()[0] for c in OPEN.split(", ")])
        self._save(_published(first.unionByName(corrected)), "published", batch_id)
        self._save(flagged.where("late and not corrects").select(
            "arrival_seq", "key", "event_time", millis_to_ts("window_end_ms").alias("window_end"),
            millis_to_ts("watermark_ms").alias("watermark")), "too-late", batch_id)

        corrections = flagged.where("corrects").groupBy(*WINDOW).agg(
            F.count("*").alias("version"), F.count("*").alias("n"), F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"))
        after = known.unionByName(corrections).groupBy(*WINDOW).agg(
            F.sum("version").alias("version"), F.sum("n").alias("n"), F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"))
        self._save(after.where(F.col("window_end_ms") - 1 + self.corrected_for_ms > now - self.delay_ms), "open", batch_id)
        self._save(spark.range(1).select(F.lit(now).cast("long").alias("seen")), "seen", batch_id)

    def published(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.folder}/published", PUBLISHED)

    def too_late(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.folder}/too-late", TOO_LATE)

    def finish(self, spark: SparkSession) -> None:
        """Publish the windows that are open at the end of the input. Doing so again changes nothing."""
        last = spark.read.parquet(f"{self.folder}/seen").agg(F.max("batch_id")).first()[0]
        left = carried(spark, f"{self.folder}/open", last + 1, OPEN).where("version = 0")
        self._save(_published(left.withColumn("version", F.lit(1).cast("long"))), "published", last + 1)


def corrected_windows(spark: SparkSession, base: str, slices: int = 2, **options) -> CorrectedWindows:
    """Run the recorded ``timed_lines`` through the stream in so many micro-batches or more."""
    work = work_folder(spark, "corrected-windows")
    lines = read_table(spark, base, "timed_lines", ["arrival_seq", "arrived_at", "line"])
    replay = Replay(lines, f"{work}/input", F.col("arrival_seq"), least=slices)
    windows, stream = CorrectedWindows(f"{work}/windows", **options), replay.stream(spark)
    replay.run(spark, lambda: stream.writeStream.foreachBatch(windows.writer()), f"{work}/checkpoint")
    windows.finish(spark)
    return windows


def window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Summaries of 3 s windows under a 10 s watermark as they are published: once when a window
    is over, and again with each row that comes up to a minute late."""
    return corrected_windows(spark, base).published(spark).drop("batch_id")


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """The second output of the window stream where late rows correct nothing: all late rows."""
    return corrected_windows(spark, base, corrected_for_ms=0).too_late(spark).drop("batch_id")
