"""When each key of a stream becomes active and when it falls silent, by timers.

A key's state is the time of its last event. A timer ends its activity when that is long
enough ago, although no further event comes, and removes the state. Events are first put
together to spans of activity where they are read, so a busy key sends a few rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlane.sources.tables import read_table
from eventlane.streaming.replay import (Replay, batch_folder_writer, far_future, read_batches,
                                        work_folder)
from eventlane.streaming.state import timer_state

PRESENCE_GAP_SECONDS = 1800
# Events of one key reach the stream in order, up to this delay.
DISORDER = "1 minute"


def _spans(gap: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame.sort_values(["name", "at"])
            begins = (rows["name"] != rows["name"].shift()) | (rows["at"].diff() > gap)
            yield rows.groupby(begins.cumsum()).agg(
                name=("name", "first"), first=("at", "min"), last=("at", "max"))
    return run


class Activity(StatefulProcessor):
    """Emits (name, changed_at, active) when a key's activity begins and ends; times in
    microseconds, and at most ``gap`` of them between two events of one activity."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle) -> None:
        self.handle, self.last = handle, handle.getValueState("last", "at long")

    def _expiry(self, last: int) -> int:
        return (last + self.gap) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = last = self.last.get()[0] if self.last.exists() else None
        for first, until in sorted((r["first"], r["last"]) for r in rows):
            if last is None or first - last > self.gap:
                if last is not None:
                    yield Row(name=key[0], changed_at=last + self.gap, active=False)
                yield Row(name=key[0], changed_at=first, active=True)
            last = until if last is None else max(last, until)
        if last != before:
            if before is not None:
                self.handle.deleteTimer(self._expiry(before))
            self.handle.registerTimer(self._expiry(last))
            self.last.update((last,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last = self.last.get()[0]
        self.last.clear()
        yield Row(name=key[0], changed_at=last + self.gap, active=False)

    def close(self) -> None:
        pass


def activity_changes(events: DataFrame, key: str, at: str, gap_seconds: float, clock: bool = False) -> DataFrame:
    """Changes of each ``key`` of a stream as (name, changed_at, active).

    A key becomes active with an event and silent ``gap_seconds`` after its last one; an event
    at that very moment still keeps it active. With ``clock`` the time of day ends activities,
    for streams whose events carry their time of arrival; otherwise later events of any key do.
    Start the stream within ``timer_state``.
    """
    spans = events.select(F.col(key).alias("name"), F.unix_micros(at).alias("at")).mapInPandas(
        _spans(int(gap_seconds * 1e6)), "name string, first long, last long")
    if not clock:
        spans = spans.withColumn("until", F.timestamp_micros("last")).withWatermark("until", DISORDER)
    changes = spans.groupBy("name").transformWithState(
        Activity(int(gap_seconds * 1e6)), "name string, changed_at long, active boolean", "append",
        "ProcessingTime" if clock else "EventTime")
    return changes.withColumn("changed_at", F.timestamp_micros("changed_at"))


def client_presence_log(spark: SparkSession, base: str) -> DataFrame:
    """When each client of the socket feed comes online, and goes offline after 30 minutes
    without a line."""
    work = work_folder(spark, "client-presence")
    lines = read_table(spark, base, "text_lines", ["line_id", "feed", "source", "arrived_at"])
    replay = Replay(lines.where("feed = 'socket'").drop("feed"), f"{work}/input", F.col("line_id"),
                    least=2)
    changes = activity_changes(replay.stream(spark), "source", "arrived_at", PRESENCE_GAP_SECONDS)
    # the row that marks the end of the input has no client
    sink = batch_folder_writer(f"{work}/out", lambda df, _: df.where("name is not null"))
    with timer_state(spark):
        replay.run(spark, lambda: changes.writeStream.foreachBatch(sink), f"{work}/checkpoint",
                   end_marker={"arrived_at": far_future(spark)})
    return read_batches(spark, f"{work}/out", None).select(
        F.col("name").alias("source"), "changed_at", F.col("active").alias("online"))


# Expected-result SQL (DuckDB dialect), used by the test suite.
CLIENT_PRESENCE_LOG_SQL = """
WITH gaps AS (
  SELECT source, arrived_at, coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 30 MINUTE, true) AS begins,
         coalesce(lead(arrived_at) OVER w - arrived_at > INTERVAL 30 MINUTE, true) AS ends
  FROM text_lines WHERE feed = 'socket' WINDOW w AS (PARTITION BY source ORDER BY arrived_at, line_id))
SELECT source, arrived_at AS changed_at, true AS online FROM gaps WHERE begins
UNION ALL SELECT source, arrived_at + INTERVAL 30 MINUTE, false FROM gaps WHERE ends
"""
