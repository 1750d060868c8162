"""Tiny test payments that nothing follows: a keyed stream with timers.

Accounts are cut into slots as long as the time that is waited for a further payment. Within
a slot every payment but the last one is followed by another, so a slot's state is its last
payment and the first one of the slot after it. A timer judges the slot when nothing that
counts can come any more, then removes it: idle accounts have no state, and a busy one is
spread over its slots.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlane.sources.tables import read_table
from eventlane.streaming.replay import (Replay, batch_folder_writer, far_future, read_batches,
                                        work_folder)
from eventlane.streaming.state import timer_state

TINY_AMOUNT = 1.00
FOLLOWED_WITHIN_SECONDS = 600
# A payment arrives at most an hour after later ones.
DISORDER = "3601 seconds"

ALERT = "txn_id long, account_id long, txn_ts long, amount double"


class SlotEnd(StatefulProcessor):
    """Emits the last payment of a slot of ``wait`` microseconds if it is tiny and none follows."""

    def __init__(self, tiny: float, wait: int):
        self.tiny, self.wait = tiny, wait

    def init(self, handle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "at long, txn_id long, amount double, next long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.seen.exists()
        at, txn_id, amount, following = self.seen.get() if known else (None,) * 4
        for row in rows:
            if not row["own"]:
                following = row["at"] if following is None else min(following, row["at"])
            elif at is None or (row["at"], row["txn_id"]) > (at, txn_id):
                at, txn_id, amount = row["at"], row["txn_id"], row["amount"]
        self.seen.update((at, txn_id, amount, following))
        if not known:
            self.handle.registerTimer((key[1] + 2) * self.wait // 1000)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        at, txn_id, amount, following = self.seen.get()
        self.seen.clear()
        if amount is not None and amount < self.tiny and (following is None or following > at + self.wait):
            yield Row(txn_id=txn_id, account_id=key[0], txn_ts=at, amount=amount)

    def close(self) -> None:
        pass


def unfollowed(payments: DataFrame, tiny: float = TINY_AMOUNT, wait_seconds: int = FOLLOWED_WITHIN_SECONDS,
               disorder: str = DISORDER) -> DataFrame:
    """Payments below ``tiny`` of a stream (txn_id, account_id, txn_ts, amount) that no payment of
    their account follows within ``wait_seconds``, with alert_at, the end of that time.

    Payments may come out of order by ``disorder`` and repeatedly. Start the stream within
    ``timer_state``.
    """
    wait = wait_seconds * 1_000_000
    at = F.unix_micros("txn_ts")
    slot = F.floor(at / wait).cast("long")
    rows = payments.withWatermark("txn_ts", disorder).select(
        "txn_ts", "account_id", "txn_id", "amount", at.alias("at"), F.inline(F.array(
            *[F.struct((slot - i).alias("slot"), F.lit(i == 0).alias("own")) for i in (0, 1)])))
    alerts = rows.groupBy("account_id", "slot").transformWithState(SlotEnd(tiny, wait), ALERT, "append", "EventTime")
    return alerts.withColumns({"txn_ts": F.timestamp_micros("txn_ts"),
                               "alert_at": F.timestamp_micros(F.col("txn_ts") + wait)})


def unfollowed_card_tests(spark: SparkSession, base: str) -> DataFrame:
    """Card payments below 1.00 that no payment of their account follows within ten minutes."""
    work = work_folder(spark, "card-tests")
    payments = read_table(spark, base, "card_txns", ["txn_id", "account_id", "txn_ts", "amount"])
    replay = Replay(payments, f"{work}/input", F.col("txn_id"), least=2)
    alerts = unfollowed(replay.stream(spark))
    # the row that marks the end of the input has no account
    sink = batch_folder_writer(f"{work}/out", lambda df, _: df.where("account_id is not null"))
    with timer_state(spark):
        replay.run(spark, lambda: alerts.writeStream.foreachBatch(sink), f"{work}/checkpoint",
                   end_marker={"txn_ts": far_future(spark)})
    return read_batches(spark, f"{work}/out", None).drop("batch_id")


# Expected-result SQL (DuckDB dialect), used by the test suite.
UNFOLLOWED_CARD_TESTS_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
followed AS (SELECT *, lead(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS next_ts FROM t)
SELECT txn_id, account_id, txn_ts, amount, txn_ts + INTERVAL 600 SECOND AS alert_at
FROM followed WHERE amount < 1.00 AND NOT isnan(amount)
  AND (next_ts IS NULL OR next_ts > txn_ts + INTERVAL 600 SECOND)
"""
