"""Comparing what a stream has saved as its state with the table that it read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.plans.accounts import TXN_COLUMNS
from eventlane.sources.tables import read_table
from eventlane.streaming.jobs import account_totals_stream
from eventlane.streaming.replay import Replay, batch_folder_writer, work_folder


def saved_totals(spark: SparkSession, checkpoint: str, names: list[str]) -> DataFrame:
    """Groups and running aggregates in a stream's checkpoint: the keys, and the values as
    ``names``, in the order in which the query computes them."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().first()[0]
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    values = state.schema["value"].dataType.names
    return state.select("key.*", *[F.col("value")[v].alias(n) for v, n in zip(values, names)])


def audit_account_state(spark: SparkSession, checkpoint: str, txns: DataFrame) -> DataFrame:
    """Each account's transactions and total in the checkpoint next to those of ``txns``."""
    saved = saved_totals(spark, checkpoint, ["saved_txns", "saved_total"])
    now = txns.dropDuplicates(["account_id", "txn_id"]).groupBy("account_id").agg(
        F.count("*").alias("txns"), F.sum("amount").alias("total"))
    return saved.join(now, "account_id", "full").select("account_id", "saved_txns", "saved_total", "txns", "total")


def account_state_audit(spark: SparkSession, base: str) -> DataFrame:
    """Run the account stream, stop it half way, go on from its checkpoint, then audit that."""
    work = work_folder(spark, "state-audit")
    txns = read_table(spark, base, "account_txns", TXN_COLUMNS)
    replay = Replay(txns, f"{work}/input", F.col("txn_id"), least=2)
    totals = account_totals_stream(replay.stream(spark))
    # run() starts the stream anew for each slice, from the checkpoint
    replay.run(spark, lambda: totals.writeStream.outputMode("update").foreachBatch(
        batch_folder_writer(f"{work}/out")), f"{work}/checkpoint")
    return audit_account_state(spark, f"{work}/checkpoint", txns)


# Expected-result SQL (DuckDB dialect), used by the test suite.
ACCOUNT_STATE_AUDIT_SQL = """
SELECT account_id, count(*) AS saved_txns, sum(amount) AS saved_total, count(*) AS txns, sum(amount) AS total
FROM (SELECT DISTINCT ON (txn_id) * FROM account_txns) GROUP BY account_id
"""
