"""Batch jobs over card transactions per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators.ordered import running, time_bucket
from eventlane.sources.tables import read_table

TXN_COLUMNS = ["txn_id", "account_id", "txn_ts", "amount"]


def _txns(spark: SparkSession, base: str) -> DataFrame:
    """Transactions distinct by txn_id (repeat deliveries are identical rows of one account)."""
    return read_table(spark, base, "account_txns", TXN_COLUMNS).dropDuplicates(
        ["account_id", "txn_id"])


def account_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction: its account's count and sum of amounts so far, in time order."""
    out = running(_txns(spark, base), ["account_id"], ["txn_ts", "txn_id"],
                  time_bucket("txn_ts"),
                  {"running_count": ("count", F.lit(1)), "running_total": ("sum", "amount")})
    return out.select("txn_id", "account_id", "txn_ts", "running_count", "running_total")


def account_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per account and one-minute window of transaction time: count, sum and largest amount.

    A batch result: every transaction counts however late it is. Repeat
    deliveries are removed on (account, window, txn_id), which spreads even one
    busy account-minute over many tasks; the sums are then combined map-side
    before the rows meet per (account, window).
    """
    rows = read_table(spark, base, "account_txns", TXN_COLUMNS).withColumn(
        "window_start", F.window("txn_ts", "1 minute").start)
    distinct = rows.dropDuplicates(["account_id", "window_start", "txn_id"])
    agg = distinct.groupBy("account_id", "window_start").agg(
        F.count("*").alias("txns"), F.sum("amount").alias("total"),
        F.max("amount").alias("max_amount"))
    return agg.select("account_id", "window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                      "txns", "total", "max_amount")


# Example fraud rule: a small amount (a card test) followed, as the account's very next
# transaction and within ten minutes, by a large one.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
RULE_WINDOW_SECONDS = 600

def account_fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts where an account's small transaction is followed within ten minutes by a large one.

    The rule only relates consecutive transactions of an account, so each
    transaction is numbered within its account and joined to its predecessor;
    no account is gathered whole into one task.
    """
    return adjacent_alerts(_txns(spark, base))


def adjacent_alerts(t: DataFrame) -> DataFrame:
    """Pairs of consecutive transactions of an account (numbered by a bucketed running
    count, then joined on (account, number - 1)) that satisfy the rule."""
    numbered = running(t, ["account_id"], ["txn_ts", "txn_id"], time_bucket("txn_ts"),
                        {"seq": ("count", F.lit(1))})
    prev = numbered.select("account_id", (F.col("seq") + 1).alias("seq"),
                           F.col("txn_id").alias("probe_txn_id"),
                           F.col("amount").alias("probe_amount"),
                           F.col("txn_ts").alias("probe_ts"))
    pairs = numbered.join(prev, ["account_id", "seq"])
    fired = pairs.where((F.col("probe_amount") < SMALL_AMOUNT) & (F.col("amount") > LARGE_AMOUNT)
                        & (F.col("txn_ts").cast("long") - F.col("probe_ts").cast("long")
                           <= RULE_WINDOW_SECONDS))
    return fired.select("account_id", "txn_id", "txn_ts", "amount", "probe_txn_id",
                        "probe_amount")


ACCOUNT_RUNNING_TOTAL_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM account_txns)
SELECT txn_id, account_id, txn_ts,
       count(*) OVER w AS running_count, sum(amount) OVER w AS running_total
FROM t WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id ROWS UNBOUNDED PRECEDING)
"""

ACCOUNT_WINDOW_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM account_txns)
SELECT account_id, time_bucket(INTERVAL 1 MINUTE, txn_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, txn_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS txns, sum(amount) AS total, max(amount) AS max_amount
FROM t GROUP BY 1, 2
"""
