"""List output: push rows onto the head of one list under a key (newest first).

``FolderList`` keeps pushes as Parquet folders, one per micro-batch, and reads the
list back with positions computed in parallel (a list has a single head, so any
store that applies the pushes one by one serializes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators.ordered import running, sequence_bucket


class FolderList:
    """A list stored as the pushes that built it; position 0 is the latest push."""

    def __init__(self, folder: str, key: str):
        self.folder, self.key = folder, key

    def writer(self, value_col: str, order_col: str):
        """``foreachBatch`` function pushing a batch's rows in ``order_col`` order.

        Each batch writes its own folder, so a re-run batch replaces its pushes.
        """
        def push(batch: DataFrame, batch_id: int) -> None:
            (batch.select(F.lit(batch_id).alias("push_batch"), F.col(order_col).alias("push_order"),
                          F.col(value_col).alias("value"))
             .write.mode("overwrite").parquet(f"{self.folder}/batch-{batch_id:08d}"))
        return push

    def read(self, spark: SparkSession) -> DataFrame:
        """(list_key, position, value): later pushes first."""
        pushes = spark.read.parquet(f"{self.folder}/batch-*")
        # Buckets follow the push order (batch, then order within it) and hold at most
        # a bounded range of orders, so one large batch is numbered by many tasks.
        bucket = F.struct("push_batch", sequence_bucket(F.col("push_order")).alias("range"))
        numbered = running(pushes, [], ["push_batch", "push_order"], bucket,
                           {"_k": ("count", F.lit(1))}, key_totals={"_n": ("count", F.lit(1))})
        return numbered.select(F.lit(self.key).alias("list_key"),
                               (F.col("_n") - F.col("_k")).alias("position"), "value")
