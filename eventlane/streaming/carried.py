"""Numbering rows per key across micro-batches, without gathering a key in one task.

Keyed state functions see all of a key's rows in one task. Here each micro-batch is an
ordinary bucketed running count that continues from tables of totals, which the batches
before it wrote. A batch that runs again after a failure reads the same totals and
replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators.ordered import running, sequence_bucket
from eventlane.operators.windows import firings


def carried(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the previous micro-batch wrote; nothing before the first."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")


# Batches from one that writes the totals of all keys to the next.
WHOLE_EVERY = 16


def _totals(spark: SparkSession, folder: str, batch_id: int, key: str) -> DataFrame:
    """Rows of each key before ``batch_id``: of the totals written since all were, the largest."""
    schema = f"{key} string, n long"
    if not batch_id:
        return spark.createDataFrame([], schema)
    whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
    written = [f"{folder}/batch_id={i}" for i in range(whole, batch_id)]
    return spark.read.schema(schema).parquet(*written).groupBy(key).agg(F.max("n").alias("n"))


def _save_totals(rows: DataFrame, before: DataFrame, key: str, folder: str, batch_id: int) -> None:
    """Write the totals of the keys in ``rows``, and now and then those of all."""
    now = rows.groupBy(key).agg(F.count("*").alias("n"), F.lit(True).alias("new"))
    totals = before.withColumn("new", F.lit(batch_id % WHOLE_EVERY == 0)).unionByName(now).groupBy(key).agg(
        F.sum("n").alias("n"), F.max("new").alias("new"))
    totals.where("new").drop("new").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def running_count_writer(out: str, totals: str, key: str, order: list[str], name: str
                         ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that adds each row's number within its ``key`` as ``name``.

    Rows count on along ``order``, whose first column is an arrival sequence; ``totals`` is
    the folder for the counts that go from batch to batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        before = _totals(batch.sparkSession, totals, batch_id, key)
        rows = batch.persist()
        try:
            counted = running(rows, [key], order, sequence_bucket(order[0]),
                              {name: ("count", F.lit(1))}, before=before.withColumnRenamed("n", name))
            counted.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            _save_totals(rows, before, key, totals, batch_id)
        finally:
            rows.unpersist()
    return process


def count_window_writer(out: str, totals: str, size: int = 5, slide: int = 3
                        ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for sliding count windows over lines keyed by their text.

    Every ``slide``-th row of a key fires a window of its last ``size`` rows. Rows are written
    with the windows that they belong to; ``fired`` is false for windows still to come, and
    the next batch takes these rows up again: fewer than ``size`` a key.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _totals(spark, totals, batch_id, "line")
        waiting = carried(spark, out, batch_id, "line string, fire_no long, line_id long, fired boolean")
        rows = batch.persist()
        try:
            _save_totals(rows, before, "line", totals, batch_id)
            counts = _totals(spark, totals, batch_id + 1, "line").withColumnRenamed("line", "of")
            numbered = running(rows, ["line"], ["line_id"], sequence_bucket("line_id"),
                               {"row_no": ("count", F.lit(1))}, key_totals={"n": ("count", F.lit(1))},
                               before=before.withColumn("row_no", F.col("n")))
            new = numbered.select("line", F.explode(firings(F.col("row_no"), size, slide)).alias("fire_no"),
                                  "line_id", "n")
            old = waiting.where("not fired").join(counts, F.col("line").eqNullSafe(F.col("of"))).select(
                "line", "fire_no", "line_id", "n")
            members = new.unionByName(old).select(
                "line", "fire_no", "line_id", (F.col("fire_no") * slide <= F.col("n")).alias("fired"))
            members.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return process
