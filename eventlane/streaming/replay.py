"""Replaying a recorded table as an ordered file stream, and collecting stream output.

A recorded topic or line log is staged as a few Parquet folders cut along its
arrival order; a file stream reading them one file per trigger sees the rows
in that order over several micro-batches. Output goes through replay-safe sinks
that write each micro-batch to its own folder, so a batch re-run after a
restart replaces what it wrote before instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.session import scratch_path

# Rows of a micro-batch of a large table.
SLICE_ROWS = 20_000_000


class Replay:
    """A recorded table cut into arrival-ordered slices staged under ``folder``.

    Cut points are approximate quantiles of the numeric ``order``; every row lands
    in exactly one slice. There are at least ``least`` slices, and more when they would
    hold more than ``rows`` rows. One pass deals the table out to them; slices then arrive
    one after another, so their files' modification times follow the arrival order.
    """

    def __init__(self, df: DataFrame, folder: str, order: Column, least: int = 4,
                 rows: int = SLICE_ROWS):
        self.folder = folder
        self.schema = df.schema
        ordered = df.withColumn("_order", order.cast("double"))
        slices = max(least, ceil(df.count() / rows))
        cuts = ordered.approxQuantile("_order", [i / slices for i in range(1, slices)], 0.1 / slices)
        self.slices = len(cuts) + 1  # an empty table is one empty slice
        passed = [(F.col("_order") >= c).cast("int") for c in cuts]
        dealt = ordered.withColumn("_slice", F.coalesce(sum(passed, F.lit(0)), F.lit(0)))
        dealt.write.partitionBy("_slice").parquet(f"{folder}/dealt")
        self.dealt = df.sparkSession.read.schema(dealt.schema).parquet(f"{folder}/dealt")
        self.glob = f"{folder}/slice-*"

    def stage(self, first: int = 0, last: int | None = None) -> None:
        """Write slices ``first`` .. ``last`` (inclusive; default all remaining)."""
        last = self.slices - 1 if last is None else last
        for i in range(first, last + 1):
            (self.dealt.where(F.col("_slice") == i).sortWithinPartitions("_order").select(*self.schema.names)
             .write.mode("errorifexists").parquet(f"{self.folder}/slice-{i:05d}"))

    def end_of_input(self, spark: SparkSession, values: dict, index: int) -> None:
        """Append an end-of-input marker: one row (``values``, other columns null) whose
        far-future event time moves the watermark past every open window or session.
        Jobs drop the marker from their output."""
        row = [values.get(f.name) for f in self.schema.fields]
        marker = spark.createDataFrame([row], self.schema).coalesce(1)
        marker.write.mode("errorifexists").parquet(f"{self.folder}/slice-{self.slices + index:05d}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The replay as a file stream; every file staged since the last batch is read."""
        return spark.readStream.schema(self.schema).parquet(self.glob)

    def run(self, spark: SparkSession, start_writer, checkpoint: str,
            end_marker: dict | None = None, slices: range | None = None) -> None:
        """Feed the slices one micro-batch at a time to the stream started by
        ``start_writer()`` (a fresh DataStreamWriter each time).

        With ``end_marker`` the input is closed afterwards: one batch carries the
        marker, which moves the watermark, and a second lets closed state out.
        """
        for i in (slices if slices is not None else range(self.slices)):
            self.stage(i, i)
            run_available(start_writer(), checkpoint)
        if end_marker is not None:
            for j in range(2):
                self.end_of_input(spark, end_marker, j)
                run_available(start_writer(), checkpoint)


def batch_folder_writer(folder: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``folder/batch_id=N``.

    Overwriting the batch's own folder makes the sink replay-safe: when a batch
    is re-run after a failure, its earlier partial output is replaced.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything written by ``batch_folder_writer`` (with its ``batch_id`` column)."""
    return spark.read.schema(schema).parquet(folder) if schema else spark.read.parquet(folder)


def latest_per_key(changelog: DataFrame, keys: list[str], version: str = "batch_id"
                   ) -> DataFrame:
    """Final state of an update-mode changelog: each key's row from its latest batch."""
    w = Window.partitionBy(*keys)
    return (changelog.withColumn("_latest", F.max(version).over(w))
            .where(F.col(version) == F.col("_latest")).drop("_latest", version))


def run_available(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def far_future(spark: SparkSession):
    """An event time later than any in the data, for the row that marks the end of an input."""
    return spark.sql("SELECT TIMESTAMP'9999-12-31 00:00:00' AS t").first()["t"]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a stream job."""
    return scratch_path(spark, name)
