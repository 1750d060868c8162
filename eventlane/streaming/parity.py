"""Routing a counting stream by parity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.operators.routing import route_by_parity
from eventlane.sources import sequence
from eventlane.sources.tables import read_table
from eventlane.streaming.replay import batch_folder_writer, run_available, work_folder


def count_and_route(spark: SparkSession, folder: str, end: int, parts: int = 4) -> None:
    """Go on counting to ``end`` from where the job under ``folder`` stopped last. Each batch has
    two files, one for even numbers and one for odd ones."""
    sequence.register(spark)
    numbers = spark.readStream.format("sequence").option("end", end).option("parts", parts).load()
    writer = batch_folder_writer(f"{folder}/out", lambda batch, _: route_by_parity(batch, "value"))
    run_available(numbers.writeStream.foreachBatch(writer), f"{folder}/checkpoint")


def stream_parity_routing(spark: SparkSession, base: str) -> DataFrame:
    """The numbers up to the count of ``timed_lines``, delivered in two runs of the job, even
    ones in partition 0 and odd ones in partition 1."""
    work = work_folder(spark, "parity")
    n = read_table(spark, base, "timed_lines", ["arrival_seq"]).count()
    for end in (n // 2, n):
        count_and_route(spark, work, end)
    delivered = spark.read.schema("value long, partition int").parquet(f"{work}/out")
    return route_by_parity(delivered, "value")


# Expected-result SQL (DuckDB dialect), used by the test suite.
STREAM_PARITY_ROUTING_SQL = """
SELECT v AS value, (v % 2)::INTEGER AS partition FROM (SELECT unnest(range(1, (SELECT count(*) FROM timed_lines) + 1)) AS v)
"""
