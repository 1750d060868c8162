"""Keeping a table with the latest record of each student, batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.plans.students import RECORD_KEY, STUDENT_CTE, decode_students
from eventlane.sinks.committed import read_committed, write_committed
from eventlane.sources.tables import read_table
from eventlane.streaming.replay import Replay, work_folder

LATEST = ("name string, latest struct<broker_ts:timestamp,kafka_partition:int,kafka_offset:long,"
          "age:int,create_date:string>")


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(F.max("latest").alias("latest"))


class StudentTable:
    """The table under ``folder``. Each batch adds the latest record of the names that it has, so
    its cost doesn't grow with the table; reading keeps the latest of all. Late, repeated and
    re-run batches change nothing."""

    def __init__(self, folder: str):
        self.folder = folder

    def writer(self) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` body for records (kafka_partition, kafka_offset, broker_ts, payload).
        Records that can't be decoded go to quarantine."""
        def upsert(batch: DataFrame, batch_id: int) -> None:
            decoded = decode_students(batch).persist()
            try:
                decoded.where("not ok").select(*RECORD_KEY, "payload").write.mode("overwrite").parquet(
                    f"{self.folder}/quarantine/batch_id={batch_id}")
                latest = F.struct("broker_ts", *RECORD_KEY, "age", "create_date")
                write_committed(_latest(decoded.where("ok and name is not null").select(
                    "name", latest.alias("latest"))), f"{self.folder}/table", batch_id)
            finally:
                decoded.unpersist()
        return upsert

    def read(self, spark: SparkSession) -> DataFrame:
        return _latest(read_committed(spark, f"{self.folder}/table", LATEST)).select(
            "name", "latest.age", "latest.create_date", "latest.kafka_partition", "latest.kafka_offset")


def student_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The latest record of every student name, from the topic read as a stream."""
    work = work_folder(spark, "student-upsert")
    records = read_table(spark, base, "student_msgs", [*RECORD_KEY, "broker_ts", "payload"])
    replay = Replay(records, f"{work}/input", F.unix_micros("broker_ts"))
    table, stream = StudentTable(f"{work}/students"), replay.stream(spark)
    replay.run(spark, lambda: stream.writeStream.foreachBatch(table.writer()), f"{work}/checkpoint")
    return table.read(spark)


# Expected-result SQL (DuckDB dialect), used by the test suite.
STUDENT_UPSERT_SQL = "WITH" + STUDENT_CTE + """
SELECT DISTINCT ON (name) name, age, create_date, kafka_partition, kafka_offset
FROM decoded WHERE ok AND name IS NOT NULL
ORDER BY name, broker_ts DESC, kafka_partition DESC, kafka_offset DESC
"""
