"""Topic output: Kafka-shaped records (key, value, headers) for a broker or a folder.

``write_kafka`` hands records to Spark's Kafka sink (the connector must be on the
classpath). ``FolderTopic`` keeps the same record layout in Parquet folders, one per
micro-batch, which is what the jobs use when no broker is configured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_records(df: DataFrame, value: Column, key: Column | None = None,
               headers: dict[str, Column] | None = None) -> DataFrame:
    """Records with binary ``key`` (null = unkeyed), binary ``value`` and string-valued headers."""
    hdr = None
    if headers:
        hdr = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary")
                                 .alias("value")) for k, v in headers.items()])
    cols = [(key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            value.cast("binary").alias("value")]
    if hdr is not None:
        cols.append(hdr.alias("headers"))
    return df.select(*cols)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Batch write of records to a Kafka topic (at-least-once)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest", group_id: str | None = None) -> DataFrame:
    """Stream the string values of one topic."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(F.col("value").cast("string").alias("value"), "timestamp")


class FolderTopic:
    """A topic kept as Parquet folders of records, one folder per producing batch."""

    def __init__(self, folder: str):
        self.folder = folder

    def writer(self):
        """A ``foreachBatch`` function appending a batch of records replay-safely."""
        def write(records: DataFrame, batch_id: int) -> None:
            records.write.mode("overwrite").parquet(f"{self.folder}/batch-{batch_id:08d}")
        return write

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/batch-*")

    def stream(self, spark: SparkSession, schema, bytes_per_trigger: int = 1 << 30) -> DataFrame:
        """The topic's records as a stream. A micro-batch is cut by size, not by files: their
        number depends on the tasks that wrote them, and each batch visits all state."""
        return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
                .parquet(f"{self.folder}/batch-*"))


def header_value(headers: Column, name: str) -> Column:
    """The string value of header ``name``."""
    found = F.filter(headers, lambda h: h["key"] == name)
    return F.get(found, 0)["value"].cast("string")
