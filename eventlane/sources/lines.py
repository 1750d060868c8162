"""Line sources: text files (batch or as a finite stream) and a socket feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _line():
    return F.regexp_replace("value", "\r\\z", "").alias("line")


def read_lines(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """One row per line (column ``line``) of the text files under ``path``.

    Where files lie in folders named ``<folders>=<value>``, the value comes along in a column of
    that name, as text.
    Lines end at ``\\n`` or ``\\r\\n``; a carriage return inside a line is part of it.
    """
    reader = spark.read.option("lineSep", "\n")
    if folders:
        return reader.schema(f"value string, {folders} string").text(path).select(folders, _line())
    return reader.text(path).select(_line())


def stream_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Text files under ``path`` as a stream of lines; run it with ``availableNow`` to
    read every file once and stop."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path).select(_line())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket with its arrival time (``line``, ``arrived_at``).

    The socket source is not replayable, so it suits demonstrations; jobs that
    must survive restarts read a topic or files instead.
    """
    df = (spark.readStream.format("socket").option("host", host).option("port", port)
          .option("includeTimestamp", True).load())
    return df.withColumnRenamed("value", "line").withColumnRenamed("timestamp", "arrived_at")
