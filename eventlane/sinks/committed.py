"""A file sink whose rows appear only when all of them are written.

Tasks write Parquet files that no reader looks at yet. When every task has finished, one small
list of their names is put in place, and all rows become visible together. When a task fails,
the files are removed and nothing was ever visible. A batch that is written again replaces its
list, so its rows count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

FILES, LISTS = "files", "committed"


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class CommittedWriter(DataSourceArrowWriter):
    """Writes one batch below ``path``, a folder on any store that pyarrow reaches."""

    def __init__(self, path: str, batch: str):
        self.path, self.batch = path, batch

    def _open(self):
        # a plain path is one on the machine's own file system
        return pa.fs.FileSystem.from_uri(self.path) if ":/" in self.path else (pa.fs.LocalFileSystem(), self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = self._open()
        writer, name = None, f"{self.batch}-{uuid.uuid4().hex}.parquet"
        try:
            for batch in iterator:
                if writer is None:
                    store.create_dir(f"{root}/{FILES}")
                    writer = pq.ParquetWriter(f"{root}/{FILES}/{name}", batch.schema, filesystem=store)
                writer.write_batch(batch)
        except BaseException:
            if writer is not None:
                writer.close()
                writer = None
                store.delete_file(f"{root}/{FILES}/{name}")
            raise
        if writer is None:
            return Written(None)
        writer.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = self._open()
        store.create_dir(f"{root}/{LISTS}")
        names = "".join(f"{m.file}\n" for m in messages if m and m.file)
        waiting = f"{root}/{LISTS}/_{uuid.uuid4().hex}"  # readers skip such names
        with store.open_output_stream(waiting) as out:
            out.write(names.encode())
        store.move(waiting, f"{root}/{LISTS}/{self.batch}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = self._open()
        for message in messages:
            if message and message.file:
                store.delete_file(f"{root}/{FILES}/{message.file}")


class CommittedFiles(DataSource):
    """``df.write.format("committed_files").option("batch", n).mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "committed_files"

    def writer(self, schema, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"].rstrip("/"), self.options["batch"])


def write_committed(df: DataFrame, path: str, batch: int) -> None:
    """Write ``df`` as batch number ``batch``; its rows appear together or not at all."""
    df.sparkSession.dataSource.register(CommittedFiles)
    df.write.format("committed_files").option("batch", str(batch)).mode("append").save(path)


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all committed batches. The lists of file names are read as a table, too."""
    names = spark.read.text(f"{path}/{LISTS}").where("value <> ''").distinct()
    rows = spark.read.schema(schema).parquet(f"{path}/{FILES}") if names.head(1) else spark.createDataFrame([], schema)
    if not rows.inputFiles():
        return rows
    return rows.withColumn("_file", F.col("_metadata.file_name")).join(
        names, F.col("_file") == F.col("value"), "left_semi").drop("_file")
