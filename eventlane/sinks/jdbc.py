"""Database output through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000, mode: str = "append") -> None:
    """Insert rows with batched statements; each task writes its partition in one transaction.

    A failure (including an unreachable database) fails the Spark job, so no rows
    are dropped silently.
    """
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def delete_batch(spark: SparkSession, url: str, table: str, batch_col: str, batch_id: int,
                 properties: dict | None = None) -> None:
    """Delete the rows a micro-batch wrote earlier, so re-running it does not insert twice.

    Runs one statement from the Spark driver over a plain JDBC connection.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {batch_col} = ?")
        stmt.setLong(1, int(batch_id))
        stmt.executeUpdate()
    finally:
        conn.close()


def replay_safe_jdbc_writer(url: str, table: str, batch_col: str = "load_batch",
                            properties: dict | None = None, batch_size: int = 1000):
    """A ``foreachBatch`` function: delete the batch's earlier rows, then insert it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            delete_batch(spark, url, table, batch_col, batch_id, properties)
        except Exception as err:
            if "does not exist" not in str(err).lower():
                raise
        write_jdbc(batch.withColumn(batch_col, F.lit(batch_id)), url, table, properties,
                   batch_size)
    return write
