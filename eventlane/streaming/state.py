"""Settings for streams whose state has timers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def timer_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which state with timers needs."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)
