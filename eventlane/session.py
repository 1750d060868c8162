"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering of event times and adaptive execution
# (runtime coalescing, skew-join splitting and broadcast conversion of small sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "eventlane",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and written intermediate tables live
    under it, so that every executor of a cluster can reach them.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for "
                           "checkpoints and staged streams")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders of intermediate tables that the enclosing ``intermediate_tables`` blocks delete.
_made: list[list[str]] = []


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Delete the tables that ``materialize`` writes inside the block when it ends.

    Write the result that is wanted before then, with ``lasting`` or elsewhere.
    """
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint root and read
    it back: one job, lineage cut, and file sizes the planner can use to size joins.

    Within ``intermediate_tables`` the folder is deleted at its end, unless it is ``lasting``.
    """
    path = scratch_path(df.sparkSession, name)
    if _made and not lasting:
        _made[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
