"""A streaming source of whole snapshots of a key-value hash, polled at an interval.

Each poll reads the full hash (area -> "c1,c2,...") and emits one row
``(snapshot_id, read_at, entries)``; a failed read emits null ``entries`` and an
empty hash emits ``[]``, so downstream versioning can skip both and keep the last
good snapshot in force. The hash is read through a small client: a Redis hash
when the ``redis`` package is installed (``option("url", "redis://host:port/0")``),
or a JSON object file (``option("path", ...)``) for local runs.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampType)

SNAPSHOT_SCHEMA = StructType([
    StructField("snapshot_id", LongType()),
    StructField("read_at", TimestampType()),
    StructField("entries", ArrayType(StructType([StructField("field", StringType()),
                                                 StructField("value", StringType())]))),
])


def read_hash(options: dict) -> dict | None:
    """The whole hash as a dict, or None when the read fails."""
    try:
        if "path" in options:
            with open(options["path"], encoding="utf-8") as f:
                data = json.load(f)
            return {str(k): str(v) for k, v in data.items()}
        import redis
        client = redis.Redis.from_url(options["url"])
        raw = client.hgetall(options["key"])
        return {k.decode(): v.decode() for k, v in raw.items()}
    except Exception:
        return None


class _Poll(InputPartition):
    def __init__(self, snapshot_id: int):
        self.snapshot_id = snapshot_id


class HashSnapshotReader(DataSourceStreamReader):
    """Offsets number the intervals of ``interval`` seconds since 1970; each due one is a poll.

    The number is the snapshot's id, so ids go on rising after a restart. Intervals that
    passed while nothing was read make one poll: the hash has one content to read.
    """

    def __init__(self, options: dict):
        self.options = options
        self.interval = float(options.get("interval", "60"))
        self.started = time.time()

    def initialOffset(self) -> dict:
        return {"poll": int(self.started // self.interval) - 1}

    def latestOffset(self) -> dict:
        return {"poll": int(time.time() // self.interval)}

    def partitions(self, start: dict, end: dict):
        return [_Poll(end["poll"])] if end["poll"] > start["poll"] else []

    def read(self, partition: _Poll):
        snapshot = read_hash(self.options)
        entries = None if snapshot is None else [(k, v) for k, v in snapshot.items()]
        yield (partition.snapshot_id, datetime.now(timezone.utc), entries)

    def commit(self, end: dict) -> None:
        pass


class HashSnapshotSource(DataSource):
    """``spark.readStream.format("hash_snapshots")``: one row per poll of the hash."""

    @classmethod
    def name(cls) -> str:
        return "hash_snapshots"

    def schema(self):
        return SNAPSHOT_SCHEMA

    def streamReader(self, schema):
        return HashSnapshotReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(HashSnapshotSource)
