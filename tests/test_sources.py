"""The hash snapshot source polls a hash and emits whole snapshots."""

import json
import time

from eventlane.sources.hash_source import register


def test_hash_snapshots_poll_whole_hash(spark, tmp_path):
    register(spark)
    hash_file = tmp_path / "areas.json"
    # made-up lookup contents for the test
    hash_file.write_text(json.dumps({"AREA_US": "US", "AREA_CT": "TW,HK"}))
    stream = (spark.readStream.format("hash_snapshots").option("path", str(hash_file))
              .option("interval", "0.5").load())
    q = (stream.writeStream.format("memory").queryName("hash_polls")
         .option("checkpointLocation", str(tmp_path / "ck")).start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and sum(p["numInputRows"] for p in q.recentProgress) < 2:
            q.processAllAvailable()
            time.sleep(0.5)
        hash_file.write_text("not json")
        seen = sum(p["numInputRows"] for p in q.recentProgress)
        while time.time() < deadline and sum(p["numInputRows"] for p in q.recentProgress) < seen + 2:
            q.processAllAvailable()
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.table("hash_polls").orderBy("snapshot_id").collect()
    assert len(rows) >= 2
    good = [r for r in rows if r.entries is not None]
    assert good and sorted((e.field, e.value) for e in good[0].entries) == [
        ("AREA_CT", "TW,HK"), ("AREA_US", "US")]
    assert rows[-1].entries is None


def test_poller_feeds_lookup_versions(spark, tmp_path):
    from eventlane.operators.lookup import versions
    from eventlane.streaming.jobs import start_snapshot_poller

    hash_file = tmp_path / "areas.json"
    # made-up lookup contents for the test
    hash_file.write_text(json.dumps({"AREA_US": "US"}))
    q = start_snapshot_poller(spark, str(tmp_path / "snapshots"), str(tmp_path / "ck"),
                              interval_s=0.5, path=str(hash_file))
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            q.processAllAvailable()
            if sum(p["numInputRows"] for p in q.recentProgress) >= 3:
                break
            time.sleep(0.5)
    finally:
        q.stop()
    table = spark.read.parquet(str(tmp_path / "snapshots"))
    v = versions(table).orderBy("valid_from").collect()
    assert len(v) >= 2 and v[-1].valid_to is None and v[0].valid_to == v[1].valid_from
