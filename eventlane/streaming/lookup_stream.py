"""Envelope records and reads of the area lookup as two streams of one query.

Neither stream has to keep up with the other. Records wait, in a table that goes from batch to
batch, until the reads have come as far as a job needs them: to the time of the record, to know
its area, or up to a day further, to see an area appear later. All rows of a batch meet the
lookup in joins, so a country code of any frequency is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.operators import envelopes as env
from eventlane.operators.joins import join_small
from eventlane.operators.lookup import Lookup, good_reads, lookup_as_of, prepare
from eventlane.session import intermediate_tables
from eventlane.sources.tables import read_table
from eventlane.streaming.carried import carried
from eventlane.streaming.jobs import CLEAN_COLUMNS, deduplicated_records
from eventlane.streaming.replay import Replay, far_future, read_batches, run_available, work_folder

RECORDS = "kafka_partition int, kafka_offset long, broker_ts timestamp, payload string"
READS = "snapshot_id long, read_at timestamp, entries array<struct<field:string,value:string>>"
WAIT = "24 hours"

# Takes records, the lookup and the time up to which its reads are complete; returns the rows
# to write and the records that have to wait on.
Step = Callable[[DataFrame, Lookup, datetime], tuple[DataFrame, DataFrame]]


class WithLookupReads:
    """Runs ``step`` over the records of a stream while the lookup's reads come in as another.

    Output and state are under ``folder``, in a folder for each micro-batch, which replaces its
    own when it runs again.
    """

    def __init__(self, folder: str, step: Step):
        self.folder, self.step = folder, step

    def stream(self, records: DataFrame, reads: DataFrame):
        """Writer of the query over both streams."""
        return records.unionByName(reads, allowMissingColumns=True).writeStream.foreachBatch(self._write)

    def _write(self, batch: DataFrame, batch_id: int, complete_to: datetime | None = None) -> None:
        spark = batch.sparkSession
        kept = batch.persist()
        try:
            names = [c.split()[0] for c in READS.split(", ")]
            kept.where("snapshot_id is not null").select(*names).write.mode("overwrite").parquet(
                f"{self.folder}/reads/batch_id={batch_id}")
            reads = spark.read.schema(READS + ", batch_id long").parquet(f"{self.folder}/reads").where(
                F.col("batch_id") <= batch_id).drop("batch_id")
            complete_to = complete_to or reads.agg(F.max("read_at")).first()[0] or datetime(1970, 1, 1)
            records = kept.where("kafka_offset is not null").select("kafka_partition", "kafka_offset", "broker_ts", "payload")
            waiting = carried(spark, f"{self.folder}/waiting", batch_id, RECORDS)
            with intermediate_tables(spark):
                out, wait = self.step(waiting.unionByName(records), prepare(reads), complete_to)
                out.write.mode("overwrite").parquet(f"{self.folder}/out/batch_id={batch_id}")
                wait.write.mode("overwrite").parquet(f"{self.folder}/waiting/batch_id={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/done/batch_id={batch_id}")
        finally:
            kept.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Settle the records that still wait when both inputs have ended."""
        last = spark.read.parquet(f"{self.folder}/done").agg(F.max("batch_id")).first()[0]
        self._write(spark.createDataFrame([], f"{RECORDS}, {READS}"), last + 1, far_future(spark))


def enrich_step(records: DataFrame, lookup: Lookup, complete_to: datetime) -> tuple[DataFrame, DataFrame]:
    """Clean and enrich the records that the reads have caught up with."""
    ready = F.col("broker_ts") < F.lit(complete_to)
    enriched = env.enrich(env.decode_envelopes(records.where(ready)), lookup)
    return env.flatten(enriched), records.where(~ready)


def _appearances(lookup: Lookup) -> DataFrame:
    """Reads at which a code appears that the good read before lacked: the span of record
    times (since, matched_at) for which it is the next one."""
    changed = lookup.versions.where("snapshot_id = content_id").select("content_id", "valid_from")
    in_order = Window.orderBy("valid_from", "content_id")  # one row for each change of the lookup
    runs = changed.withColumn("before", F.lag("content_id").over(in_order))
    old = lookup.mapping.select(F.col("content_id").alias("before"), "country_code", F.lit(True).alias("had"))
    new = lookup.mapping.join(runs, "content_id").join(old, ["before", "country_code"], "left").where("had is null")
    by_code = Window.partitionBy("country_code").orderBy("valid_from", "content_id")
    return new.select(F.col("country_code").alias("code"), F.col("area").alias("later_area"),
                      F.col("content_id").alias("matched_by"), F.col("valid_from").alias("matched_at"),
                      F.lag("valid_from").over(by_code).alias("since"))


def late_match_step(records: DataFrame, lookup: Lookup, complete_to: datetime) -> tuple[DataFrame, DataFrame]:
    """Match records without an area to the first read within ``WAIT`` that has their code."""
    codes = env.decode_envelopes(records).select(*records.columns, "country_code")
    placed = lookup_as_of(codes, lookup, "broker_ts")
    known = F.col("broker_ts") < F.lit(complete_to)
    until = F.col("broker_ts") + F.expr(f"INTERVAL {WAIT}")
    next_one = ((F.col("country_code") == F.col("code")) & (F.col("broker_ts") < F.col("matched_at"))
                & (F.col("since").isNull() | (F.col("broker_ts") >= F.col("since"))) & (F.col("matched_at") <= until))
    waits = join_small(placed.where("country_code is not null and area is null"), _appearances(lookup), next_one)
    settled = known & (F.col("matched_by").isNotNull() | (until <= F.lit(complete_to)))
    later = placed.where(~known & F.col("country_code").isNotNull() & F.col("area").isNotNull())
    return waits.where(settled).select(
        "kafka_partition", "kafka_offset", "country_code", F.col("later_area").alias("area"), "matched_by",
        "matched_at"), waits.where(~settled).select(*records.columns).unionByName(later.select(*records.columns))


def _run(spark: SparkSession, base: str, name: str, step: Step, reads_first: int = 0) -> DataFrame:
    """Both recorded inputs through one query; the reads are ``reads_first`` slices ahead of the
    records (behind them if negative). Returns all output."""
    work = work_folder(spark, name)
    records = Replay(read_table(spark, base, "envelope_msgs", [c.split()[0] for c in RECORDS.split(", ")]),
                     f"{work}/records", F.unix_micros("broker_ts"), least=2)
    reads = Replay(good_reads(read_table(spark, base, "area_snapshots", [c.split()[0] for c in READS.split(", ")])),
                   f"{work}/reads", F.unix_micros("read_at"), least=2)
    job = WithLookupReads(f"{work}/job", step)
    query = deduplicated_records(records.stream(spark)), reads.stream(spark)
    turns = max(records.slices, reads.slices) + abs(reads_first)
    for turn in range(turns):  # each turn goes on from the checkpoint of the one before
        for replay, ahead in ((records, -min(reads_first, 0)), (reads, max(reads_first, 0))):
            at = turn - abs(reads_first) + ahead
            if 0 <= at < replay.slices:
                replay.stage(at, at)
        run_available(job.stream(*query), f"{work}/checkpoint")
    job.finish(spark)
    return read_batches(spark, f"{work}/job/out", None)


def clean_enrich_two_streams(spark: SparkSession, base: str, reads_first: int = 0) -> DataFrame:
    """The clean-and-enrich job with the lookup's reads as a second stream: records wait until
    the reads have caught up with them."""
    return _run(spark, base, "clean-two-streams", enrich_step, reads_first).select(*CLEAN_COLUMNS)


def late_area_matches(spark: SparkSession, base: str, reads_first: int = 0) -> DataFrame:
    """Records whose country code has no area, with the first area that it gets within a day."""
    return _run(spark, base, "late-areas", late_match_step, reads_first).drop("batch_id")


# Expected-result SQL (DuckDB dialect), used by the test suite.
LATE_AREA_MATCHES_SQL = """
WITH good AS (SELECT * FROM area_snapshots WHERE len(entries) > 0),
vers AS (SELECT *, lead(read_at) OVER (ORDER BY read_at, snapshot_id) AS next_at FROM good),
pieces AS (
  SELECT snapshot_id, read_at, e.field AS area,
         unnest(CASE WHEN e.value = '' THEN [''] WHEN regexp_replace(e.value, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(e.value, ',+$', ''), ',') END) AS code
  FROM (SELECT snapshot_id, read_at, unnest(entries) AS e FROM good)),
mapping AS (SELECT snapshot_id, read_at, code, max(area) AS area FROM pieces GROUP BY ALL),
rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM envelope_msgs),
codes AS (
  SELECT kafka_partition, kafka_offset, broker_ts, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN payload::JSON->>'countryCode' END AS code FROM rec),
waits AS (
  SELECT c.* FROM codes c
  LEFT JOIN vers v ON c.broker_ts >= v.read_at AND (v.next_at IS NULL OR c.broker_ts < v.next_at)
  LEFT JOIN mapping m ON m.snapshot_id = v.snapshot_id AND m.code = c.code
  WHERE c.code IS NOT NULL AND m.area IS NULL),
firsts AS (
  SELECT w.kafka_partition, w.kafka_offset, arg_min(m, (m.read_at, m.snapshot_id)) AS m
  FROM waits w JOIN mapping m ON m.code = w.code AND m.read_at > w.broker_ts
                             AND m.read_at <= w.broker_ts + INTERVAL 24 HOUR
  GROUP BY 1, 2)
SELECT w.kafka_partition, w.kafka_offset, w.code AS country_code, f.m.area AS area,
       f.m.snapshot_id AS matched_by, f.m.read_at AS matched_at
FROM waits w LEFT JOIN firsts f USING (kafka_partition, kafka_offset)
"""
