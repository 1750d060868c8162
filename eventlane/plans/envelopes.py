"""Batch jobs over the nested-event topic dump and the area lookup snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.json import NO_DATA
from eventlane.operators import envelopes as env
from eventlane.operators import lookup
from eventlane.session import scratch_path
from eventlane.sources.tables import read_table

ENVELOPE_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "payload"]


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "envelope_msgs", ENVELOPE_COLUMNS)


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "area_snapshots")


def clean_enrich_batch(spark: SparkSession, base: str) -> DataFrame:
    """Flatten and enrich the whole topic dump against the lookup version in force at arrival."""
    return env.clean_enrich(_records(spark, base), _snapshots(spark, base))


def clean_enrich_with_arrival(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned elements together with their record's broker_ts."""
    records = _records(spark, base)
    decoded = env.decode_envelopes(env.distinct_records(records))
    return env.flatten(env.enrich(decoded, _snapshots(spark, base)), keep=("broker_ts",))


def clean_enrich_passthrough(spark: SparkSession, base: str) -> DataFrame:
    """Flattened elements as JSON objects with all unknown fields kept."""
    decoded = env.decode_envelopes(env.distinct_records(_records(spark, base)))
    return env.flatten_passthrough(env.enrich(decoded, _snapshots(spark, base)))


def quarantine_bad_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be flattened, with the reason, written to a quarantine folder
    (under the shared checkpoint root) and returned as read back from it."""
    path = scratch_path(spark, "envelope-quarantine")
    env.quarantine(_records(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def invert_area_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Country code -> area rows of every good lookup snapshot."""
    return lookup.invert_mapping(_snapshots(spark, base))


def lookup_versions(spark: SparkSession, base: str) -> DataFrame:
    """Lookup snapshots that take effect, with the span each is in force.

    ``area_snapshots`` is the table the snapshot poller appends to
    (``streaming.jobs.start_snapshot_poller``: one whole read of the hash every 60 s).
    """
    return lookup.versions(_snapshots(spark, base)).drop("content_id")


def lookup_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Per new lookup version, the codes whose area changed, appeared or disappeared."""
    return lookup.change_log(_snapshots(spark, base))


def _parsed_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records whose payload is a JSON object, with snapshot_id and area."""
    decoded = env.decode_envelopes(env.distinct_records(_records(spark, base)))
    # a filter before the join would be pushed below the decode and parse each payload again
    enriched = env.enrich(decoded.select("*", F.explode_outer(F.array("reason")).alias("kind")), _snapshots(spark, base))
    return enriched.where(F.col("kind").isNull() | (F.col("kind") == NO_DATA))


def lookup_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Per record: the lookup version in force at arrival and the area of its code."""
    return _parsed_records(spark, base).select(
        "kafka_partition", "kafka_offset", "snapshot_id", "country_code", "area")


def lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day and country code: records that got no area, out of all records."""
    recs = _parsed_records(spark, base).select(
        F.to_date("broker_ts").alias("day"), "country_code", "area")
    agg = recs.groupBy("day", "country_code").agg(
        F.count_if(F.col("area").isNull()).alias("misses"), F.count("*").alias("records"))
    return agg.where(F.col("misses") > 0)


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: delivered, distinct and repeated records and the largest offset."""
    per_offset = (_records(spark, base).groupBy("kafka_partition", "kafka_offset")
                  .agg(F.count("*").alias("copies")))
    return per_offset.groupBy("kafka_partition").agg(
        F.sum("copies").alias("delivered"), F.count("*").alias("distinct"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.max("kafka_offset").alias("max_offset"))


def type_score_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per element type: element count and statistics of the non-null scores."""
    flat = clean_enrich_batch(spark, base)
    return flat.groupBy("type").agg(
        F.count("*").alias("elements"), F.count("score").alias("scored"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"))


def area_level_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily (UTC, by arrival) element counts per area and level."""
    flat = clean_enrich_with_arrival(spark, base)
    return flat.groupBy(F.to_date("broker_ts").alias("day"), "area", "level").agg(
        F.count("*").alias("elements"))


def area_score_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per area, type and one-hour window of arrival: elements, scored elements, mean score."""
    flat = clean_enrich_with_arrival(spark, base)
    agg = flat.groupBy("area", "type", F.window("broker_ts", "1 hour").alias("w")).agg(
        F.count("*").alias("elements"), F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"))
    return agg.select("area", "type", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "elements", "scored", "avg_score")


# Envelope date-time texts: the producer's plain form and the ISO form with a ``T``.
DT_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def envelope_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition and hour of arrival: how far the envelope's own ``dt`` trails
    the broker's append time, to watch producer clock drift and backlog.

    Over distinct records whose payload is a JSON object: ``records`` counts them,
    ``dated`` those whose ``dt`` parses (plain or ISO form, UTC), ``iso_dated`` those
    in ISO form; lag statistics are in seconds over the dated records.
    """
    decoded = env.decode_envelopes(env.distinct_records(_records(spark, base)))
    objects = decoded.where(F.col("doc").isNotNull())
    produced = F.coalesce(*[F.try_to_timestamp("dt", F.lit(f)) for f in DT_FORMATS])
    lag = F.unix_micros("broker_ts") / 1_000_000 - F.unix_micros(produced) / 1_000_000
    rows = objects.select("kafka_partition", F.date_trunc("hour", "broker_ts").alias("hour"),
                          produced.alias("produced_at"), lag.alias("lag_s"),
                          F.coalesce(F.col("dt").contains("T"), F.lit(False)).alias("iso"))
    return rows.groupBy("kafka_partition", "hour").agg(
        F.count("*").alias("records"), F.count("produced_at").alias("dated"),
        F.count_if(F.col("iso") & F.col("produced_at").isNotNull()).alias("iso_dated"),
        F.min("lag_s").alias("min_lag_s"), F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"))


# Relative rank accuracy of the approximate quantiles (1 / accuracy of the sketch).
QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per area: number of scores and approximate median and 90th percentile.

    ``percentile_approx`` merges fixed-size summaries map-side, so a hot area
    costs no more memory than a small one.
    """
    flat = clean_enrich_batch(spark, base).where(F.col("score").isNotNull())
    agg = flat.groupBy("area").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return agg.select("area", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Expected-result SQL (DuckDB dialect, tables registered as views under their names) stating
# what the lookup and clean jobs return; the test suite compares the jobs against it.
_LOOKUP_CTES = """
versions AS (
  SELECT snapshot_id, read_at AS valid_from,
         lead(read_at) OVER (ORDER BY read_at, snapshot_id) AS valid_to,
         len(entries)::INTEGER AS n_entries
  FROM area_snapshots WHERE entries IS NOT NULL AND len(entries) > 0),
pieces AS (
  SELECT snapshot_id, e.field AS area, e.value AS v
  FROM (SELECT snapshot_id, unnest(entries) AS e FROM area_snapshots
        WHERE entries IS NOT NULL AND len(entries) > 0)),
inv AS (
  SELECT snapshot_id, country_code, max(area) AS area FROM (
    SELECT snapshot_id, area, unnest(CASE WHEN v = '' THEN ['']
                                          WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                                          ELSE string_split(regexp_replace(v, ',+$', ''), ',') END)
           AS country_code
    FROM pieces WHERE v IS NOT NULL)
  GROUP BY snapshot_id, country_code),
rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, broker_ts, payload
  FROM envelope_msgs),
obj AS (
  SELECT kafka_partition, kafka_offset, broker_ts, TRY_CAST(payload AS JSON) AS j FROM rec
  WHERE payload IS NOT NULL AND NOT starts_with(payload, chr(65279))
    AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
matched AS (
  SELECT o.*, v.snapshot_id, o.j->>'countryCode' AS country_code
  FROM obj o LEFT JOIN versions v
    ON o.broker_ts >= v.valid_from AND (v.valid_to IS NULL OR o.broker_ts < v.valid_to)),
enriched AS (
  SELECT m.*, i.area FROM matched m
  LEFT JOIN inv i ON i.snapshot_id = m.snapshot_id AND i.country_code = m.country_code)
"""

INVERT_AREA_MAPPING_SQL = "WITH" + _LOOKUP_CTES + "SELECT snapshot_id, country_code, area FROM inv"

LOOKUP_VERSIONS_SQL = "WITH" + _LOOKUP_CTES + "SELECT * FROM versions"

LOOKUP_AS_OF_SQL = ("WITH" + _LOOKUP_CTES +
                    "SELECT kafka_partition, kafka_offset, snapshot_id, country_code, area FROM enriched")

CLEAN_ENRICH_BATCH_SQL = "WITH" + _LOOKUP_CTES + """,
elements AS (
  SELECT kafka_partition, kafka_offset, broker_ts, j->>'dt' AS dt, area,
         unnest(range(json_array_length(j->'data')::BIGINT)) AS elem_index,
         unnest(from_json(j->'data', '["JSON"]')) AS e
  FROM enriched WHERE json_type(j->'data') = 'ARRAY')
SELECT kafka_partition, kafka_offset, elem_index::INTEGER AS elem_index,
       e->>'type' AS type,
       CASE WHEN json_type(e->'score') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (e->>'score')::DOUBLE
            WHEN json_type(e->'score') = 'VARCHAR' THEN TRY_CAST(e->>'score' AS DOUBLE) END AS score,
       e->>'level' AS level, area, dt
FROM elements
"""

QUARANTINE_BAD_ENVELOPES_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, payload
  FROM envelope_msgs),
classified AS (
  SELECT kafka_partition, kafka_offset, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN starts_with(payload, chr(65279))
              OR (CASE WHEN json_valid(payload) THEN json_type(payload) END) IS DISTINCT FROM 'OBJECT'
           THEN 'not_json'
         WHEN json_type(payload::JSON->'data') IS DISTINCT FROM 'ARRAY' THEN 'no_data' END AS reason
  FROM rec)
SELECT kafka_partition, kafka_offset, reason, payload FROM classified WHERE reason IS NOT NULL
"""

REDELIVERY_REPORT_SQL = """
SELECT kafka_partition, sum(c)::BIGINT AS delivered, count(*) AS "distinct",
       count(*) FILTER (WHERE c > 1) AS repeated, max(kafka_offset) AS max_offset
FROM (SELECT kafka_partition, kafka_offset, count(*) AS c FROM envelope_msgs GROUP BY ALL)
GROUP BY kafka_partition
"""

TYPE_SCORE_STATS_SQL = "WITH clean AS (" + CLEAN_ENRICH_BATCH_SQL + """)
SELECT type, count(*) AS elements, count(score) AS scored, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS avg_score
FROM clean GROUP BY type
"""

AREA_LEVEL_DAILY_SQL = "WITH clean AS (" + CLEAN_ENRICH_BATCH_SQL + """),
arrivals AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, broker_ts
             FROM envelope_msgs)
SELECT CAST(broker_ts AS DATE) AS day, area, level, count(*) AS elements
FROM clean JOIN arrivals USING (kafka_partition, kafka_offset) GROUP BY ALL
"""

AREA_SCORE_WINDOWS_SQL = "WITH clean AS (" + CLEAN_ENRICH_BATCH_SQL + """),
arrivals AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, broker_ts
             FROM envelope_msgs)
SELECT area, type, date_trunc('hour', broker_ts) AS window_start,
       date_trunc('hour', broker_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS elements, count(score) AS scored, avg(score) AS avg_score
FROM clean JOIN arrivals USING (kafka_partition, kafka_offset) GROUP BY ALL
"""

LOOKUP_MISSES_SQL = "WITH" + _LOOKUP_CTES + """
SELECT CAST(broker_ts AS DATE) AS day, country_code, count(*) FILTER (WHERE area IS NULL) AS misses,
       count(*) AS records
FROM enriched GROUP BY ALL HAVING count(*) FILTER (WHERE area IS NULL) > 0
"""

LOOKUP_CHANGE_LOG_SQL = "WITH" + _LOOKUP_CTES + """,
pairs AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY valid_from, snapshot_id) AS prev_id
          FROM versions),
new_side AS (SELECT p.snapshot_id, i.country_code, i.area FROM pairs p JOIN inv i USING (snapshot_id)),
old_side AS (SELECT p.snapshot_id, i.country_code, i.area FROM pairs p JOIN inv i ON i.snapshot_id = p.prev_id)
SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
       coalesce(n.country_code, o.country_code) AS country_code, o.area AS old_area, n.area AS new_area
FROM new_side n FULL JOIN old_side o ON n.snapshot_id = o.snapshot_id AND n.country_code = o.country_code
WHERE o.area IS DISTINCT FROM n.area
"""

ENVELOPE_ARRIVAL_LAG_SQL = "WITH" + _LOOKUP_CTES + """,
dated AS (
  SELECT kafka_partition, broker_ts, j->>'dt' AS dt,
         coalesce(try_strptime(j->>'dt', '%Y-%m-%d %H:%M:%S'),
                  try_strptime(j->>'dt', '%Y-%m-%dT%H:%M:%S')) AS produced_at
  FROM obj)
SELECT kafka_partition, date_trunc('hour', broker_ts) AS hour, count(*) AS records,
       count(produced_at) AS dated,
       count(*) FILTER (WHERE produced_at IS NOT NULL AND coalesce(contains(dt, 'T'), false)) AS iso_dated,
       min(epoch_us(broker_ts) / 1e6 - epoch_us(produced_at) / 1e6) AS min_lag_s,
       max(epoch_us(broker_ts) / 1e6 - epoch_us(produced_at) / 1e6) AS max_lag_s,
       avg(epoch_us(broker_ts) / 1e6 - epoch_us(produced_at) / 1e6) AS avg_lag_s
FROM dated GROUP BY ALL
"""
