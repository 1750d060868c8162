"""Jobs that keep the enriched events in order: backfill, repairs and the payloads' schema."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.operators import envelopes as env
from eventlane.operators.joins import join_small
from eventlane.operators.lookup import apply_with_lookup, prepare
from eventlane.plans.envelopes import CLEAN_ENRICH_BATCH_SQL, ENVELOPE_COLUMNS, _LOOKUP_CTES
from eventlane.session import materialize
from eventlane.sources.tables import read_table


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return env.decode_envelopes(env.distinct_records(
        read_table(spark, base, "envelope_msgs", ENVELOPE_COLUMNS)))


def area_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Records whose area differs between the lookup at their arrival and the newest one.

    Their elements are written anew with the current area, in the layout of the clean job,
    to a folder under the shared checkpoint root; the report counts what was written.
    """
    lookup = prepare(read_table(spark, base, "area_snapshots"))
    arrived = env.enrich(_decoded(spark, base), lookup).withColumnRenamed("area", "old_area")
    newest = lookup.stats["last"]["content_id"] if lookup.stats["last"] else None
    current = lookup.mapping.where(F.col("content_id") == F.lit(newest).cast("long")).select(
        F.col("country_code").alias("code"), "area")
    outdated = join_small(arrived, current, [F.col("country_code") == F.col("code")], "left").where(
        ~F.col("area").eqNullSafe(F.col("old_area")))
    written = materialize(env.flatten(outdated, keep=("country_code", "old_area")), "area-backfill")
    return written.groupBy(*env.RECORD_KEY, "country_code", "old_area", F.col("area").alias("new_area")).agg(
        F.count("*").alias("elements"))


def clean_code(code: Column) -> Column:
    """A country code without spaces around it, in capital letters."""
    return F.translate(F.btrim(code, F.lit(" ")), ascii_lowercase, ascii_uppercase)


def repair_codes(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Records without an area whose code, once clean, equals a clean code of their mapping."""
    exact = mapping.select("content_id", "country_code", F.lit(True).alias("found"))
    missed = join_small(records, exact.withColumnsRenamed({"content_id": "of", "country_code": "code"}),
                        [F.col("content_id") == F.col("of"), F.col("country_code") == F.col("code")],
                        "left").where("found is null").drop("of", "code", "found")
    clean = mapping.groupBy(F.col("content_id").alias("of"), clean_code(F.col("country_code")).alias("clean_code")
                            ).agg(F.max("area").alias("area")).where("clean_code <> ''")
    return join_small(missed, clean, [F.col("content_id") == F.col("of"),
                                      clean_code(F.col("country_code")) == F.col("clean_code")], "inner")


def lookup_repairs(spark: SparkSession, base: str, repair=repair_codes) -> DataFrame:
    """Areas for records that the exact lookup missed, found by ``repair``.

    ``repair(records, mapping)`` is the caller's: it gets the records with the content_id of
    the lookup in force at their arrival, and the whole mappings by content_id.
    """
    records = _decoded(spark, base).select(*env.RECORD_KEY, "broker_ts", "country_code")
    return apply_with_lookup(records, read_table(spark, base, "area_snapshots"), "broker_ts", repair).select(
        *env.RECORD_KEY, "snapshot_id", "country_code", "clean_code", "area")


def json_type(value: Column) -> Column:
    """JSON's name for the type of a variant."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    cases = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    return (cases.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").otherwise("number"))


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fields that envelopes and their elements carry: JSON types, how often, and when."""
    def part(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("part"), value.alias("object"))

    elements = F.transform(F.coalesce("data", F.array().cast("array<variant>")), lambda e: part("element", e))
    objects = _decoded(spark, base).select("broker_ts", F.explode(
        F.concat(F.array(part("envelope", F.col("doc"))), elements)).alias("o"))
    fields = objects.select("broker_ts", "o.part", F.explode_outer(
        F.try_variant_get("o.object", "$", "map<string,variant>")).alias("field", "value"))
    # outer, then filtered: an inner explode would parse each payload again below it
    return fields.where("field is not null").groupBy("part", "field", json_type(F.col("value")).alias("json_type")).agg(
        F.count("*").alias("occurrences"), F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"))


# Expected-result SQL (DuckDB dialect) used by the test suite.
AREA_BACKFILL_SQL = "WITH clean AS (" + CLEAN_ENRICH_BATCH_SQL + "), " + _LOOKUP_CTES.strip() + """,
sizes AS (SELECT kafka_partition, kafka_offset, count(*) AS elements FROM clean GROUP BY ALL),
current AS (SELECT i.country_code, i.area FROM inv i JOIN versions v USING (snapshot_id) WHERE v.valid_to IS NULL)
SELECT e.kafka_partition, e.kafka_offset, e.country_code, e.area AS old_area, c.area AS new_area, s.elements
FROM enriched e JOIN sizes s USING (kafka_partition, kafka_offset) LEFT JOIN current c USING (country_code)
WHERE e.area IS DISTINCT FROM c.area
"""

LOOKUP_REPAIRS_SQL = "WITH" + _LOOKUP_CTES + """,
cleaned AS (
  SELECT snapshot_id, translate(trim(country_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean_code, max(area) AS area
  FROM inv GROUP BY ALL)
SELECT e.kafka_partition, e.kafka_offset, e.snapshot_id, e.country_code, c.clean_code, c.area
FROM enriched e JOIN cleaned c ON c.snapshot_id = e.snapshot_id AND c.clean_code = translate(
  trim(e.country_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE e.area IS NULL AND c.clean_code <> ''
"""

PAYLOAD_FIELD_PROFILE_SQL = "WITH" + _LOOKUP_CTES + """,
parts AS (
  SELECT 'envelope' AS part, broker_ts, j FROM obj
  UNION ALL
  SELECT 'element', broker_ts, unnest(from_json(j->'data', '["JSON"]')) FROM obj
  WHERE json_type(j->'data') = 'ARRAY'),
fields AS (
  SELECT part, broker_ts, j, unnest(json_keys(j)) AS field FROM parts WHERE json_type(j) = 'OBJECT'),
typed AS (
  SELECT part, field, broker_ts,
         json_type(json_extract(j, '$."' || field || '"')) AS kind FROM fields)
SELECT part, field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS occurrences, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM typed GROUP BY ALL
"""
