"""Batch jobs over student records from the topic dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.json import parse_variant, student_columns
from eventlane.functions.once import computed_once
from eventlane.sources.tables import read_table

RECORD_KEY = ["kafka_partition", "kafka_offset"]
LOAD_WINDOW = "5 seconds"


def decode_students(records: DataFrame) -> DataFrame:
    """Distinct records decoded into (id, name, age, create_date, ok)."""
    distinct = records.dropDuplicates(RECORD_KEY)
    parsed = distinct.select("*", parse_variant("payload").alias("_parsed"))
    cols = student_columns("payload", F.col("_parsed"))
    return computed_once(parsed.select(*records.columns, *[c.alias(n) for n, c in cols.items()]), list(cols))


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode_students(read_table(spark, base, "student_msgs",
                                      ["kafka_partition", "kafka_offset", "broker_ts", "payload"]))


def decode_student_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per distinct record, ``ok`` false for records that cannot be decoded."""
    return _decoded(spark, base).select(*RECORD_KEY, "id", "name", "age", "create_date", "ok")


def student_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s loading window of arrival: decoded and undecodable records."""
    d = _decoded(spark, base)
    return d.groupBy(F.window("broker_ts", LOAD_WINDOW).start.alias("window_start")).agg(
        F.count_if("ok").alias("ok_records"), F.count_if(~F.col("ok")).alias("bad_records"))


def window_batches(spark: SparkSession, base: str) -> DataFrame:
    """Decoded records gathered in unkeyed 5 s windows of arrival, one batch per window.

    ``names`` lists the window's non-null names sorted; windows are short, so each
    list is bounded by the arrival rate over five seconds.
    """
    d = _decoded(spark, base).where(F.col("ok"))
    agg = d.groupBy(F.window("broker_ts", LOAD_WINDOW).alias("w")).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("name")).alias("names"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "names")


STUDENT_CTE = """
rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM student_msgs),
typed AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
                 THEN payload::JSON END AS j FROM rec),
fields AS (SELECT *, j->>'id' AS id_t, j->>'age' AS age_t FROM typed),
checked AS (
  SELECT *, coalesce(j IS NOT NULL
    AND (id_t IS NULL OR (regexp_full_match(id_t, '-?[0-9]+') AND TRY_CAST(id_t AS INTEGER) IS NOT NULL))
    AND (age_t IS NULL OR (regexp_full_match(age_t, '-?[0-9]+') AND TRY_CAST(age_t AS INTEGER) IS NOT NULL)),
    false) AS ok
  FROM fields),
decoded AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN ok THEN coalesce(TRY_CAST(id_t AS INTEGER), 0) END AS id,
         CASE WHEN ok THEN j->>'name' END AS name,
         CASE WHEN ok THEN coalesce(TRY_CAST(age_t AS INTEGER), 0) END AS age,
         CASE WHEN ok THEN j->>'createDate' END AS create_date, ok
  FROM checked)
"""

# Expected-result SQL (DuckDB dialect) used by the test suite.
DECODE_STUDENT_RECORDS_SQL = "WITH" + STUDENT_CTE + """
SELECT kafka_partition, kafka_offset, id, name, age, create_date, ok FROM decoded
"""

STUDENT_WINDOW_COUNTS_SQL = "WITH" + STUDENT_CTE + """
SELECT epoch_ms(epoch_ms(broker_ts) - epoch_ms(broker_ts) % 5000) AS window_start,
       count(*) FILTER (WHERE ok) AS ok_records, count(*) FILTER (WHERE NOT ok) AS bad_records
FROM decoded GROUP BY 1
"""

WINDOW_BATCHES_SQL = "WITH" + STUDENT_CTE + """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS n,
       coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM (SELECT *, epoch_ms(broker_ts) - epoch_ms(broker_ts) % 5000 AS ws FROM decoded WHERE ok)
GROUP BY ws
"""

STUDENT_DB_LOAD_SQL = "WITH" + STUDENT_CTE + "SELECT name, age, create_date FROM decoded WHERE ok"
