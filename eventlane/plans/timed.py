"""Batch jobs over the ``key,epochMillis`` socket line log (arrival order = arrival_seq)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.lines import timed_line_columns
from eventlane.functions.once import computed_once
from eventlane.functions.text import comma_fields
from eventlane.functions.timefmt import format_instant, millis_to_ts
from eventlane.operators import lateness, quantiles, routing, sessions
from eventlane.operators.ordered import running, sequence_bucket
from eventlane.operators.windows import count_window_members
from eventlane.session import materialize
from eventlane.sources.tables import read_table

EXTENT_WINDOW_MS, EXTENT_DELAY_MS = 2_000, 2_000
SUMMARY_WINDOW_MS, SUMMARY_DELAY_MS = 3_000, 10_000
SESSION_GAP_MS = 5_000


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "timed_lines", ["arrival_seq", "arrived_at", "line"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines; each is split and parsed once, whatever reads its columns."""
    split = computed_once(lines.select("arrival_seq", "arrived_at", comma_fields("line").alias("_fields")), ["_fields"])
    cols = timed_line_columns(F.lit(None), F.col("_fields"))
    return computed_once(split.select("arrival_seq", "arrived_at", *[c.alias(n) for n, c in cols.items()]), list(cols))


def accepted(spark: SparkSession, base: str) -> DataFrame:
    return parse_lines(_lines(spark, base)).where(F.col("ok")).drop("ok")


def parse_timed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every arrival parsed into (key, event_ms, event_time) or marked not ok."""
    return parse_lines(_lines(spark, base)).select(
        "arrival_seq", "key", "event_ms", "event_time", "ok")


def bad_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: all lines and the ones that could not be parsed."""
    parsed = parse_lines(_lines(spark, base))
    return parsed.groupBy(F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.count("*").alias("arrivals"), F.count_if(~F.col("ok")).alias("rejected"))


def _flagged(spark, base, window_ms, delay_ms) -> DataFrame:
    return lateness.flag_late(accepted(spark, base), "arrival_seq", "event_ms", window_ms, delay_ms)


def window_extents(spark: SparkSession, base: str) -> DataFrame:
    """2 s tumbling windows under a 2 s watermark delay: bounds and first/last event."""
    stats = lateness.window_stats(_flagged(spark, base, EXTENT_WINDOW_MS, EXTENT_DELAY_MS),
                                  "key", "event_ms")
    return stats.select("key", "window_start", "window_end", "first_time", "last_time")


def window_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Per key, 3 s tumbling windows under a 10 s delay: count and first/last event."""
    stats = lateness.window_stats(_flagged(spark, base, SUMMARY_WINDOW_MS, SUMMARY_DELAY_MS),
                                  "key", "event_ms")
    return stats.select("key", "window_start", "window_end", "n", "first_time", "last_time")


def window_extent_report(spark: SparkSession, base: str) -> DataFrame:
    """Each window of window_extents as the text report line."""
    w = window_extents(spark, base)
    line = F.concat(F.lit("startTime:"), format_instant("window_start"),
                    F.lit("...endTime:"), format_instant("window_end"),
                    F.lit("...firstTime:"), format_instant("first_time"),
                    F.lit("...lastTime:"), format_instant("last_time"))
    return w.select("key", "window_start", line.alias("line"))


def window_summary_report(spark: SparkSession, base: str) -> DataFrame:
    """Each window of window_summaries as ``(KEY),N,FIRST,LAST,START,END``."""
    w = window_summaries(spark, base)
    line = F.concat_ws(",", F.concat(F.lit("("), F.col("key"), F.lit(")")),
                       F.col("n").cast("string"), format_instant("first_time"),
                       format_instant("last_time"), format_instant("window_start"),
                       format_instant("window_end"))
    return w.select("key", "window_start", line.alias("line"))


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows the 3 s / 10 s window job drops, with the watermark that made them late."""
    f = _flagged(spark, base, SUMMARY_WINDOW_MS, SUMMARY_DELAY_MS).where(F.col("late"))
    return f.select("arrival_seq", "key", "event_time",
                    millis_to_ts("window_end_ms").alias("window_end"),
                    millis_to_ts("watermark_ms").alias("watermark"))


def _behind(later, earlier):
    """Milliseconds between two times; differences beyond 64 bits count as the nearest one."""
    beyond = F.when(F.col(earlier) < 0, 2**63 - 1).otherwise(-(2**63))
    return F.coalesce(F.try_subtract(later, earlier), beyond)


def late_row_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per key: kept and late rows of the 3 s / 10 s job and the worst lateness."""
    f = _flagged(spark, base, SUMMARY_WINDOW_MS, SUMMARY_DELAY_MS)
    return f.groupBy("key").agg(
        F.count_if(~F.col("late")).alias("kept"), F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), _behind("watermark_ms", "event_ms")))
        .alias("max_behind_ms"))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per key, sessions of event time split by more than 5 s of silence."""
    return sessions.sessions(accepted(spark, base), ["key"], "event_time", SESSION_GAP_MS)


def device_count_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per key in arrival order, every third row fires a window of the last five rows."""
    members = count_window_members(accepted(spark, base), ["key"], ["arrival_seq"],
                                   sequence_bucket("arrival_seq"))
    return members.groupBy("key", "fire_no").agg(
        F.count("*").cast("int").alias("rows"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


def device_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per key: rows, out-of-order arrivals, worst and lower-median delivery delay."""
    # Parse once into the shared checkpoint folder: the running scan and the three
    # selection passes of the median all read these narrow rows.
    rows = materialize(accepted(spark, base).select(
        "key", "arrival_seq", "event_ms",
        _behind(F.unix_millis("arrived_at"), "event_ms").alias("delay_ms")), "lateness-rows")
    scanned = running(rows, ["key"], ["arrival_seq"], sequence_bucket("arrival_seq"),
                      {"_seen_max": ("max", "event_ms")}, inclusive=False)
    per_key = scanned.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_ms") < F.col("_seen_max")).alias("out_of_order"),
        F.max("delay_ms").alias("max_delay_ms"))
    median = quantiles.lower_median(rows, ["key"], "delay_ms", "median_delay_ms")
    return per_key.join(median, ["key"], "left")


def approx_distinct_keys_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of event time: rows and an estimate (HyperLogLog++) of distinct keys."""
    rows = accepted(spark, base)
    return rows.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("key", 0.01).alias("distinct_keys"))


def parity_routing(spark: SparkSession, base: str) -> DataFrame:
    """Arrival sequence numbers routed to partition 0 (even) or 1 (odd)."""
    return routing.route_by_parity(_lines(spark, base).select("arrival_seq"), "arrival_seq")


def sequence_parity_routing(spark: SparkSession, base: str) -> DataFrame:
    """The sequence 1..n (n = number of lines), generated in parallel and routed by parity."""
    n = _lines(spark, base).count()
    seq = spark.range(1, n + 1).withColumnRenamed("id", "value")
    return routing.route_by_parity(seq, "value")


# Expected-result SQL (DuckDB dialect) for the jobs above, used by the test suite. The
# watermark is computed with a whole-table window here, which is fine for a check.
_PARSED_CTE = """
parsed_fields AS (
  SELECT arrival_seq, arrived_at,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM timed_lines),
parsed_second AS (SELECT *, trim(f[2], ' ') AS s FROM parsed_fields),
parsed AS (
  SELECT arrival_seq, arrived_at,
         coalesce(len(f) >= 2 AND regexp_full_match(s, '-?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL,
                  false) AS ok, f[1] AS k, TRY_CAST(s AS BIGINT) AS ms
  FROM parsed_second),
acc AS (SELECT arrival_seq, arrived_at, k AS key, ms AS event_ms FROM parsed WHERE ok)
"""


def _flag_cte(window_ms: int, delay_ms: int) -> str:
    return f"""
seen AS (
  SELECT *, greatest(coalesce(max(event_ms) OVER (ORDER BY arrival_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - {delay_ms} AS wm,
         event_ms - ((event_ms % {window_ms}) + {window_ms}) % {window_ms} AS ws
  FROM acc),
flagged AS (SELECT *, ws + {window_ms} - 1 <= wm AS late FROM seen)
"""


PARSE_TIMED_LINES_SQL = "WITH" + _PARSED_CTE + """
SELECT arrival_seq, CASE WHEN ok THEN k END AS key, CASE WHEN ok THEN ms END AS event_ms,
       CASE WHEN ok THEN epoch_ms(ms) END AS event_time, ok
FROM parsed
"""

BAD_LINE_REPORT_SQL = "WITH" + _PARSED_CTE + """
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS arrivals,
       count(*) FILTER (WHERE NOT ok) AS rejected
FROM parsed GROUP BY 1
"""

WINDOW_EXTENTS_SQL = "WITH" + _PARSED_CTE + "," + _flag_cte(2000, 2000) + """
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time
FROM flagged WHERE NOT late GROUP BY key, ws
"""

WINDOW_SUMMARIES_SQL = "WITH" + _PARSED_CTE + "," + _flag_cte(3000, 10000) + """
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, count(*) AS n,
       epoch_ms(min(event_ms)) AS first_time, epoch_ms(max(event_ms)) AS last_time
FROM flagged WHERE NOT late GROUP BY key, ws
"""

LATE_ROWS_SQL = "WITH" + _PARSED_CTE + "," + _flag_cte(3000, 10000) + """
SELECT arrival_seq, key, epoch_ms(event_ms) AS event_time, epoch_ms(ws + 3000) AS window_end,
       epoch_ms(wm) AS watermark
FROM flagged WHERE late
"""

LATE_ROW_STATS_SQL = "WITH" + _PARSED_CTE + "," + _flag_cte(3000, 10000) + """
SELECT key, count(*) FILTER (WHERE NOT late) AS kept, count(*) FILTER (WHERE late) AS late,
       max(wm - event_ms) FILTER (WHERE late) AS max_behind_ms
FROM flagged GROUP BY key
"""

DEVICE_SESSIONS_SQL = "WITH" + _PARSED_CTE + """,
gaps AS (
  SELECT key, event_ms,
         CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY key ORDER BY event_ms) <= 5000
              THEN 0 ELSE 1 END AS new
  FROM acc),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY key ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid
  FROM gaps)
SELECT key, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms) + 5000) AS session_end,
       count(*) AS rows
FROM numbered GROUP BY key, sid
"""

DEVICE_COUNT_WINDOWS_SQL = "WITH" + _PARSED_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_seq) AS k,
         count(*) OVER (PARTITION BY key) AS cnt
  FROM acc),
members AS (
  SELECT *, unnest(range(ceil(k / 3.0)::BIGINT, floor((k + 4) / 3.0)::BIGINT + 1)) AS f
  FROM numbered)
SELECT key, f AS fire_no, count(*)::INTEGER AS rows, epoch_ms(min(event_ms)) AS first_time,
       epoch_ms(max(event_ms)) AS last_time
FROM members WHERE f * 3 <= cnt GROUP BY key, f
"""

DEVICE_LATENESS_PROFILE_SQL = "WITH" + _PARSED_CTE + """,
d AS (
  SELECT key, event_ms, epoch_ms(arrived_at) - event_ms AS delay_ms,
         max(event_ms) OVER (PARTITION BY key ORDER BY arrival_seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM acc)
SELECT key, count(*) AS rows, count(*) FILTER (WHERE event_ms < seen) AS out_of_order,
       max(delay_ms) AS max_delay_ms,
       list_sort(list(delay_ms))[(count(*) - 1) // 2 + 1] AS median_delay_ms
FROM d GROUP BY key
"""

PARITY_ROUTING_SQL = """
SELECT arrival_seq AS value, ((arrival_seq % 2) + 2) % 2 AS partition FROM timed_lines
"""

SEQUENCE_PARITY_ROUTING_SQL = """
SELECT v AS value, (v % 2)::INTEGER AS partition
FROM (SELECT unnest(range(1, (SELECT count(*) FROM timed_lines) + 1)) AS v)
"""


CUSTOM_WINDOW_SCHEMA = ("scope string, key string, window_start timestamp, window_end timestamp, "
                        "rows long, summary string")


def summarize_key_window(window):
    """Example window function: the summary line of one key's 3 s window."""
    key, times = window["key"][0], window["event_time"]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    line = f"({key}),{len(times)},{min(times).strftime(fmt)[:-3]},{max(times).strftime(fmt)[:-3]}"
    return {"scope": "timed_lines", "key": key, "window_start": window["window_start"][0],
            "window_end": window["window_end"][0], "rows": len(times), "summary": line}


def summarize_student_window(window):
    """Example window function: the record count and sorted names of one 5 s load window."""
    names = sorted(n for n in window["name"] if n is not None)
    return {"scope": "student_msgs", "key": None, "window_start": window["window_start"][0],
            "window_end": window["window_end"][0], "rows": len(window["name"]), "summary": ",".join(names)}


def custom_window_function(spark: SparkSession, base: str) -> DataFrame:
    """Caller-supplied Python functions over whole windows: keyed 3 s event-time windows
    of the timed lines and unkeyed 5 s arrival windows of decoded student records."""
    from eventlane.operators.custom import apply_per_window
    from eventlane.plans.students import decode_students

    keyed = apply_per_window(accepted(spark, base).select("key", "event_time"), "event_time",
                             "3 seconds", summarize_key_window, CUSTOM_WINDOW_SCHEMA, ["key"], frames=False)
    students = decode_students(read_table(
        spark, base, "student_msgs", ["kafka_partition", "kafka_offset", "broker_ts", "payload"]))
    unkeyed = apply_per_window(students.where("ok").select("broker_ts", "name"), "broker_ts",
                               "5 seconds", summarize_student_window, CUSTOM_WINDOW_SCHEMA, frames=False)
    return keyed.unionByName(unkeyed)
