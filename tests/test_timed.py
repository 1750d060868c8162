import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from eventlane.operators.custom import apply_per_window
from eventlane.plans import students
from eventlane.plans import timed as T

CASES = [
    ("parse_timed_lines", T.PARSE_TIMED_LINES_SQL),
    ("bad_line_report", T.BAD_LINE_REPORT_SQL),
    ("window_extents", T.WINDOW_EXTENTS_SQL),
    ("window_summaries", T.WINDOW_SUMMARIES_SQL),
    ("late_rows", T.LATE_ROWS_SQL),
    ("late_row_stats", T.LATE_ROW_STATS_SQL),
    ("device_sessions", T.DEVICE_SESSIONS_SQL),
    ("device_count_windows", T.DEVICE_COUNT_WINDOWS_SQL),
    ("device_lateness_profile", T.DEVICE_LATENESS_PROFILE_SQL),
    ("parity_routing", T.PARITY_ROUTING_SQL),
    ("sequence_parity_routing", T.SEQUENCE_PARITY_ROUTING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_sf001(spark, sf001, duck001, name, sql):
    assert_same(getattr(T, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same(getattr(T, name)(spark, odd), duck_odd, sql)


def test_window_functions_of_a_caller_see_whole_windows(spark, odd):
    got = T.custom_window_function(spark, odd).collect()
    rows = T.accepted(spark, odd).where("event_time is not null").groupBy(
        "key", F.window("event_time", "3 seconds").start.alias("s")).count()
    assert {(r.key, r.window_start): r["rows"] for r in got if r.scope == "timed_lines"} == {
        (r.key, r.s): r["count"] for r in rows.collect()}
    names = {r.window_start: ",".join(r.names) for r in students.window_batches(spark, odd).collect()}
    assert {r.window_start: r.summary for r in got if r.scope == "student_msgs"} == names


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_on_parsed_lines_do_not_parse_them_again(spark, odd):
    late = T.parse_lines(T._lines(spark, odd)).where("ok and event_ms % 7 > event_ms % 3")
    assert _plan(late).count("regexp_replace(") == _plan(T.parse_lines(T._lines(spark, odd))).count("regexp_replace(")


def test_filters_on_student_records_do_not_decode_them_again(spark, odd):
    decoded = students._decoded(spark, odd)
    assert _plan(decoded.where("ok and age > 3")).count("variant_get(") == _plan(decoded).count("variant_get(")


def test_window_functions_get_lists_or_frames(spark):
    df = spark.range(20).selectExpr("id % 2 as key", "timestamp_millis(id * 400) as t")
    schema = "key long, start timestamp, n long"

    def of_lists(window):
        return {"key": window["key"][0], "start": window["window_start"][0], "n": len(window["t"])}

    def of_frame(window):
        return {"key": window["key"].iat[0], "start": window["window_start"].iat[0], "n": len(window)}

    lists = apply_per_window(df, "t", "2 seconds", of_lists, schema, ["key"], frames=False)
    assert sorted(lists.collect()) == sorted(apply_per_window(df, "t", "2 seconds", of_frame, schema, ["key"]).collect())
