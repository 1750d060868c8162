"""Physical plans: lookups are broadcast, native jobs stay in the JVM, fact-table windows
are partitioned."""

import re

from eventlane.plans import envelopes as E
from eventlane.plans import text as X
from eventlane.plans import timed as T


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_joins_are_broadcast(spark, sf001):
    p = plan(E.clean_enrich_batch(spark, sf001))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_native_jobs_run_no_python(spark, sf001):
    for df in (E.clean_enrich_batch(spark, sf001), T.window_summaries(spark, sf001),
               X.word_count_whitespace(spark, sf001), X.session_members(spark, sf001)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_payloads_are_parsed_once(spark, sf001):
    once = plan(E.clean_enrich_batch(spark, sf001)).count("parseJson")
    for job in (E.lookup_as_of, E.lookup_misses):
        assert 0 < plan(job(spark, sf001)).count("parseJson") <= once


def test_fact_windows_are_partitioned(spark, sf001):
    for df in (T.window_summaries(spark, sf001), X.count_windows(spark, sf001),
               X.session_members(spark, sf001), T.device_sessions(spark, sf001)):
        p = plan(df)
        windows = re.findall(r"Window \[.*", p)
        assert windows
        # every window over the facts is partitioned by a bucket column
        for w in windows:
            assert "_bucket" in w or "_sb" in w or "_key" in w, w


def test_scans_prune_columns_and_push_filters(spark, sf001):
    p = plan(X.word_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,file)]" in p
    assert re.search(r"ReadSchema: struct<feed:string,line:string>", p)
