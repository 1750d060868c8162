"""Approximate queries stay within their stated error bounds."""

import pytest

from eventlane.plans import text as X
from eventlane.plans import timed as T

WS_SPLIT = r"""CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END"""


def within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_hourly(spark, scale, request):
    from oracle import data_dir, duck
    base = data_dir(scale)
    exact = dict(duck(base).execute(f"""
        SELECT date_trunc('hour', arrived_at)::TIMESTAMP, count(DISTINCT w)
        FROM (SELECT arrived_at, unnest({WS_SPLIT}) AS w FROM text_lines) WHERE w <> ''
        GROUP BY 1""").fetchall())
    got = X.approx_distinct_words_hourly(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        assert within(r.distinct_words, exact[r.window_start]), r


def test_distinct_keys_hourly(spark, sf001, duck001):
    exact = dict(duck001.execute("SELECT date_trunc('hour', event_time)::TIMESTAMP, count(DISTINCT key) "
                                 "FROM (" + T.PARSE_TIMED_LINES_SQL + ") WHERE ok GROUP BY 1").fetchall())
    got = T.approx_distinct_keys_hourly(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert within(r.distinct_keys, exact[r.window_start]), r


def test_frequent_words_thresholds(spark, sf001, duck001):
    counts = dict(duck001.execute(f"""
        SELECT w, count(*) FROM (SELECT unnest({WS_SPLIT}) AS w FROM text_lines) WHERE w <> ''
        GROUP BY w""").fetchall())
    n = sum(counts.values())
    got = {r.word: r["count"] for r in X.approx_frequent_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c > 0.005 * n:
            assert w in got
        if c < 0.004 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.001 * n
