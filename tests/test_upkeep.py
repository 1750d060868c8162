"""Backfill, repairs, field profile, caller-supplied functions and topic delivery."""

import json

import pytest

from eventlane.operators.callbacks import merge_entries
from eventlane.plans import envelopes as E
from eventlane.plans import text as X
from eventlane.plans import upkeep as U
from eventlane.streaming import jobs as J
from eventlane.streaming.carried import count_window_writer
from oracle import assert_same, normalized

QUERIES = [(U.area_backfill, U.AREA_BACKFILL_SQL), (U.lookup_repairs, U.LOOKUP_REPAIRS_SQL),
           (U.payload_field_profile, U.PAYLOAD_FIELD_PROFILE_SQL), (X.custom_word_index, X.CUSTOM_WORD_INDEX_SQL)]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_equals_sql(spark, sf001, duck001, odd, duck_odd, query, sql):
    assert_same(query(spark, sf001), duck001, sql)
    assert_same(query(spark, odd), duck_odd, sql)


def test_topic_messages_hold_every_clean_row(spark, sf001):
    columns = ["type", "score", "level", "area", "dt"]
    sent = J.clean_enrich_topic(spark, sf001)
    clean = E.clean_enrich_batch(spark, sf001).select(columns)
    assert normalized(map(tuple, sent.select(columns).collect())) == normalized(map(tuple, clean.collect()))
    whole = E.clean_enrich_passthrough(spark, sf001).select("json")
    assert sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in sent.select("value").collect()) == sorted(
        json.dumps(json.loads(r[0]), sort_keys=True) for r in whole.collect())


def test_merged_entries_keep_all_digits(spark):
    big = 9007199254740993
    rows = spark.createDataFrame([("a", big), ("a", None), ("b", 1), (None, 5)], "k string, v long")
    out = merge_entries(rows, lambda r: [(r["k"], r["v"] or 0)], lambda e: e, lambda e: False,
                        lambda a, b: (a[0], a[1] + b[1]), "k string, v long")
    assert sorted(map(tuple, out.collect()), key=str) == [("a", big), ("b", 1), (None, 5)]


def test_batch_that_runs_again_replaces_its_output(spark, tmp_path):
    write = count_window_writer(f"{tmp_path}/out", f"{tmp_path}/totals")
    batches = [spark.createDataFrame([("x", i) for i in ids], "line string, line_id long")
               for ids in ([1, 2], [3, 4], [5, 6, 7])]
    write(batches[0], 0)
    write(batches[1], 1)
    write(batches[1], 1)  # as after a failure before its commit
    write(batches[2], 2)
    got = spark.read.parquet(f"{tmp_path}/out").where("fired").select("fire_no", "line_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (1, 2), (1, 3), *((2, i) for i in range(2, 7))]
