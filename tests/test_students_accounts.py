import pytest

from oracle import assert_same
from eventlane.plans import accounts as A
from eventlane.plans import students as S

CASES = [
    (S, "decode_student_records", S.DECODE_STUDENT_RECORDS_SQL),
    (S, "student_window_counts", S.STUDENT_WINDOW_COUNTS_SQL),
    (S, "window_batches", S.WINDOW_BATCHES_SQL),
    (A, "account_running_total", A.ACCOUNT_RUNNING_TOTAL_SQL),
    (A, "account_window_totals", A.ACCOUNT_WINDOW_TOTALS_SQL),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_expected_sql_sf001(spark, sf001, duck001, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_expected_sql_odd(spark, odd, duck_odd, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd), duck_odd, sql)


def test_fraud_rule_fires_on_small_then_large(spark):
    # made-up transactions for the test
    rows = [(1, 7, "2026-03-02 10:00:00", 0.5), (2, 7, "2026-03-02 10:00:30", 900.0),
            (3, 7, "2026-03-02 10:05:00", 0.5), (4, 7, "2026-03-02 10:17:00", 900.0),
            (5, 8, "2026-03-02 10:00:00", 900.0), (2, 7, "2026-03-02 10:00:30", 900.0)]
    df = spark.createDataFrame(rows, "txn_id long, account_id long, ts string, amount double")
    df = df.selectExpr("txn_id", "account_id", "cast(ts as timestamp) as txn_ts", "amount")
    got = A.adjacent_alerts(df.dropDuplicates(["account_id", "txn_id"])).collect()
    assert [(r.txn_id, r.probe_txn_id) for r in got] == [(2, 1)]
