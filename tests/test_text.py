import pytest

from oracle import assert_same
from eventlane.plans import records as R
from eventlane.plans import text as X

CASES = [
    (X, "word_count_batch", X.WORD_COUNT_BATCH_SQL),
    (X, "word_count_whitespace", X.WORD_COUNT_WHITESPACE_SQL),
    (X, "running_word_count", X.RUNNING_WORD_COUNT_FILE_SQL),
    (X, "sliding_word_count", X.SLIDING_WORD_COUNT_SQL),
    (X, "top_words_per_minute", X.TOP_WORDS_PER_MINUTE_SQL),
    (X, "count_windows", X.COUNT_WINDOWS_SQL),
    (X, "session_members", X.SESSION_MEMBERS_SQL),
    (X, "sliding_window_members", X.SLIDING_WINDOW_MEMBERS_SQL),
    (X, "socket_list_image", X.RELAY_LINES_TO_LIST_SQL),
    (R, "filter_people", R.FILTER_PEOPLE_SQL),
    (R, "reduce_pairs", R.REDUCE_PAIRS_SQL),
    (R, "text_sink_roundtrip", R.TEXT_SINK_ROUNDTRIP_SQL),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_expected_sql_sf001(spark, sf001, duck001, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=IDS)
def test_matches_expected_sql_odd(spark, odd, duck_odd, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd), duck_odd, sql)
