import pytest

from oracle import assert_same
from eventlane.plans import envelopes as E

CASES = [
    ("invert_area_mapping", E.INVERT_AREA_MAPPING_SQL),
    ("lookup_versions", E.LOOKUP_VERSIONS_SQL),
    ("lookup_as_of", E.LOOKUP_AS_OF_SQL),
    ("clean_enrich_batch", E.CLEAN_ENRICH_BATCH_SQL),
    ("quarantine_bad_envelopes", E.QUARANTINE_BAD_ENVELOPES_SQL),
    ("redelivery_report", E.REDELIVERY_REPORT_SQL),
    ("type_score_stats", E.TYPE_SCORE_STATS_SQL),
    ("area_level_daily", E.AREA_LEVEL_DAILY_SQL),
    ("area_score_windows", E.AREA_SCORE_WINDOWS_SQL),
    ("lookup_misses", E.LOOKUP_MISSES_SQL),
    ("lookup_change_log", E.LOOKUP_CHANGE_LOG_SQL),
    ("envelope_arrival_lag", E.ENVELOPE_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_sf001(spark, sf001, duck001, name, sql):
    assert_same(getattr(E, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same(getattr(E, name)(spark, odd), duck_odd, sql)


def test_passthrough_keeps_fields_and_replaces_area_dt(spark, sf001):
    import json
    rows = E.clean_enrich_passthrough(spark, sf001).collect()
    typed = {(r.kafka_partition, r.kafka_offset, r.elem_index): r
             for r in E.clean_enrich_batch(spark, sf001).collect()}
    assert len(rows) == len(typed)
    for r in rows:
        obj = json.loads(r.json)
        t = typed[(r.kafka_partition, r.kafka_offset, r.elem_index)]
        assert obj.get("area") == t.area and obj.get("dt") == t.dt
        assert obj.get("type") == t.type and obj.get("level") == t.level


def test_approx_score_quantiles_rank_error(spark, sf001):
    flat = E.clean_enrich_batch(spark, sf001).where("score is not null")
    by_area = {}
    for r in flat.select("area", "score").collect():
        by_area.setdefault(r.area, []).append(r.score)
    got = E.approx_score_quantiles(spark, sf001).collect()
    assert len(got) == len(by_area)
    for r in got:
        scores = sorted(by_area[r.area])
        n = len(scores)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for s in scores if s < v)
            hi = sum(1 for s in scores if s <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_filters_on_decoded_envelopes_do_not_decode_them_again(spark, odd):
    from eventlane.operators.envelopes import decode_envelopes

    decoded = decode_envelopes(spark.read.parquet(f"{odd}/envelope_msgs.parquet"))
    plans = [d._jdf.queryExecution().optimizedPlan().toString() for d in (decoded, decoded.where("reason is not null"))]
    assert plans[0].count("variant_get(") == plans[1].count("variant_get(")
