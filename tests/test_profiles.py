import datetime as dt

import pytest

from helpers import T0, mb_pair, sessions_df
from tallyrisk.operators.profiles import (dedupe_sessions, offline_profiles, serving_profiles, session_counts,
                                          training_profiles)
from tallyrisk.operators.rules import SHIPPED_RULES, profile_payload, score_rules

# Worked profiles of made-up sample subscribers: sessions as (input, output) in
# millions of bytes, expected
# download, upload, total, average, maximum, fired rules, rule score.
WORKED = {
    "SUB_TEST_101": ([(980, 570), (850, 570)], 1745.224, 1087.1888, 2832.4127, 1416.2063, 1478.1952,
                     ["rule_01", "rule_02", "rule_03", "rule_04", "rule_05"], 0.6957),
    "SUB_TEST_103": ([(40, 390)], 38.147, 371.933, 410.08, 410.08, 410.08,
                     ["rule_03", "rule_04", "rule_05", "rule_07"], 0.5217),
    "SUB_TEST_104": ([(82, 13)], 78.2013, 12.3978, 90.5991, 90.5991, 90.5991, [], 0.0),
    "SUB_CASE_303": ([(90, 560), (110, 610)], 190.7349, 1115.7989, 1306.5338, 653.2669, 686.6455,
                     ["rule_01", "rule_03", "rule_04", "rule_05", "rule_07"], 0.6522),
    "SUB_CASE_304": ([(180, 40), (190, 50)], 352.8595, 85.8307, 438.6901, 219.345, 228.8818, ["rule_04"], 0.1739),
}


def test_worked_profiles_and_rule_scores(spark):
    rows = []
    for sub, (pairs, *_rest) in WORKED.items():
        rows += mb_pair(sub, pairs)
    df = sessions_df(spark, rows)
    prof = serving_profiles(df)
    scored = {r.subscriber_id: r for r in score_rules(profile_payload(prof), SHIPPED_RULES).collect()}
    for sub, (pairs, dl, ul, tot, avg, mx, fired, score) in WORKED.items():
        r = scored[sub]
        assert (r.total_download_mb, r.total_upload_mb, r.total_usage_mb, r.avg_usage_mb, r.max_usage_mb) == \
            (dl, ul, tot, avg, mx), sub
        assert r.Number_of_sessions == len(pairs)
        assert list(r.triggered_rules) == fired, sub
        assert r.rule_score == score, sub


def test_keys_counts_and_null_times(spark):
    df = sessions_df(spark, [
        {"subscriber_id": None, "cc_input_octets_bytes": 5},
        {"subscriber_id": "", "cc_input_octets_bytes": 5},
        {"subscriber_id": "A", "record_opening_time": None, "cc_input_octets_bytes": 1048576},
        {"subscriber_id": " A", "record_opening_time": T0},
        {"subscriber_id": "a", "record_opening_time": T0},
    ])
    serving = {r.subscriber_id: r for r in serving_profiles(df).collect()}
    assert set(serving) == {"A", " A", "a"}
    assert serving["A"].Number_of_sessions == 1 and serving["A"].total_download_mb == 1.0
    offline = {r.subscriber_id: r for r in offline_profiles(df).collect()}
    assert offline["A"].Number_of_sessions == 0
    assert "" in offline and None not in offline


def test_usage_modes_on_a_partial_session(spark):
    from tallyrisk.functions.usage import lookup_usage, notebook_usage, offline_usage, serving_usage
    df = sessions_df(spark, [{"subscriber_id": "X", "cc_total_octets_bytes": 3 * 1048576,
                              "cc_input_octets_bytes": 1048576, "cc_output_octets_bytes": None}])
    r = df.select(serving_usage().alias("s"), lookup_usage().alias("l"), offline_usage().alias("o"),
                  notebook_usage().alias("n")).first()
    assert (r.s, r.l, r.o, r.n) == (3.0, 1.0, 1.0, None)


def test_legacy_rows_profile_to_zero_usage(spark):
    rows = [{"subscriber_id": f"SUB_LEGACY_{i}", "record_opening_time": T0} for i in range(7)]
    scored = score_rules(profile_payload(serving_profiles(sessions_df(spark, rows))), SHIPPED_RULES).collect()
    assert len(scored) == 7
    for r in scored:
        assert r.total_usage_mb == 0.0 and r.Number_of_sessions == 1 and list(r.triggered_rules) == []


def test_dedupe_keeps_smallest_id_and_treats_nulls_equal(spark):
    base = {"subscriber_id": "S", "record_opening_time": T0, "cc_input_octets_bytes": None}
    df = sessions_df(spark, [dict(base, record_id=5), dict(base, record_id=3), dict(base, record_id=9, ymd=1)])
    out = sorted(r.record_id for r in dedupe_sessions(df).collect())
    assert out == [3, 9]
    assert session_counts(df).first().sessions == 2


def test_training_profile_nulls(spark):
    df = sessions_df(spark, [
        {"subscriber_id": "N", "cc_input_octets_bytes": None, "cc_output_octets_bytes": 5},
        {"subscriber_id": "N", "cc_input_octets_bytes": None, "cc_output_octets_bytes": 7, "record_opening_time": T0},
    ])
    r = training_profiles(df).first()
    assert r.total_usage_mb == 0.0 and r.avg_usage_mb is None and r.max_usage_mb is None
    assert r.Number_of_sessions == 1
    assert r.total_upload_mb == pytest.approx(12 / 1048576)


def test_window_state_equals_filtered_profiles(spark):
    from tallyrisk.operators.profiles import profiles_from_partials, serving_partials_with_window, window_profiles
    rows = []
    for i in range(60):
        rows.append({"record_id": i, "subscriber_id": ["A", "B", "C", ""][i % 4],
                     "record_opening_time": None if i % 11 == 0 else T0 + dt.timedelta(hours=i),
                     "cc_input_octets_bytes": 40000 * i + 16384, "cc_output_octets_bytes": None if i % 5 else 7 * i})
    df = sessions_df(spark, rows)
    start, end = T0 + dt.timedelta(hours=10), T0 + dt.timedelta(hours=30)
    state = serving_partials_with_window(df, start, end)
    period = df.where(df.record_opening_time.between(start, end))
    assert sorted(map(tuple, window_profiles(state).collect())) == sorted(map(tuple, serving_profiles(period).collect()))
    whole = profiles_from_partials(state.select("subscriber_id", "dl_t", "ul_t", "us_t", "mx_t", "n"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, serving_profiles(df).collect()))
