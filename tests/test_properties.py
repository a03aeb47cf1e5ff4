import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import sessions_df
from tallyrisk.operators.profiles import serving_profiles, training_profiles
from tallyrisk.operators.rules import SHIPPED_RULES, profile_payload, score_rules

T0 = dt.datetime(2026, 3, 5)

counter = st.one_of(st.none(), st.integers(min_value=-1000, max_value=3 * 10**9))
session = st.fixed_dictionaries({
    "subscriber_id": st.sampled_from(["A", "B", " a", "", None, "GW"]),
    "cc_total_octets_bytes": counter,
    "cc_input_octets_bytes": counter,
    "cc_output_octets_bytes": counter,
    "record_opening_time": st.one_of(st.none(), st.just(T0)),
})


@settings(max_examples=12, deadline=None)
@given(st.lists(session, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_profiles_ignore_order_and_partitioning(spark, rows, parts):
    df = sessions_df(spark, rows)
    shuffled = sessions_df(spark, list(reversed(rows))).repartition(parts)
    for build in (serving_profiles, training_profiles):
        a = sorted(map(tuple, build(df).collect()), key=repr)
        b = sorted(map(tuple, build(shuffled).collect()), key=repr)
        assert a == b
    scored = score_rules(profile_payload(serving_profiles(shuffled)), SHIPPED_RULES).collect()
    assert all(0.0 <= r.rule_score <= 1.0 for r in scored)
