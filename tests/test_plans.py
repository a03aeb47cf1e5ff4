"""The physical plans keep the shape the design relies on at scale."""
import contextlib
import io

from tallyrisk.operators.lookups import recent_sessions
from tallyrisk.operators.profiles import serving_profiles
from tallyrisk.plans import jobs
from tallyrisk.sources.tables import read_table


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_period_profiles_push_filters_prune_columns_and_shuffle_once(spark, data_dir):
    s = read_table(spark, f"{data_dir}/sf0.01", "usage_sessions")
    plan = plan_of(serving_profiles(jobs._in_period(s, jobs.DEFAULT_PERIOD)))
    assert "PushedFilters: [IsNotNull(record_opening_time), GreaterThanOrEqual(record_opening_time" in plan
    assert "mac_address" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_top_n_per_subscriber_limits_before_the_shuffle(spark, data_dir):
    s = read_table(spark, f"{data_dir}/sf0.01", "usage_sessions")
    plan = plan_of(recent_sessions(s, 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1
