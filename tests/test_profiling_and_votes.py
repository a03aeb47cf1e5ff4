import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import sessions_df
from tallyrisk.operators import profiling
from tallyrisk.operators import rules as rl
from tallyrisk.operators.detectors.standardize import Scaler, fit_scaler, transform
from tallyrisk.plans import jobs


@pytest.fixture(scope="module")
def flags(spark):
    return spark.createDataFrame(
        [("a", 1, 0, 1, 1, 1), ("b", 0, 0, 0, 0, 1), ("c", 0, 1, None, 0, 0)],
        "subscriber_id string, iforest int, lof int, ocsvm int, elliptic int, dbscan int")


def test_null_counts_name_type_and_missing_values(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "n int, t string")
    assert [tuple(r) for r in profiling.null_counts(df).collect()] == [("n", "int", 1), ("t", "string", 2)]


def test_describe_columns_by_hand(spark):
    df = spark.createDataFrame([(4.0, None), (1.0, None), (None, None), (3.0, None), (2.0, None)],
                               "a double, b double")
    a, b = profiling.describe_columns(spark, df, ["a", "b"]).collect()
    assert (a.feature, a["count"], a["mean"], a.min, a.q25, a.q50, a.q75, a.max) == \
        ("a", 4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert math.isclose(a.stddev, math.sqrt(5 / 3))
    assert tuple(b) == ("b", 0, None, None, None, None, None, None, None)


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 7.0), (2.0, 4.0, 1.0, 7.0), (3.0, 6.0, 2.0, 7.0), (9.0, None, None, 7.0)],
                               "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.corr for r in
           profiling.feature_correlation(spark, df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert math.isclose(got["a", "b"], 1.0) and math.isclose(got["a", "c"], -0.5)
    assert got["c", "a"] == got["a", "c"] and got["a", "a"] == 1.0
    assert got["a", "d"] is None and got["d", "d"] is None


def test_approximate_fences_of_a_small_table(spark):
    df = spark.range(1, 101).select(F.col("id").cast("double").alias("v"), F.lit(None).cast("double").alias("w"))
    v, w = profiling.approx_iqr_limits(spark, df, ["v", "w"]).collect()
    assert tuple(v) == ("v", 25.0, 75.0, 50.0, 150.0)
    assert tuple(w) == ("w", None, None, None, None)


def test_rule_overlap_is_the_correlation_of_rule_flags(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    flagged = jobs.rule_flags_job(spark, base).toPandas()
    rows = jobs.rule_overlap_job(spark, base).collect()
    assert len(rows) == len(rl.CALIBRATION_FEATURES) ** 2
    for r in rows:
        a, b = flagged[f"flag_{r.feature_a}"], flagged[f"flag_{r.feature_b}"]
        if a.nunique() < 2 or b.nunique() < 2:
            assert r["corr"] is None
        else:
            assert math.isclose(r["corr"], np.corrcoef(a, b)[0, 1], abs_tol=1e-9)


def test_standardize_uses_population_deviation_and_one_for_constants(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "x array<double>")
    scaler = fit_scaler(df, features=["a", "b"])
    assert (scaler.means, scaler.stds) == ((2.0, 5.0), (1.0, 1.0))
    assert Scaler.from_frame(scaler.to_frame(spark)) == scaler
    assert sorted(r.z for r in transform(df, scaler).collect()) == [[-1.0, 0.0], [1.0, 0.0]]


def test_vote_rule_fires_from_three_detectors(spark):
    rule = rl.Rule(rl.VOTE_RULE_NAME, "detector_votes", rl.VOTE_RULE_MINIMUM - 0.5, rl.VOTE_RULE_POINTS)
    df = spark.createDataFrame([("two", 2), ("three", 3), ("none", None)], "subscriber_id string, detector_votes int")
    got = {r.subscriber_id: (r.points, r.rule_score, r.triggered_rules)
           for r in rl.score_rules(df, rl.RuleSet("votes", (rule,), 100.0)).collect()}
    assert got == {"two": (0, 0.0, []), "three": (20, 0.2, [rl.VOTE_RULE_NAME]), "none": (0, 0.0, [])}


def test_payload_of_a_session_with_input_bytes_only(spark, scratch_dir):
    opened = dt.datetime(2026, 5, 16, 11, 0, 0)
    sessions_df(spark, [{"subscriber_id": "S1", "record_opening_time": opened,
                         "record_closing_time": dt.datetime(2026, 5, 16, 10, 0, 0), "cc_total_octets_bytes": 0,
                         "cc_input_octets_bytes": 8094, "cc_output_octets_bytes": 0}]
                ).write.parquet(f"{scratch_dir}/usage_sessions.parquet")
    (r,) = jobs.scoring_payload_job(spark, scratch_dir).collect()
    assert (r.subscriber_id, r.mac_address) == ("S1", "S1")
    assert (r.usage_mb, r.avg_usage_mb, r.login_hour, r.Number_of_sessions) == (0.0077, 0.0077, 11, 1)
