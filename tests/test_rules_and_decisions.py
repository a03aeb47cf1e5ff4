from pyspark.sql import functions as F

from tallyrisk.operators.ensemble import decision, ensemble_decision, final_raw, final_score
from tallyrisk.operators.rules import SHIPPED_RULES, Rule, RuleSet, profile_payload, score_rule_sets, score_rules

PROFILE_SCHEMA = ("subscriber_id string, total_download_mb double, total_upload_mb double, total_usage_mb double, "
                  "avg_usage_mb double, max_usage_mb double, Number_of_sessions long")


def score(spark, rows, rule_set=SHIPPED_RULES):
    df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    return {r.subscriber_id: r for r in score_rules(profile_payload(df), rule_set).collect()}


def test_limit_is_exclusive_and_sessions_rule(spark):
    out = score(spark, [
        ("AT_LIMIT", 0.0, 0.0, 575.610489, 1.0, 1.0, 1),
        ("S14", 0.0, 0.0, 1.0, 1.0, 1.0, 14),
        ("S15", 0.0, 0.0, 1.0, 1.0, 1.0, 15),
    ])
    assert list(out["AT_LIMIT"].triggered_rules) == []
    assert list(out["S14"].triggered_rules) == []
    assert list(out["S15"].triggered_rules) == ["rule_06"]


def test_all_rules_fired_cap_at_100_of_115(spark):
    out = score(spark, [("ALL", 1000.0, 6000.0, 7000.0, 500.0, 600.0, 20)])
    r = out["ALL"]
    assert list(r.triggered_rules) == [f"rule_0{i}" for i in range(1, 8)]
    assert r.points == 100 and r.rule_score == 0.8696


def test_null_fields_fall_back_and_unknown_features_are_zero(spark):
    rs = RuleSet("x", (Rule("rule_a", "failed_payments_7d", -1.0, 5), Rule("rule_b", "avg_usage_mb", 9.0, 5,
                                                                            True)), 10.0)
    out = score(spark, [("NULLS", None, None, 10.0, None, None, None)], rs)
    r = out["NULLS"]
    assert r.p_avg == 10.0 and r.p_sessions == 1
    assert list(r.triggered_rules) == ["rule_a", "rule_b"] and r.hard_block and r.rule_score == 1.0


def test_rule_sets_in_one_pass(spark):
    df = spark.createDataFrame([("P", 1.0, 1.0, 2.0, 2.0, 2.0, 1)], PROFILE_SCHEMA)
    sets = [SHIPPED_RULES, RuleSet("low", (Rule("rule_01", "total_usage_mb", 1.0, 50),), 100.0)]
    out = {r.rule_set: r for r in score_rule_sets(profile_payload(df), sets).collect()}
    assert out["shipped"].points == 0 and out["low"].rule_score == 0.5


def test_decision_edges(spark):
    df = spark.createDataFrame([(0.0, 0.75, False), (0.45, 0.45, False), (0.75, 0.75, False), (0.0, 0.0, True)],
                               "rule double, ml double, hb boolean")
    fin = final_raw(F.col("rule"), F.col("ml"))
    rows = df.select(final_score(fin, F.col("hb")).alias("s"), decision(fin, F.col("hb")).alias("d")).collect()
    assert [(r.s, r.d) for r in rows] == [(0.45, "ALLOW"), (0.45, "REVIEW"), (0.75, "BLOCK"), (1.0, "BLOCK")]


def test_ensemble_on_logged_rows_falls_back_to_fraud_score(spark):
    df = spark.createDataFrame([(1, 0.5, None, 0.9), (2, 0.5, None, None)],
                               "prediction_id long, rule_score double, ml_score double, fraud_score double")
    out = {r.prediction_id: r for r in ensemble_decision(df).collect()}
    assert out[1].final_score == 0.74 and out[1].decision == "REVIEW" and out[1].is_fraud
    assert out[2].final_score == 0.2 and out[2].decision == "ALLOW" and not out[2].is_fraud
