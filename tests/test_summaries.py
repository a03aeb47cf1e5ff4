import datetime as dt

from tallyrisk.operators.summaries import (batch_summary, period_summary, prediction_records, report_rows,
                                           rule_breakdown, stored_stats)
from tallyrisk.sources.schemas import PREDICTION_LOG

T = dt.datetime(2026, 3, 5, 12, 0, 0)


def log_df(spark, rows):
    names = [f.name for f in PREDICTION_LOG.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PREDICTION_LOG)


def test_batch_summary_example_and_empty(spark):
    rows = [
        {"prediction_id": 1, "subscriber_id": "SUB-1", "is_fraud": False, "rule_score": 0.2, "ml_score": 0.4,
         "fraud_score": 0.0, "final_score": 0.3, "decision": "ALLOW", "created_at": T},
        {"prediction_id": 2, "subscriber_id": "SUB-2", "is_fraud": True, "rule_score": 0.8, "ml_score": 0.9,
         "fraud_score": 0.0, "final_score": 0.85, "decision": "BLOCK", "created_at": T},
        {"prediction_id": 3, "subscriber_id": "SUB-3", "is_fraud": True, "rule_score": 0.5, "ml_score": 0.6,
         "fraud_score": 0.0, "final_score": 0.55, "decision": "REVIEW", "created_at": T},
    ]
    s = batch_summary(log_df(spark, rows)).first()
    assert (s.total_records, s.fraud_count, s.not_fraud_count) == (3, 2, 1)
    assert (s.average_rule_score, s.average_ml_score, s.average_final_score) == (0.5, 0.6333, 0.5667)
    e = batch_summary(log_df(spark, [])).first()
    assert tuple(e) == (0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)


def test_period_summary_counts_latest_run_and_empty(spark):
    later = T + dt.timedelta(hours=3)
    rows = [
        {"prediction_id": 1, "subscriber_id": "a", "is_fraud": True, "created_at": T},
        {"prediction_id": 2, "subscriber_id": "b", "is_fraud": None, "created_at": later,
         "period_start": T, "period_end": later},
        {"prediction_id": 3, "subscriber_id": "c", "is_fraud": True, "created_at": later},
    ]
    s = period_summary(log_df(spark, rows)).first()
    assert (s.total_records, s.fraud_count, s.normal_count, s.fraud_percentage) == (2, 1, 1, 50.0)
    assert s.start_time == T and s.end_time == later
    e = period_summary(log_df(spark, [])).first()
    assert (e.total_records, e.fraud_percentage, e.normal_percentage) == (0, 0.0, 0.0)


def test_rule_breakdown_counts_repeated_names_and_skips_nulls(spark):
    rows = [
        {"prediction_id": 1, "is_fraud": True, "triggered_rules": ["rule_01", "rule_01"], "created_at": T},
        {"prediction_id": 2, "is_fraud": None, "triggered_rules": ["rule_01"], "created_at": T},
        {"prediction_id": 3, "is_fraud": False, "triggered_rules": None, "created_at": T},
    ]
    out = {r.rule: r for r in rule_breakdown(log_df(spark, rows)).collect()}
    assert out["rule_01"].total == 3 and out["rule_01"].fraud_count == 2 and out["rule_01"].fraud_percentage == 66.67
    assert rule_breakdown(log_df(spark, [])).count() == 0


def test_stored_stats_by_label_and_records(spark):
    rows = [{"prediction_id": i, "label": lab, "created_at": T + dt.timedelta(minutes=i)}
            for i, lab in enumerate([1, 0, None, 1])]
    out = stored_stats(log_df(spark, rows))
    s = out["summary"].first()
    assert (s.total_records, s.fraud_count, s.normal_count, s.fraud_percentage) == (4, 2, 2, 50.0)
    assert [r.prediction_id for r in out["records"].collect()] == [3, 2, 1, 0]


def test_records_defaults_and_report_text(spark):
    rows = [{"prediction_id": 1, "subscriber_id": None, "is_fraud": None, "label": None, "decision": None,
             "ml_score": None, "fraud_score": 0.12345, "triggered_rules": [], "created_at": T}]
    r = prediction_records(log_df(spark, rows)).first()
    assert r.subscriber_id == "UNKNOWN" and r.is_fraud and r.decision == "ALLOW" and r.ml_score == 0.12345
    t = report_rows(log_df(spark, rows)).first()
    assert t.status == "NOT FRAUD" and t.rules_text == "None"
    assert t.ml_score_text == f"{round(0.12345, 4):.4f}"
    assert t.rule_score_text == "0.0000" and t.created_text == "2026-03-05 12:00:00"
