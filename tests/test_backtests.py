from pyspark.sql import functions as F

from tallyrisk.operators import lookups
from tallyrisk.operators.backtests import evaluate_rule_sets, rule_firings
from tallyrisk.operators.rules import Rule, RuleSet
from tallyrisk.sources.schemas import PREDICTION_LOG, TRAINING_ROWS


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_rule_sets_on_hand_worked_rows(spark):
    """Scores 0.5, 1, 0 for fraud and 0.5, 0 for others: of 6 pairs 3 are won and 2 tied."""
    rows = table(spark, TRAINING_ROWS, [
        {"row_id": 1, "label": 1, "total_usage_mb": 11.0}, {"row_id": 2, "label": 1, "total_usage_mb": 11.0, "total_upload_mb": 3.0},
        {"row_id": 3, "label": 1, "total_usage_mb": float("nan")}, {"row_id": 4, "label": 0, "total_upload_mb": 3.0},
        {"row_id": 5, "label": 0, "total_usage_mb": 10.0, "total_download_mb": -1.0, "total_upload_mb": 9.0}])
    two = RuleSet("two", (Rule("a", "total_usage_mb", 10.0, 10, False), Rule("b", "upload_ratio", 2.0, 10, False)), 20.0)
    never = RuleSet("never", (Rule("a", "no_such_feature", 0.0, 10, False),), 10.0)
    got = {r.rule_set: tuple(r)[1:] for r in evaluate_rule_sets(rows, [two, never]).collect()}
    assert got == {"two": (3, 2, 2 / 3, 2 / 3, 4 / 6), "never": (0, 0, 0.0, 0.0, 0.5)}
    assert {tuple(r) for r in rule_firings(rows, [two, never]).collect()} == {
        ("two", "a", 2, 1.0), ("two", "b", 2, 0.5), ("never", "a", 0, 0.0)}
    assert evaluate_rule_sets(rows.where("label = 1"), [two]).first().roc_auc is None


def test_a_busy_subscribers_changes_span_stretches(spark, monkeypatch):
    monkeypatch.setattr(lookups, "STRETCH", 7)
    decisions = ["ALLOW", "BLOCK", "BLOCK", None, "ALLOW", "REVIEW"]
    rows = [{"prediction_id": i, "subscriber_id": "GW" if i % 5 else f"S{i % 3}", "decision": decisions[i * 7 % 11 % 6]}
            for i in range(200)] + [{"prediction_id": 500 + i, "subscriber_id": "UNKNOWN", "decision": d}
                                    for i, d in enumerate(decisions)]
    log = table(spark, PREDICTION_LOG, rows).withColumn(
        "created_at", F.timestamp_seconds(F.col("prediction_id") % 40).cast("timestamp_ntz"))
    want, last = set(), {}
    for r in sorted(rows, key=lambda r: (r["prediction_id"] % 40, r["prediction_id"])):
        key, decision = r["subscriber_id"], r["decision"]
        if key != "UNKNOWN" and decision:
            if last.get(key, decision) != decision:
                want.add((r["prediction_id"], key, last[key], decision))
            last[key] = decision
    assert len(want) > 50 and {tuple(r)[:4] for r in lookups.decision_changes(log).collect()} == want
