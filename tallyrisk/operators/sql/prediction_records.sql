SELECT prediction_id,
       coalesce(subscriber_id, 'UNKNOWN') AS subscriber_id,
       coalesce(is_fraud, coalesce(label = 1, false) OR coalesce(decision <> 'ALLOW', true)) AS is_fraud,
       CAST(coalesce(label, 0) AS INTEGER) AS label,
       coalesce(decision, 'ALLOW') AS decision,
       coalesce(final_score, 0.0) AS final_score,
       coalesce(rule_score, 0.0) AS rule_score,
       coalesce(fraud_score, 0.0) AS fraud_score,
       coalesce(ml_score, fraud_score, 0.0) AS ml_score,
       coalesce(raw_score, 0.0) AS raw_score,
       coalesce(triggered_rules, CAST([] AS VARCHAR[])) AS triggered_rules,
       created_at
FROM prediction_log
