SELECT prediction_id, subscriber_id,
       CASE WHEN coalesce(is_fraud, false) THEN 'FRAUD' ELSE 'NOT FRAUD' END AS status,
       decision,
       printf('%.4f', coalesce(rule_score, 0.0)) AS rule_score_text,
       printf('%.4f', coalesce(ml_score, fraud_score, 0.0)) AS ml_score_text,
       printf('%.4f', coalesce(final_score, 0.0)) AS final_score_text,
       CASE WHEN len(coalesce(triggered_rules, CAST([] AS VARCHAR[]))) > 0
            THEN array_to_string(triggered_rules, ', ') ELSE 'None' END AS rules_text,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text
FROM prediction_log
