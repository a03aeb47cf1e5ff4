WITH f AS (
  SELECT prediction_id,
         CAST(0.4 AS DOUBLE) * rule_score + CAST(0.6 AS DOUBLE) * coalesce(ml_score, fraud_score, 0.0) AS fin
  FROM prediction_log
)
SELECT prediction_id,
       CAST(printf('%.4f', fin) AS DOUBLE) + 0.0 AS final_score,
       CASE WHEN fin >= CAST(0.75 AS DOUBLE) THEN 'BLOCK' WHEN fin >= CAST(0.45 AS DOUBLE) THEN 'REVIEW' ELSE 'ALLOW' END AS decision,
       NOT (fin < CAST(0.45 AS DOUBLE)) AS is_fraud
FROM f
