WITH f AS (
  SELECT unnest(triggered_rules) AS rule, coalesce(is_fraud, false) AS fr FROM prediction_log
)
SELECT rule, count(*) AS total, count_if(fr) AS fraud_count,
       coalesce(CAST(printf('%.2f', CAST(count_if(fr) AS DOUBLE) / count(*) * 100.0) AS DOUBLE) + 0.0, 0.0) AS fraud_percentage
FROM f
GROUP BY rule
