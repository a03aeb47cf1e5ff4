WITH f AS (
  SELECT unnest(triggered_rules) AS rule, coalesce(is_fraud, false) AS fr FROM prediction_log
), b AS (
  SELECT rule, count(*) AS total,
         coalesce(CAST(printf('%.2f', CAST(count_if(fr) AS DOUBLE) / count(*) * 100.0) AS DOUBLE) + 0.0, 0.0) AS fraud_percentage
  FROM f GROUP BY rule
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, rule) AS INTEGER) AS rank, rule, replace(rule, '_', ' ') AS label,
       total, fraud_percentage
FROM b
ORDER BY total DESC, rule
LIMIT 10
