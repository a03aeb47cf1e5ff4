WITH v AS (
  SELECT coalesce(is_fraud, label = 1, false) AS fraud,
         CAST(round(rule_score * 10000) AS BIGINT) AS rt,
         CAST(round((CASE WHEN coalesce(fraud_score, 0.0) = 0.0 THEN coalesce(ml_score, fraud_score, 0.0)
                          ELSE fraud_score END) * 10000) AS BIGINT) AS mt,
         CAST(round(final_score * 10000) AS BIGINT) AS ft
  FROM prediction_log
)
SELECT count(*) AS total_records,
       count_if(fraud) AS fraud_count,
       count(*) - count_if(fraud) AS normal_count,
       count(*) - count_if(fraud) AS not_fraud_count,
       coalesce(CAST(printf('%.4f', (sum(rt) / 10000.0) / count(*)) AS DOUBLE) + 0.0, 0.0) AS average_rule_score,
       coalesce(CAST(printf('%.4f', (sum(mt) / 10000.0) / count(*)) AS DOUBLE) + 0.0, 0.0) AS average_fraud_score,
       coalesce(CAST(printf('%.4f', (sum(mt) / 10000.0) / count(*)) AS DOUBLE) + 0.0, 0.0) AS average_ml_score,
       coalesce(CAST(printf('%.4f', (sum(ft) / 10000.0) / count(*)) AS DOUBLE) + 0.0, 0.0) AS average_final_score
FROM v
