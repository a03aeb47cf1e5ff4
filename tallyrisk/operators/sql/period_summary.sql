WITH r AS (
  SELECT * FROM prediction_log WHERE created_at = (SELECT max(created_at) FROM prediction_log)
), a AS (
  SELECT min(period_start) AS start_time, max(period_end) AS end_time, count(*) AS total_records,
         count_if(coalesce(is_fraud, false)) AS fraud_count
  FROM r
)
SELECT start_time, end_time, total_records, fraud_count, total_records - fraud_count AS normal_count,
       coalesce(CAST(printf('%.2f', CAST(fraud_count AS DOUBLE) / total_records * 100.0) AS DOUBLE) + 0.0, 0.0) AS fraud_percentage,
       coalesce(CAST(printf('%.2f', CAST(total_records - fraud_count AS DOUBLE) / total_records * 100.0) AS DOUBLE) + 0.0, 0.0) AS normal_percentage
FROM a
