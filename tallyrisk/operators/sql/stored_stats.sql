WITH a AS (SELECT count(*) AS t, count_if(label = 1) AS f FROM prediction_log)
SELECT t AS total_records, f AS fraud_count, t - f AS normal_count,
       coalesce(CAST(printf('%.2f', CAST(f AS DOUBLE) / t * 100.0) AS DOUBLE) + 0.0, 0.0) AS fraud_percentage,
       coalesce(CAST(printf('%.2f', CAST(t - f AS DOUBLE) / t * 100.0) AS DOUBLE) + 0.0, 0.0) AS normal_percentage
FROM a
