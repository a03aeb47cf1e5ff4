SELECT row_id,
       CASE WHEN avg_usage_mb = 0.0 OR avg_usage_mb IS NULL OR usage_mb IS NULL THEN 0.0 ELSE usage_mb / avg_usage_mb END AS usage_ratio,
       CASE WHEN login_hour = 23 OR (login_hour >= 0 AND login_hour <= 5) THEN 1 ELSE 0 END AS is_odd_hour
FROM training_rows
