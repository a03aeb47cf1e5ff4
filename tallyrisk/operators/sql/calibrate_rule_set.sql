WITH d AS (
  SELECT DISTINCT subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes,
         cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
  FROM usage_sessions
), a AS (
  SELECT subscriber_id,
         sum(cc_input_octets_bytes) AS in_b,
         sum(cc_output_octets_bytes) AS out_b,
         sum(cc_input_octets_bytes + cc_output_octets_bytes) AS us_b,
         count(cc_input_octets_bytes + cc_output_octets_bytes) AS us_n,
         max(cc_input_octets_bytes + cc_output_octets_bytes) AS us_max,
         count(record_opening_time) AS n_open
  FROM d
  WHERE subscriber_id IS NOT NULL
  GROUP BY subscriber_id
),
tp AS (
SELECT subscriber_id,
       coalesce(CAST(in_b AS DOUBLE) / 1048576.0, 0.0) AS total_download_mb,
       coalesce(CAST(out_b AS DOUBLE) / 1048576.0, 0.0) AS total_upload_mb,
       coalesce(CAST(us_b AS DOUBLE) / 1048576.0, 0.0) AS total_usage_mb,
       CASE WHEN us_n > 0 THEN (CAST(us_b AS DOUBLE) / 1048576.0) / us_n END AS avg_usage_mb,
       CAST(us_max AS DOUBLE) / 1048576.0 AS max_usage_mb,
       n_open AS Number_of_sessions,
       coalesce(CAST(out_b AS DOUBLE) / 1048576.0, 0.0) / (coalesce(CAST(in_b AS DOUBLE) / 1048576.0, 0.0) + 1.0) AS upload_ratio
FROM a
),
lim AS (
SELECT 0 AS pos, 'total_usage_mb' AS feature, quantile_cont(CAST(total_usage_mb AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_usage_mb AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 1 AS pos, 'total_download_mb' AS feature, quantile_cont(CAST(total_download_mb AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_download_mb AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 2 AS pos, 'total_upload_mb' AS feature, quantile_cont(CAST(total_upload_mb AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_upload_mb AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 3 AS pos, 'avg_usage_mb' AS feature, quantile_cont(CAST(avg_usage_mb AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(avg_usage_mb AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 4 AS pos, 'max_usage_mb' AS feature, quantile_cont(CAST(max_usage_mb AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(max_usage_mb AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 5 AS pos, 'Number_of_sessions' AS feature, quantile_cont(CAST(Number_of_sessions AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Number_of_sessions AS DOUBLE), 0.75) AS q3 FROM tp
UNION ALL
SELECT 6 AS pos, 'upload_ratio' AS feature, quantile_cont(CAST(upload_ratio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(upload_ratio AS DOUBLE), 0.75) AS q3 FROM tp
)
SELECT printf('rule_%02d', pos + 1) AS rule, feature, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_limit,
       CAST(CASE pos WHEN 0 THEN 15 WHEN 1 THEN 15 WHEN 2 THEN 10 WHEN 3 THEN 10 WHEN 4 THEN 10 WHEN 5 THEN 10 WHEN 6 THEN 10 END AS INTEGER) AS points
FROM lim
