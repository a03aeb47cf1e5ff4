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
),
fl AS (
SELECT tp.subscriber_id,
       CAST(coalesce(tp.total_usage_mb > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'total_usage_mb'), false) AS INTEGER) AS flag_total_usage_mb,
       CAST(coalesce(tp.total_download_mb > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'total_download_mb'), false) AS INTEGER) AS flag_total_download_mb,
       CAST(coalesce(tp.total_upload_mb > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'total_upload_mb'), false) AS INTEGER) AS flag_total_upload_mb,
       CAST(coalesce(tp.avg_usage_mb > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'avg_usage_mb'), false) AS INTEGER) AS flag_avg_usage_mb,
       CAST(coalesce(tp.max_usage_mb > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'max_usage_mb'), false) AS INTEGER) AS flag_max_usage_mb,
       CAST(coalesce(tp.Number_of_sessions > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'Number_of_sessions'), false) AS INTEGER) AS flag_Number_of_sessions,
       CAST(coalesce(tp.upload_ratio > (SELECT q3 + 1.5 * (q3 - q1) FROM lim WHERE feature = 'upload_ratio'), false) AS INTEGER) AS flag_upload_ratio
FROM tp
)
SELECT 'total_usage_mb' AS feature, CAST(sum(flag_total_usage_mb) AS BIGINT) AS flagged, CAST(sum(flag_total_usage_mb) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'total_download_mb' AS feature, CAST(sum(flag_total_download_mb) AS BIGINT) AS flagged, CAST(sum(flag_total_download_mb) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'total_upload_mb' AS feature, CAST(sum(flag_total_upload_mb) AS BIGINT) AS flagged, CAST(sum(flag_total_upload_mb) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'avg_usage_mb' AS feature, CAST(sum(flag_avg_usage_mb) AS BIGINT) AS flagged, CAST(sum(flag_avg_usage_mb) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'max_usage_mb' AS feature, CAST(sum(flag_max_usage_mb) AS BIGINT) AS flagged, CAST(sum(flag_max_usage_mb) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'Number_of_sessions' AS feature, CAST(sum(flag_Number_of_sessions) AS BIGINT) AS flagged, CAST(sum(flag_Number_of_sessions) AS DOUBLE) / count(*) AS share FROM fl
UNION ALL
SELECT 'upload_ratio' AS feature, CAST(sum(flag_upload_ratio) AS BIGINT) AS flagged, CAST(sum(flag_upload_ratio) AS DOUBLE) / count(*) AS share FROM fl
