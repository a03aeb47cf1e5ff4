WITH d AS (
  SELECT DISTINCT subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes,
         cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
  FROM usage_sessions
  WHERE record_opening_time BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-15 23:59:59.999999'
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
SELECT 'rule_01' AS rule, 'total_usage_mb' AS feature, 15 AS points, quantile_cont(CAST(total_usage_mb AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(total_usage_mb AS DOUBLE), 0.75) - quantile_cont(CAST(total_usage_mb AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_02' AS rule, 'total_download_mb' AS feature, 15 AS points, quantile_cont(CAST(total_download_mb AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(total_download_mb AS DOUBLE), 0.75) - quantile_cont(CAST(total_download_mb AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_03' AS rule, 'total_upload_mb' AS feature, 10 AS points, quantile_cont(CAST(total_upload_mb AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(total_upload_mb AS DOUBLE), 0.75) - quantile_cont(CAST(total_upload_mb AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_04' AS rule, 'avg_usage_mb' AS feature, 10 AS points, quantile_cont(CAST(avg_usage_mb AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(avg_usage_mb AS DOUBLE), 0.75) - quantile_cont(CAST(avg_usage_mb AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_05' AS rule, 'max_usage_mb' AS feature, 10 AS points, quantile_cont(CAST(max_usage_mb AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(max_usage_mb AS DOUBLE), 0.75) - quantile_cont(CAST(max_usage_mb AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_06' AS rule, 'Number_of_sessions' AS feature, 10 AS points, quantile_cont(CAST(Number_of_sessions AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(Number_of_sessions AS DOUBLE), 0.75) - quantile_cont(CAST(Number_of_sessions AS DOUBLE), 0.25)) AS upper_limit FROM tp
UNION ALL
SELECT 'rule_07' AS rule, 'upload_ratio' AS feature, 10 AS points, quantile_cont(CAST(upload_ratio AS DOUBLE), 0.75) + 1.5 * (quantile_cont(CAST(upload_ratio AS DOUBLE), 0.75) - quantile_cont(CAST(upload_ratio AS DOUBLE), 0.25)) AS upper_limit FROM tp
),
s AS (
  SELECT subscriber_id,
         CAST(printf('%.4f', coalesce(cc_input_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS dl,
         CAST(printf('%.4f', coalesce(cc_output_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS ul,
         CAST(printf('%.4f', greatest(coalesce(cc_total_octets_bytes, 0),
              coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) / 1048576.0) AS DECIMAL(38, 4)) AS us
  FROM usage_sessions
  WHERE subscriber_id IS NOT NULL AND subscriber_id <> '' AND record_opening_time BETWEEN TIMESTAMP '2026-03-16 00:00:00' AND TIMESTAMP '2026-03-29 23:59:59.999999'
),
sp AS (
SELECT subscriber_id,
       CAST(sum(dl) AS DOUBLE) AS total_download_mb,
       CAST(sum(ul) AS DOUBLE) AS total_upload_mb,
       CAST(sum(us) AS DOUBLE) AS total_usage_mb,
       CAST(printf('%.4f', CAST(sum(us) AS DOUBLE) / count(*)) AS DOUBLE) + 0.0 AS avg_usage_mb,
       CAST(max(us) AS DOUBLE) AS max_usage_mb,
       count(*) AS Number_of_sessions
FROM s
GROUP BY subscriber_id
),
v AS (
  SELECT subscriber_id, f, val FROM (
    SELECT subscriber_id, total_download_mb, total_upload_mb, total_usage_mb, avg_usage_mb, max_usage_mb,
           CAST(Number_of_sessions AS DOUBLE) AS Number_of_sessions, total_upload_mb / (total_download_mb + 1.0) AS upload_ratio
    FROM sp
  ) UNPIVOT (val FOR f IN (total_download_mb, total_upload_mb, total_usage_mb, avg_usage_mb, max_usage_mb,
                           Number_of_sessions, upload_ratio))
), pr AS (
  SELECT sp.subscriber_id, lim.rule, lim.points, coalesce(v.val, 0.0) > lim.upper_limit AS fired
  FROM sp CROSS JOIN lim LEFT JOIN v ON v.subscriber_id = sp.subscriber_id AND v.f = lim.feature
)
SELECT subscriber_id,
       CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS INTEGER) AS points,
       CAST(printf('%.4f', least(CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS DOUBLE) / 100.0, 1.0)) AS DOUBLE) + 0.0 AS rule_score,
       coalesce(list(rule ORDER BY rule) FILTER (WHERE fired), CAST([] AS VARCHAR[])) AS triggered_rules
FROM pr GROUP BY subscriber_id
