WITH s AS (
  SELECT subscriber_id,
         CAST(printf('%.4f', coalesce(cc_input_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS dl,
         CAST(printf('%.4f', coalesce(cc_output_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS ul,
         CAST(printf('%.4f', greatest(coalesce(cc_total_octets_bytes, 0),
              coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) / 1048576.0) AS DECIMAL(38, 4)) AS us
  FROM usage_sessions
  WHERE subscriber_id IS NOT NULL AND subscriber_id <> '' AND record_opening_time BETWEEN TIMESTAMP '2026-03-09 00:00:00' AND TIMESTAMP '2026-03-15 23:59:59.999999'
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
    SELECT subscriber_id, total_download_mb, total_upload_mb, total_usage_mb, total_usage_mb AS usage_mb,
           avg_usage_mb, max_usage_mb, CAST(Number_of_sessions AS DOUBLE) AS Number_of_sessions, 0.0 AS login_hour,
           total_upload_mb / (total_download_mb + 1.0) AS upload_ratio
    FROM sp
  ) UNPIVOT (val FOR f IN (total_download_mb, total_upload_mb, total_usage_mb, usage_mb, avg_usage_mb, max_usage_mb,
                           Number_of_sessions, login_hour, upload_ratio))
), r AS (
  SELECT * FROM scoring_rules WHERE rule_set = 'baseline'
), pr AS (
  SELECT sp.subscriber_id, r.rule, r.points, r.hard_block, r.max_raw_score,
         coalesce(v.val, 0.0) > r.upper_limit AS fired
  FROM sp CROSS JOIN r LEFT JOIN v ON v.subscriber_id = sp.subscriber_id AND v.f = r.feature
), sc AS (
  SELECT subscriber_id,
         CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS INTEGER) AS points,
         CAST(printf('%.4f', least(CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS DOUBLE) / max_raw_score, 1.0)) AS DOUBLE) + 0.0 AS rule_score,
         coalesce(list(rule ORDER BY rule) FILTER (WHERE fired), CAST([] AS VARCHAR[])) AS triggered_rules,
         coalesce(bool_or(fired AND hard_block), false) AS hard_block
  FROM pr GROUP BY subscriber_id, max_raw_score
)
SELECT sp.subscriber_id, sp.total_usage_mb, sp.Number_of_sessions,
       sp.total_upload_mb / (sp.total_download_mb + 1.0) AS upload_ratio,
       sc.points, sc.rule_score, sc.triggered_rules, sc.hard_block
FROM sp JOIN sc ON sc.subscriber_id = sp.subscriber_id
WHERE len(sc.triggered_rules) > 0
