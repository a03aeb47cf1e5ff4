WITH p AS (
  SELECT subscriber_id,
         coalesce(total_download_mb, 0.0) AS dl,
         coalesce(total_upload_mb, 0.0) AS ul,
         coalesce(total_usage_mb, coalesce(total_download_mb, 0.0) + coalesce(total_upload_mb, 0.0)) AS tot,
         avg_usage_mb, max_usage_mb, Number_of_sessions
  FROM profile_store
), v AS (
  SELECT subscriber_id, f, val FROM (
    SELECT subscriber_id,
           dl AS total_download_mb, ul AS total_upload_mb, tot AS total_usage_mb, tot AS usage_mb,
           coalesce(avg_usage_mb, tot) AS avg_usage_mb, coalesce(max_usage_mb, tot) AS max_usage_mb,
           CAST(coalesce(Number_of_sessions, 1) AS DOUBLE) AS Number_of_sessions, 0.0 AS login_hour,
           ul / (dl + 1.0) AS upload_ratio
    FROM p
  ) UNPIVOT (val FOR f IN (total_download_mb, total_upload_mb, total_usage_mb, usage_mb, avg_usage_mb, max_usage_mb,
                           Number_of_sessions, login_hour, upload_ratio))
), r AS (
  SELECT * FROM scoring_rules
), pr AS (
  SELECT p.subscriber_id, r.rule_set, r.rule, r.points, r.hard_block, r.max_raw_score,
         coalesce(v.val, 0.0) > r.upper_limit AS fired
  FROM p CROSS JOIN r LEFT JOIN v ON v.subscriber_id = p.subscriber_id AND v.f = r.feature
)
SELECT subscriber_id, rule_set,
       CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS INTEGER) AS points,
       CAST(printf('%.4f', least(CAST(coalesce(sum(points) FILTER (WHERE fired), 0) AS DOUBLE) / max_raw_score, 1.0)) AS DOUBLE) + 0.0 AS rule_score,
       coalesce(list(rule ORDER BY rule) FILTER (WHERE fired), CAST([] AS VARCHAR[])) AS triggered_rules,
       coalesce(bool_or(fired AND hard_block), false) AS hard_block
FROM pr
GROUP BY subscriber_id, rule_set, max_raw_score
