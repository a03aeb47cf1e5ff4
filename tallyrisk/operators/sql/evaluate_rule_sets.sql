WITH t AS (
  SELECT row_id, label, CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE v END AS v, f
  FROM (SELECT row_id, label, total_download_mb, total_upload_mb, total_usage_mb, avg_usage_mb, max_usage_mb, usage_mb,
               CAST(Number_of_sessions AS DOUBLE) AS Number_of_sessions, CAST(login_hour AS DOUBLE) AS login_hour,
               CAST(device_age_days AS DOUBLE) AS device_age_days, CAST(num_devices_30d AS DOUBLE) AS num_devices_30d,
               CAST(failed_payments_7d AS DOUBLE) AS failed_payments_7d, CAST(account_age_days AS DOUBLE) AS account_age_days,
               distance_from_usual_km
        FROM training_rows)
  UNPIVOT INCLUDE NULLS (v FOR f IN (total_download_mb, total_upload_mb, total_usage_mb, avg_usage_mb, max_usage_mb, usage_mb,
      Number_of_sessions, login_hour, device_age_days, num_devices_30d, failed_payments_7d, account_age_days,
      distance_from_usual_km))
), v AS (
  SELECT row_id, f, v FROM t
  UNION ALL
  SELECT row_id, 'upload_ratio',
         coalesce(sum(v) FILTER (WHERE f = 'total_upload_mb')
                  / nullif(sum(v) FILTER (WHERE f = 'total_download_mb') + 1, 0), 0)
  FROM t GROUP BY row_id
), s AS (
  SELECT w.row_id, w.label, r.rule_set, bool_or(coalesce(v.v, 0) > r.upper_limit) AS hit,
         least(coalesce(sum(r.points) FILTER (WHERE coalesce(v.v, 0) > r.upper_limit), 0) / max(r.max_raw_score), 1) AS score
  FROM training_rows w CROSS JOIN scoring_rules r LEFT JOIN v ON v.row_id = w.row_id AND v.f = r.feature
  GROUP BY ALL
), auc AS (  -- every pair of a fraud and a non-fraud row
  SELECT a.rule_set, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM s a JOIN s b ON a.rule_set = b.rule_set AND a.label = 1 AND b.label <> 1
  GROUP BY a.rule_set
)
SELECT s.rule_set, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND label = 1) AS fraud_flagged,
       coalesce(count(*) FILTER (WHERE hit AND label = 1) / nullif(count(*) FILTER (WHERE hit), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE hit AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall,
       any_value(roc_auc) AS roc_auc
FROM s LEFT JOIN auc USING (rule_set)
GROUP BY s.rule_set
