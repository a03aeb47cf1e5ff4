WITH f AS (
  SELECT subscriber_id, count(*) AS runs FROM prediction_log WHERE label = 1 GROUP BY subscriber_id
)
SELECT f.subscriber_id, f.runs, s.total_download_mb, s.total_upload_mb, s.total_usage_mb, s.avg_usage_mb,
       s.max_usage_mb, s.Number_of_sessions
FROM f LEFT JOIN profile_store s ON s.subscriber_id = f.subscriber_id
