WITH p AS (
  SELECT subscriber_id, coalesce(total_download_mb, 0.0) AS dl, coalesce(total_upload_mb, 0.0) AS ul,
         coalesce(total_usage_mb, coalesce(total_download_mb, 0.0) + coalesce(total_upload_mb, 0.0)) AS tot,
         avg_usage_mb, max_usage_mb, Number_of_sessions
  FROM profile_store
)
SELECT subscriber_id,
       [dl, ul, tot, coalesce(avg_usage_mb, tot), coalesce(max_usage_mb, tot), CAST(coalesce(Number_of_sessions, 1) AS DOUBLE)] AS features
FROM p
