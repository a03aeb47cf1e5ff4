WITH r AS (
  SELECT subscriber_id,
         list_filter([
           CASE WHEN subscriber_id IS NULL THEN 'subscriber_id missing' END,
           CASE WHEN total_download_mb < 0 THEN 'total_download_mb negative' END,
           CASE WHEN total_upload_mb < 0 THEN 'total_upload_mb negative' END,
           CASE WHEN total_usage_mb < 0 THEN 'total_usage_mb negative' END,
           CASE WHEN avg_usage_mb < 0 THEN 'avg_usage_mb negative' END,
           CASE WHEN max_usage_mb < 0 THEN 'max_usage_mb negative' END,
           CASE WHEN Number_of_sessions < 0 THEN 'Number_of_sessions negative' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM profile_store
)
SELECT subscriber_id, reasons FROM r WHERE len(reasons) > 0
