SELECT subscriber_id, coalesce(total_upload_mb, 0.0) / (coalesce(total_download_mb, 0.0) + 1.0) AS upload_ratio
FROM profile_store
