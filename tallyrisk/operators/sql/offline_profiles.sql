SELECT subscriber_id,
       CAST(sum(coalesce(cc_input_octets_bytes, 0)) AS DOUBLE) / 1048576.0 AS total_download_mb,
       CAST(sum(coalesce(cc_output_octets_bytes, 0)) AS DOUBLE) / 1048576.0 AS total_upload_mb,
       CAST(sum(coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) AS DOUBLE) / 1048576.0 AS total_usage_mb,
       (CAST(sum(coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) AS DOUBLE) / 1048576.0) / count(*) AS avg_usage_mb,
       CAST(max(coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) AS DOUBLE) / 1048576.0 AS max_usage_mb,
       count(record_opening_time) AS Number_of_sessions
FROM usage_sessions
WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id
