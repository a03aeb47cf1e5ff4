WITH s AS (
  SELECT subscriber_id,
         CAST(printf('%.4f', coalesce(cc_input_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS dl,
         CAST(printf('%.4f', coalesce(cc_output_octets_bytes, 0) / 1048576.0) AS DECIMAL(38, 4)) AS ul,
         CAST(printf('%.4f', greatest(coalesce(cc_total_octets_bytes, 0),
              coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) / 1048576.0) AS DECIMAL(38, 4)) AS us
  FROM usage_sessions
  WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''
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
)
SELECT coalesce(sp.subscriber_id, ps.subscriber_id) AS subscriber_id,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.total_download_mb ELSE ps.total_download_mb END AS total_download_mb,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.total_upload_mb ELSE ps.total_upload_mb END AS total_upload_mb,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.total_usage_mb ELSE ps.total_usage_mb END AS total_usage_mb,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.avg_usage_mb ELSE ps.avg_usage_mb END AS avg_usage_mb,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.max_usage_mb ELSE ps.max_usage_mb END AS max_usage_mb,
       CASE WHEN sp.subscriber_id IS NOT NULL THEN sp.Number_of_sessions ELSE ps.Number_of_sessions END AS Number_of_sessions,
       ps.segment, ps.updated_at
FROM profile_store ps FULL OUTER JOIN sp ON sp.subscriber_id = ps.subscriber_id
