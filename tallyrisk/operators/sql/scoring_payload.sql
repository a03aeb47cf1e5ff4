WITH p AS (
  SELECT record_id, subscriber_id, record_opening_time, mac_address,
         CAST(printf('%.4f', coalesce(cc_input_octets_bytes, 0) / 1048576.0) AS DOUBLE) + 0.0 AS dl,
         CAST(printf('%.4f', coalesce(cc_output_octets_bytes, 0) / 1048576.0) AS DOUBLE) + 0.0 AS ul,
         cc_total_octets_bytes IS NOT NULL OR cc_input_octets_bytes IS NOT NULL OR cc_output_octets_bytes IS NOT NULL AS any_counter,
         CAST(printf('%.4f', greatest(coalesce(cc_total_octets_bytes, 0),
              coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) / 1048576.0) AS DOUBLE) + 0.0 AS us
  FROM usage_sessions
  WHERE subscriber_id IS NOT NULL
)
SELECT record_id, subscriber_id, dl AS total_download_mb, ul AS total_upload_mb,
       CASE WHEN any_counter THEN us ELSE dl + ul END AS total_usage_mb,
       CASE WHEN any_counter THEN us ELSE dl + ul END AS usage_mb,
       CASE WHEN any_counter THEN us ELSE dl + ul END AS avg_usage_mb,
       CASE WHEN any_counter THEN us ELSE dl + ul END AS max_usage_mb,
       CAST(1 AS BIGINT) AS Number_of_sessions,
       CAST(coalesce(hour(record_opening_time), 0) AS INTEGER) AS login_hour,
       CASE WHEN mac_address IS NULL OR mac_address = '' THEN subscriber_id ELSE mac_address END AS mac_address
FROM p
