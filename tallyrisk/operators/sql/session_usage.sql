SELECT record_id, subscriber_id,
       cc_input_octets_bytes / 1048576.0 AS download_mb,
       cc_output_octets_bytes / 1048576.0 AS upload_mb,
       CASE WHEN cc_total_octets_bytes IS NULL AND cc_input_octets_bytes IS NULL AND cc_output_octets_bytes IS NULL
            THEN 0.0
            ELSE CAST(printf('%.4f', greatest(coalesce(cc_total_octets_bytes, 0),
                 coalesce(cc_input_octets_bytes, 0) + coalesce(cc_output_octets_bytes, 0)) / 1048576.0) AS DOUBLE) + 0.0
       END AS usage_serving,
       CAST(printf('%.4f', coalesce(cc_input_octets_bytes, 0) / 1048576.0 + coalesce(cc_output_octets_bytes, 0) / 1048576.0) AS DOUBLE) + 0.0 AS usage_lookup,
       coalesce(cc_input_octets_bytes, 0) / 1048576.0 + coalesce(cc_output_octets_bytes, 0) / 1048576.0 AS usage_offline,
       cc_input_octets_bytes / 1048576.0 + cc_output_octets_bytes / 1048576.0 AS usage_notebook
FROM usage_sessions
