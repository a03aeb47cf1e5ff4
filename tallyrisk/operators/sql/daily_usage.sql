WITH d AS (
  SELECT DISTINCT subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes,
         cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
  FROM usage_sessions
)
SELECT subscriber_id, load_date,
       coalesce(CAST(sum(cc_input_octets_bytes + cc_output_octets_bytes) AS DOUBLE) / 1048576.0, 0.0) AS total_usage_mb
FROM d
WHERE subscriber_id IS NOT NULL AND load_date IS NOT NULL
GROUP BY subscriber_id, load_date
