WITH d AS (
  SELECT DISTINCT subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes,
         cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
  FROM usage_sessions
)
SELECT subscriber_id, count(*) AS sessions
FROM d
WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id
