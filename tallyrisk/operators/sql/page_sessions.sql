WITH d AS (
  SELECT record_id, any_value(subscriber_id) AS subscriber_id, any_value(record_opening_time) AS record_opening_time,
         any_value(cc_total_octets_bytes) AS cc_total_octets_bytes, any_value(cc_input_octets_bytes) AS cc_input_octets_bytes,
         any_value(cc_output_octets_bytes) AS cc_output_octets_bytes
  FROM usage_sessions
  GROUP BY record_id
)
SELECT row_number() OVER (ORDER BY record_id) AS rank, record_id, subscriber_id, record_opening_time,
       cc_total_octets_bytes, cc_input_octets_bytes, cc_output_octets_bytes
FROM d
