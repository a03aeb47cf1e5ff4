SELECT min(record_id) AS record_id, subscriber_id, record_opening_time, record_closing_time,
       cc_total_octets_bytes, cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
FROM usage_sessions
GROUP BY ALL
