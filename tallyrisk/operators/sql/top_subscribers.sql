WITH t AS (
  SELECT subscriber_id, coalesce(CAST(sum(cc_input_octets_bytes + cc_output_octets_bytes) AS DOUBLE) / 1048576.0, 0.0) AS total_usage_mb
  FROM usage_sessions
  WHERE subscriber_id IS NOT NULL
  GROUP BY subscriber_id
)
SELECT CAST(row_number() OVER (ORDER BY total_usage_mb DESC, subscriber_id) AS INTEGER) AS rank, subscriber_id, total_usage_mb
FROM t
ORDER BY total_usage_mb DESC, subscriber_id
LIMIT 10
