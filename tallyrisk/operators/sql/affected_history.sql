WITH unscored AS (
  SELECT s.subscriber_id
  FROM usage_sessions s
  WHERE NOT EXISTS (
    SELECT 1 FROM prediction_log p
    WHERE regexp_matches(p.document_id, '^[0-9]+$') AND TRY_CAST(p.document_id AS BIGINT) = s.record_id
  )
), affected AS (
  SELECT DISTINCT subscriber_id FROM unscored WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''
)
SELECT record_id, subscriber_id, record_opening_time, cc_total_octets_bytes, cc_input_octets_bytes, cc_output_octets_bytes
FROM usage_sessions
WHERE subscriber_id IN (SELECT subscriber_id FROM affected)
