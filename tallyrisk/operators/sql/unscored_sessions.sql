SELECT s.record_id, s.subscriber_id
FROM usage_sessions s
WHERE NOT EXISTS (
  SELECT 1 FROM prediction_log p
  WHERE regexp_matches(p.document_id, '^[0-9]+$') AND TRY_CAST(p.document_id AS BIGINT) = s.record_id
)
