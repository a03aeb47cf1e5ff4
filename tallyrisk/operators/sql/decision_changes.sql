SELECT prediction_id, subscriber_id, previous_decision, decision, previous_at, created_at AS changed_at
FROM (
  SELECT *, lag(decision) OVER w AS previous_decision, lag(created_at) OVER w AS previous_at
  FROM prediction_log
  WHERE decision IS NOT NULL AND subscriber_id <> 'UNKNOWN'
  WINDOW w AS (PARTITION BY subscriber_id ORDER BY created_at, prediction_id)
)
WHERE previous_decision <> decision
