SELECT CAST(row_number() OVER (ORDER BY created_at DESC, prediction_id DESC) AS INTEGER) AS rank,
       prediction_id, subscriber_id, created_at, decision, final_score
FROM prediction_log
ORDER BY created_at DESC, prediction_id DESC
LIMIT 5
