SELECT CAST(row_number() OVER (ORDER BY raw_score ASC NULLS LAST, ml_score DESC NULLS LAST, prediction_id) AS INTEGER) AS rank,
       prediction_id, subscriber_id, raw_score, ml_score, label
FROM prediction_log
WHERE created_at = (SELECT max(created_at) FROM prediction_log)
ORDER BY raw_score ASC NULLS LAST, ml_score DESC NULLS LAST, prediction_id
LIMIT 20
