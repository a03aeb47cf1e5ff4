WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY created_at DESC, prediction_id DESC) AS rk
  FROM prediction_log
  WHERE subscriber_id IS NOT NULL
)
SELECT subscriber_id, CAST(rk AS INTEGER) AS rank, prediction_id, created_at, decision, final_score, triggered_rules
FROM r
WHERE rk <= 10
