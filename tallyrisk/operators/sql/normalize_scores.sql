WITH b AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM prediction_log)
SELECT prediction_id,
       least(greatest(1.0 - (raw_score - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END, 0.0), 1.0) AS fraud_score
FROM prediction_log, b
