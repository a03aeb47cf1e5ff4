SELECT prediction_id, CASE label WHEN 1 THEN 'Anomaly' WHEN 0 THEN 'Normal' END AS status
FROM prediction_log
