SELECT CAST(decision AS VARCHAR) AS value, count(*) AS count
FROM prediction_log
WHERE decision IS NOT NULL
GROUP BY 1
ORDER BY count DESC, value
