WITH d AS (
  SELECT record_id, any_value(subscriber_id) AS subscriber_id, any_value(record_opening_time) AS record_opening_time,
         any_value(cc_input_octets_bytes) AS i, any_value(cc_output_octets_bytes) AS o
  FROM usage_sessions
  GROUP BY record_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY record_id DESC) AS rk
  FROM d
  WHERE subscriber_id IS NOT NULL
)
SELECT subscriber_id, CAST(rk AS INTEGER) AS rank, record_id, record_opening_time,
       CAST(printf('%.4f', coalesce(i, 0) / 1048576.0) AS DOUBLE) + 0.0 AS download_mb,
       CAST(printf('%.4f', coalesce(o, 0) / 1048576.0) AS DOUBLE) + 0.0 AS upload_mb,
       CAST(printf('%.4f', coalesce(i, 0) / 1048576.0 + coalesce(o, 0) / 1048576.0) AS DOUBLE) + 0.0 AS usage_mb
FROM r
WHERE rk <= 10
