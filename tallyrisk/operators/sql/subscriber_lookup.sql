WITH ids AS (
  SELECT unnest(['SUB_GWX0NAT1', 'SUB_GWX0NAT2', 'SUB_GWX0NAT3', 'SUB_NOSUCHID']) AS subscriber_id
), d AS (
  SELECT record_id, any_value(subscriber_id) AS subscriber_id, any_value(record_opening_time) AS t,
         any_value(cc_input_octets_bytes) AS i, any_value(cc_output_octets_bytes) AS o
  FROM usage_sessions GROUP BY record_id
), s AS (
  SELECT subscriber_id, row_number() OVER (PARTITION BY subscriber_id ORDER BY record_id DESC) AS rk, record_id, t,
         CAST(printf('%.4f', coalesce(i, 0) / 1048576.0 + coalesce(o, 0) / 1048576.0) AS DOUBLE) + 0.0 AS usage_mb
  FROM d WHERE subscriber_id IN (SELECT subscriber_id FROM ids)
), p AS (
  SELECT subscriber_id, row_number() OVER (PARTITION BY subscriber_id ORDER BY created_at DESC, prediction_id DESC) AS rk,
         prediction_id, created_at, decision, final_score
  FROM prediction_log WHERE subscriber_id IN (SELECT subscriber_id FROM ids)
)
SELECT subscriber_id, 'session' AS source, CAST(rk AS INTEGER) AS rank, record_id AS item_id, t AS at, usage_mb,
       CAST(NULL AS VARCHAR) AS decision, CAST(NULL AS DOUBLE) AS final_score
FROM s WHERE rk <= 10
UNION ALL
SELECT subscriber_id, 'prediction', CAST(rk AS INTEGER), prediction_id, created_at, CAST(NULL AS DOUBLE), decision, final_score
FROM p WHERE rk <= 10
