WITH d AS (
  SELECT DISTINCT subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes,
         cc_input_octets_bytes, cc_output_octets_bytes, load_date, mac_address, ymd
  FROM usage_sessions
), a AS (
  SELECT subscriber_id,
         sum(cc_input_octets_bytes) AS in_b,
         sum(cc_output_octets_bytes) AS out_b,
         sum(cc_input_octets_bytes + cc_output_octets_bytes) AS us_b,
         count(cc_input_octets_bytes + cc_output_octets_bytes) AS us_n,
         max(cc_input_octets_bytes + cc_output_octets_bytes) AS us_max,
         count(record_opening_time) AS n_open
  FROM d
  WHERE subscriber_id IS NOT NULL
  GROUP BY subscriber_id
),
tp AS (
SELECT subscriber_id,
       coalesce(CAST(in_b AS DOUBLE) / 1048576.0, 0.0) AS total_download_mb,
       coalesce(CAST(out_b AS DOUBLE) / 1048576.0, 0.0) AS total_upload_mb,
       coalesce(CAST(us_b AS DOUBLE) / 1048576.0, 0.0) AS total_usage_mb,
       CASE WHEN us_n > 0 THEN (CAST(us_b AS DOUBLE) / 1048576.0) / us_n END AS avg_usage_mb,
       CAST(us_max AS DOUBLE) / 1048576.0 AS max_usage_mb,
       n_open AS Number_of_sessions,
       coalesce(CAST(out_b AS DOUBLE) / 1048576.0, 0.0) / (coalesce(CAST(in_b AS DOUBLE) / 1048576.0, 0.0) + 1.0) AS upload_ratio
FROM a
),
v AS (SELECT total_usage_mb AS x FROM tp WHERE total_usage_mb IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
wk AS (SELECT q1, med, q3,
              (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS wl,
              (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS wh
       FROM q)
SELECT q1, med AS median, q3, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM v WHERE x < wl OR x > wh) AS outliers
FROM wk
