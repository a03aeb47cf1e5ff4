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
rows_ AS (
  SELECT * FROM tp WHERE total_download_mb IS NOT NULL AND total_upload_mb IS NOT NULL AND total_usage_mb IS NOT NULL AND avg_usage_mb IS NOT NULL AND max_usage_mb IS NOT NULL AND Number_of_sessions IS NOT NULL
),
st AS (
  SELECT avg(CAST(total_download_mb AS DOUBLE)) AS m0, stddev_pop(CAST(total_download_mb AS DOUBLE)) AS s0,
         avg(CAST(total_upload_mb AS DOUBLE)) AS m1, stddev_pop(CAST(total_upload_mb AS DOUBLE)) AS s1,
         avg(CAST(total_usage_mb AS DOUBLE)) AS m2, stddev_pop(CAST(total_usage_mb AS DOUBLE)) AS s2,
         avg(CAST(avg_usage_mb AS DOUBLE)) AS m3, stddev_pop(CAST(avg_usage_mb AS DOUBLE)) AS s3,
         avg(CAST(max_usage_mb AS DOUBLE)) AS m4, stddev_pop(CAST(max_usage_mb AS DOUBLE)) AS s4,
         avg(CAST(Number_of_sessions AS DOUBLE)) AS m5, stddev_pop(CAST(Number_of_sessions AS DOUBLE)) AS s5
  FROM rows_
),
z AS (
  SELECT subscriber_id,
         (CAST(total_download_mb AS DOUBLE) - m0) / CASE WHEN s0 = 0 OR s0 IS NULL THEN 1.0 ELSE s0 END AS z0,
         (CAST(total_upload_mb AS DOUBLE) - m1) / CASE WHEN s1 = 0 OR s1 IS NULL THEN 1.0 ELSE s1 END AS z1,
         (CAST(total_usage_mb AS DOUBLE) - m2) / CASE WHEN s2 = 0 OR s2 IS NULL THEN 1.0 ELSE s2 END AS z2,
         (CAST(avg_usage_mb AS DOUBLE) - m3) / CASE WHEN s3 = 0 OR s3 IS NULL THEN 1.0 ELSE s3 END AS z3,
         (CAST(max_usage_mb AS DOUBLE) - m4) / CASE WHEN s4 = 0 OR s4 IS NULL THEN 1.0 ELSE s4 END AS z4,
         (CAST(Number_of_sessions AS DOUBLE) - m5) / CASE WHEN s5 = 0 OR s5 IS NULL THEN 1.0 ELSE s5 END AS z5
  FROM rows_, st
),
pairs AS (
  SELECT a.subscriber_id AS p, b.subscriber_id AS o, sqrt((a.z0 - b.z0) * (a.z0 - b.z0) + (a.z1 - b.z1) * (a.z1 - b.z1) + (a.z2 - b.z2) * (a.z2 - b.z2) + (a.z3 - b.z3) * (a.z3 - b.z3) + (a.z4 - b.z4) * (a.z4 - b.z4) + (a.z5 - b.z5) * (a.z5 - b.z5)) AS d
  FROM z a JOIN z b ON true
),
core AS (
  SELECT p, count_if(d <= 0.7) >= 10 AS is_core FROM pairs GROUP BY p
),
near AS (
  SELECT pairs.p, bool_or(c.is_core AND pairs.d <= 0.7) AS near_core
  FROM pairs JOIN core c ON c.p = pairs.o GROUP BY pairs.p
)
SELECT core.p AS subscriber_id, core.is_core,
       NOT core.is_core AND NOT near.near_core AS is_noise,
       CAST(NOT core.is_core AND NOT near.near_core AS INTEGER) AS label
FROM core JOIN near ON near.p = core.p
