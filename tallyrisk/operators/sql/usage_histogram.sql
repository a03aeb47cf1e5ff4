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
b0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM b),
c AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER), 49) AS bin, count(*) AS n FROM v, w GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i))
SELECT bins.bin, lo + CAST(bins.bin AS DOUBLE) * w AS lower, lo + CAST(bins.bin + 1 AS DOUBLE) * w AS upper,
       coalesce(c.n, 0) AS count
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
