WITH a AS (
  SELECT count(*) AS rows_, count(DISTINCT subscriber_id) AS subs, count(subscriber_id) AS with_id,
         count_if(record_closing_time > record_opening_time) AS after_, count_if(record_closing_time < record_opening_time) AS before_,
         count_if(record_id IS NULL) AS n1, count_if(subscriber_id IS NULL) AS n2, count_if(record_opening_time IS NULL) AS n3,
         count_if(record_closing_time IS NULL) AS n4, count_if(cc_total_octets_bytes IS NULL) AS n5,
         count_if(cc_input_octets_bytes IS NULL) AS n6, count_if(cc_output_octets_bytes IS NULL) AS n7,
         count_if(load_date IS NULL) AS n8, count_if(mac_address IS NULL) AS n9, count_if(ymd IS NULL) AS n10
  FROM usage_sessions
), g AS (
  SELECT count(*) AS c FROM usage_sessions
  GROUP BY subscriber_id, record_opening_time, record_closing_time, cc_total_octets_bytes, cc_input_octets_bytes,
           cc_output_octets_bytes, load_date, mac_address, ymd
), d AS (SELECT CAST(sum(c - 1) AS DOUBLE) AS dups FROM g)
SELECT metric, value FROM (
  SELECT 'rows' AS metric, CAST(rows_ AS DOUBLE) AS value FROM a UNION ALL
  SELECT 'subscribers', CAST(subs AS DOUBLE) FROM a UNION ALL
  SELECT 'sessions_per_subscriber', CASE WHEN subs = 0 THEN NULL ELSE CAST(with_id AS DOUBLE) / subs END FROM a UNION ALL
  SELECT 'duplicate_rows', dups FROM d UNION ALL
  SELECT 'closes_after_open', CAST(after_ AS DOUBLE) FROM a UNION ALL
  SELECT 'closes_before_open', CAST(before_ AS DOUBLE) FROM a UNION ALL
  SELECT 'null_record_id', CAST(n1 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_subscriber_id', CAST(n2 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_record_opening_time', CAST(n3 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_record_closing_time', CAST(n4 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_cc_total_octets_bytes', CAST(n5 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_cc_input_octets_bytes', CAST(n6 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_cc_output_octets_bytes', CAST(n7 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_load_date', CAST(n8 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_mac_address', CAST(n9 AS DOUBLE) FROM a UNION ALL
  SELECT 'null_ymd', CAST(n10 AS DOUBLE) FROM a
)
