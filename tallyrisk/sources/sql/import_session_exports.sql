WITH r AS (
  SELECT DISTINCT ON (line_id) * FROM raw_session_rows ORDER BY line_id
), c AS (
  SELECT line_id, subscriber_id, mac_address,
         regexp_replace(record_opening_time, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t_open,
         regexp_replace(record_closing_time, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t_close,
         regexp_replace(load_date, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t_load,
         regexp_replace(cc_total_octets_bytes, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS n_total,
         regexp_replace(cc_input_octets_bytes, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS n_in,
         regexp_replace(cc_output_octets_bytes, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS n_out,
         regexp_replace(usage_mb, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS n_usage
  FROM r
  WHERE subscriber_id IS NOT NULL
    AND regexp_replace(subscriber_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
)
SELECT line_id, subscriber_id,
       CASE WHEN regexp_full_match(t_open, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:[0-5]\d)(\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)?')
            THEN try_strptime(regexp_extract(t_open, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                              coalesce(nullif(regexp_extract(t_open, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' ||
                              rpad(regexp_extract(t_open, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0'),
                              '%Y-%m-%d %H:%M:%S.%f') END AS record_opening_time,
       CASE WHEN regexp_full_match(t_close, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:[0-5]\d)(\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)?')
            THEN try_strptime(regexp_extract(t_close, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                              coalesce(nullif(regexp_extract(t_close, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' ||
                              rpad(regexp_extract(t_close, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0'),
                              '%Y-%m-%d %H:%M:%S.%f') END AS record_closing_time,
       CASE WHEN regexp_full_match(n_total, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(CASE WHEN regexp_matches(n_total, '[eE]') THEN
                               CASE WHEN TRY_CAST(n_total AS DOUBLE) = floor(TRY_CAST(n_total AS DOUBLE)) THEN TRY_CAST(TRY_CAST(n_total AS DOUBLE) AS HUGEINT) END
                          ELSE CASE WHEN TRY_CAST(n_total AS DECIMAL(38, 18)) = floor(TRY_CAST(n_total AS DECIMAL(38, 18))) THEN TRY_CAST(TRY_CAST(n_total AS DECIMAL(38, 18)) AS HUGEINT) END END AS BIGINT) END AS cc_total_octets_bytes,
       CASE WHEN regexp_full_match(n_in, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(CASE WHEN regexp_matches(n_in, '[eE]') THEN
                               CASE WHEN TRY_CAST(n_in AS DOUBLE) = floor(TRY_CAST(n_in AS DOUBLE)) THEN TRY_CAST(TRY_CAST(n_in AS DOUBLE) AS HUGEINT) END
                          ELSE CASE WHEN TRY_CAST(n_in AS DECIMAL(38, 18)) = floor(TRY_CAST(n_in AS DECIMAL(38, 18))) THEN TRY_CAST(TRY_CAST(n_in AS DECIMAL(38, 18)) AS HUGEINT) END END AS BIGINT) END AS cc_input_octets_bytes,
       CASE WHEN regexp_full_match(n_out, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(CASE WHEN regexp_matches(n_out, '[eE]') THEN
                               CASE WHEN TRY_CAST(n_out AS DOUBLE) = floor(TRY_CAST(n_out AS DOUBLE)) THEN TRY_CAST(TRY_CAST(n_out AS DOUBLE) AS HUGEINT) END
                          ELSE CASE WHEN TRY_CAST(n_out AS DECIMAL(38, 18)) = floor(TRY_CAST(n_out AS DECIMAL(38, 18))) THEN TRY_CAST(TRY_CAST(n_out AS DECIMAL(38, 18)) AS HUGEINT) END END AS BIGINT) END AS cc_output_octets_bytes,
       CASE WHEN regexp_full_match(t_load, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:[0-5]\d)(\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)?')
            THEN try_strptime(regexp_extract(t_load, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                              coalesce(nullif(regexp_extract(t_load, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' ||
                              rpad(regexp_extract(t_load, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0'),
                              '%Y-%m-%d %H:%M:%S.%f') END AS load_date,
       mac_address,
       CASE WHEN regexp_full_match(n_usage, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(n_usage AS DOUBLE))
            THEN TRY_CAST(n_usage AS DOUBLE) END AS usage_mb
FROM c
