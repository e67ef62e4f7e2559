WITH split AS (
    SELECT *,
           regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){10}') AS shaped,
           [CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                 ELSE x END
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM shipment_extract
), judged AS (
    SELECT file_name, line_no, f, carrier_id, CASE
        WHEN starts_with(line, 'shipment_id,') THEN 'header'
        WHEN NOT shaped THEN 'bad_shape'
        WHEN list_contains(f[1:6] || f[8:11], '') THEN 'missing_value'
        WHEN list_bool_or([x <> '' AND NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND x >= '0001' AND try_cast(x AS DATE) IS NOT NULL) FOR x IN f[5:7]])
            THEN 'bad_date'
        WHEN NOT regexp_full_match(f[9], '-?[0-9]{1,8}(\.[0-9]{1,2})?')
          OR NOT regexp_full_match(f[10], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_number'
        WHEN carrier_id IS NULL THEN 'unknown_carrier'
        ELSE 'ok' END AS outcome
    FROM split LEFT JOIN carriers ON carrier_name = f[4]
)
SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM judged GROUP BY ALL
