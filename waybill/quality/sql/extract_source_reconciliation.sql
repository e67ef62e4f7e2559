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
), compared AS (
    SELECT file_name, shipment_id IS NOT NULL AS known, shipping_cost,
           try_cast(f[10] AS DECIMAL(12, 2)) AS charged,
           f[2] = customer_id AND f[3] = warehouse_id AND judged.carrier_id = s.carrier_id
           AND f[5] = shipment_date::VARCHAR AND f[6] = expected_delivery_date::VARCHAR
           AND f[7] = coalesce(actual_delivery_date::VARCHAR, '') AND f[8] = status
           AND try_cast(f[9] AS DECIMAL(10, 2)) = package_weight_kg AND charged = shipping_cost
           AND f[11] = destination_region AS same
    FROM judged LEFT JOIN shipments s ON shipment_id = f[1]
    WHERE outcome = 'ok'
)
SELECT file_name, count(*) AS usable_lines, count(*) FILTER (known AND same) AS matching_lines,
       count(*) FILTER (known AND NOT same) AS differing_lines,
       count(*) FILTER (NOT known) AS unknown_lines,
       coalesce(sum(charged - shipping_cost), 0)::DECIMAL(22, 2) AS cost_difference,
       coalesce(sum(charged) FILTER (NOT known), 0)::DECIMAL(22, 2) AS unknown_cost
FROM compared GROUP BY file_name
