WITH spellings (column_name, spelling, shipment_count) AS (
    SELECT 'status', status, count(*) FROM shipments GROUP BY ALL
    UNION ALL SELECT 'destination_region', destination_region, count(*) FROM shipments GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY column_name, translate(trim(spelling, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY shipment_count DESC, spelling) AS usual_spelling
FROM spellings
