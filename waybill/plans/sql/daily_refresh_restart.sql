WITH gate AS (
    SELECT count(*) = 0 AS passed FROM shipments
    WHERE package_weight_kg <= 0 OR shipping_cost < 0
       OR customer_id NOT IN (SELECT customer_id FROM customers)
       OR warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
       OR carrier_id NOT IN (SELECT carrier_id FROM carriers)
), stages (stage, tries, n) AS (
    SELECT 'etl', 1, count(*) FROM shipments
    UNION ALL SELECT 'models', 2, count(DISTINCT destination_region) FROM shipments
    UNION ALL SELECT 'tests', 1, 11
)
SELECT stage,
       CASE WHEN passed THEN 'succeeded' WHEN stage = 'etl' THEN 'failed'
            ELSE 'skipped' END AS state,
       CASE WHEN passed THEN tries WHEN stage = 'etl' THEN 3 ELSE 0 END AS attempts,
       CASE WHEN passed THEN n END AS row_count
FROM (SELECT *, (SELECT passed FROM gate) AS passed FROM stages)
