WITH gate AS (
    SELECT count(*) = 0 AS passed FROM shipments
    WHERE package_weight_kg <= 0 OR shipping_cost < 0
       OR customer_id NOT IN (SELECT customer_id FROM customers)
       OR warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
       OR carrier_id NOT IN (SELECT carrier_id FROM carriers)
), totals AS (
    SELECT count(*) AS n, count(DISTINCT destination_region) AS regions,
           coalesce(sum(shipping_cost), 0)::DECIMAL(22, 2) AS cost
    FROM shipments
), outputs (output_name, stage, n, cost) AS (
    SELECT 'processed_shipments', 'etl', n, cost FROM totals
    UNION ALL SELECT 'int_shipments_enriched', 'models', n, cost FROM totals
    UNION ALL SELECT 'fct_shipment_performance', 'models', regions, cost FROM totals
    UNION ALL SELECT 'test_results', 'tests', 11, NULL
)
SELECT output_name, stage,
       CASE WHEN passed THEN 'succeeded' WHEN stage = 'etl' THEN 'failed'
            ELSE 'skipped' END AS state,
       CASE WHEN passed THEN n END AS row_count,
       CASE WHEN passed THEN cost END AS total_shipping_cost
FROM (SELECT *, (SELECT passed FROM gate) AS passed FROM outputs)
