WITH fact AS (
    SELECT count(*) AS n, count(DISTINCT destination_region) AS regions,
           coalesce(sum(shipping_cost), 0)::DECIMAL(22, 2) AS cost
    FROM shipments
)
SELECT 'stg_shipments' AS model_name, 'view' AS kind, 11 AS column_count, n AS row_count,
       cost AS total_shipping_cost FROM fact
UNION ALL SELECT 'stg_customers', 'view', 6, count(*), NULL FROM customers
UNION ALL SELECT 'stg_warehouses', 'view', 3, count(*), NULL FROM warehouses
UNION ALL SELECT 'stg_carriers', 'view', 2, count(*), NULL FROM carriers
UNION ALL SELECT 'int_shipments_enriched', 'table', 20, n, cost FROM fact
UNION ALL SELECT 'fct_shipment_performance', 'table', 9, regions, cost FROM fact
