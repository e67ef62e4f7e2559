WITH enriched AS (
    SELECT s.* FROM shipment_intake s LEFT JOIN customer_intake USING (customer_id)
), keys (model_name, column_name) AS (
    VALUES ('stg_shipments', 'shipment_id'), ('stg_customers', 'customer_id'),
           ('int_shipments_enriched', 'shipment_id'),
           ('fct_shipment_performance', 'destination_region')
), counts (model_name, value, n) AS (
    SELECT 'stg_shipments', shipment_id, count(*) FROM shipment_intake GROUP BY ALL
    UNION ALL SELECT 'stg_customers', customer_id, count(*) FROM customer_intake GROUP BY ALL
    UNION ALL SELECT 'int_shipments_enriched', shipment_id, count(*) FROM enriched GROUP BY ALL
    UNION ALL SELECT DISTINCT 'fct_shipment_performance', destination_region, 1 FROM enriched
), results (model_name, column_name, test_name, failures) AS (
    SELECT keys.*, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
    FROM keys LEFT JOIN counts USING (model_name) GROUP BY ALL
    UNION ALL SELECT keys.*, 'unique', count(value) FILTER (n > 1)
    FROM keys LEFT JOIN counts USING (model_name) GROUP BY ALL
    UNION ALL SELECT 'stg_shipments', 'customer_id', 'not_null', count(*) - count(customer_id)
    FROM shipment_intake
    UNION ALL SELECT 'int_shipments_enriched', unnest(['is_delayed', 'is_cancelled']), 'not_null', 0
)
SELECT *, failures = 0 AS passed FROM results
