WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), clean AS (
    SELECT * EXCLUDE (intake_id, loaded_at) FROM current
    WHERE customer_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND package_weight_kg > 0 AND shipping_cost >= 0
), counters AS (
    SELECT (SELECT count(*) FROM shipment_intake) AS source_rows,
           count(*) AS processed_rows,
           count(*) - count(customer_name) AS missing_customers,
           count(*) - count(warehouse_name) AS missing_warehouses,
           count(*) - count(carrier_name) AS missing_carriers
    FROM clean
    LEFT JOIN customer_intake USING (customer_id)
    LEFT JOIN warehouses USING (warehouse_id)
    LEFT JOIN carriers USING (carrier_id)
)
SELECT *, CASE WHEN source_rows <> processed_rows THEN 'reconciliation_failed'
               WHEN missing_customers + missing_warehouses + missing_carriers > 0
                   THEN 'references_failed'
               ELSE 'passed' END AS verdict
FROM counters
