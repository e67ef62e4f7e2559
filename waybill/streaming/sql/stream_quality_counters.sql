WITH landed AS (
    SELECT *, count(*) AS copies,
           coalesce(shipment_id IS NOT NULL AND customer_id IS NOT NULL AND warehouse_id IS NOT NULL
                    AND package_weight_kg > 0 AND shipping_cost >= 0, false) AS is_valid
    FROM shipment_intake GROUP BY ALL
)
SELECT loaded_at::DATE AS load_date, sum(copies)::BIGINT AS received_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND c.customer_id IS NULL) AS missing_customers,
       count(*) FILTER (is_valid AND w.warehouse_id IS NULL) AS missing_warehouses,
       count(*) FILTER (is_valid AND k.carrier_id IS NULL) AS missing_carriers
FROM landed s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN carriers k ON k.carrier_id = s.carrier_id
GROUP BY ALL
