SELECT intake_id, 'customer_id' AS column_name, shipment_id, count(*) AS copies
FROM shipment_intake ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT intake_id, 'warehouse_id' AS column_name, shipment_id, count(*) AS copies
FROM shipment_intake ANTI JOIN warehouses USING (warehouse_id)
WHERE warehouse_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT intake_id, 'carrier_id' AS column_name, shipment_id, count(*) AS copies
FROM shipment_intake ANTI JOIN carriers USING (carrier_id)
WHERE carrier_id IS NOT NULL GROUP BY ALL
