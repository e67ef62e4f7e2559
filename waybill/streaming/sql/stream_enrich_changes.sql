SELECT DISTINCT change_id, shipment_id, changed_at, status, customer_name, warehouse_name,
       carrier_name,
       (actual_delivery_date - shipment_date)::INT AS delivery_days,
       (actual_delivery_date - expected_delivery_date)::INT AS delay_days,
       CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1
            WHEN actual_delivery_date IS NOT NULL THEN 0 END AS on_time_flag,
       -- Rounded half up to 13 places in whole numbers, as DuckDB divides decimals as doubles.
       ((((200 * shipping_cost)::HUGEINT * 10000000000000 + (100 * package_weight_kg)::HUGEINT)
           // (200 * package_weight_kg)::HUGEINT)::DECIMAL(25, 0) * 0.0000000000001
       )::DECIMAL(25, 13) AS shipping_cost_per_kg
FROM shipment_changes s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN carriers k ON k.carrier_id = s.carrier_id
WHERE op <> 'D' AND package_weight_kg > 0 AND shipping_cost >= 0
