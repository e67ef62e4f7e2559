WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), clean AS (
    SELECT * EXCLUDE (intake_id, loaded_at) FROM current
    WHERE customer_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND package_weight_kg > 0 AND shipping_cost >= 0
)
SELECT s.*, customer_name, c.region AS customer_region, warehouse_name,
       w.region AS warehouse_region, capacity, carrier_name, service_level,
       (actual_delivery_date - shipment_date)::INT AS delivery_days,
       (actual_delivery_date - expected_delivery_date)::INT AS delay_days,
       CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1
            WHEN actual_delivery_date IS NOT NULL THEN 0 END AS on_time_flag,
       shipping_cost::DOUBLE / package_weight_kg::DOUBLE AS shipping_cost_per_kg,
       year(shipment_date)::INT AS shipment_year, month(shipment_date)::INT AS shipment_month,
       (row_number() OVER history)::INT AS customer_shipment_number,
       lag(shipment_date) OVER history AS previous_shipment_date
FROM clean s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN carriers k ON k.carrier_id = s.carrier_id
WINDOW history AS (PARTITION BY s.customer_id ORDER BY shipment_date NULLS FIRST, shipment_id)
