WITH gate AS (
    SELECT count(*) = 0 AS passed FROM shipments
    WHERE package_weight_kg <= 0 OR shipping_cost < 0
       OR customer_id NOT IN (SELECT customer_id FROM customers)
       OR warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
       OR carrier_id NOT IN (SELECT carrier_id FROM carriers)
), published AS (
    SELECT * REPLACE (nullif(destination_region, '') AS destination_region)
    FROM shipments WHERE (SELECT passed FROM gate)
)
SELECT s.*, customer_name, c.region AS customer_region, warehouse_name,
       w.region AS warehouse_region, capacity, carrier_name, service_level,
       (actual_delivery_date - shipment_date)::INT AS delivery_days,
       (actual_delivery_date - expected_delivery_date)::INT AS delay_days,
       CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1
            WHEN actual_delivery_date IS NOT NULL THEN 0 END AS on_time_flag,
       -- Rounded half up to 13 places in whole numbers, as DuckDB divides decimals as doubles.
       ((((200 * shipping_cost)::HUGEINT * 10000000000000 + (100 * package_weight_kg)::HUGEINT)
           // (200 * package_weight_kg)::HUGEINT)::DECIMAL(25, 0) * 0.0000000000001
       )::DECIMAL(25, 13) AS shipping_cost_per_kg,
       year(shipment_date)::INT AS shipment_year, month(shipment_date)::INT AS shipment_month,
       (row_number() OVER history)::INT AS customer_shipment_number,
       lag(shipment_date) OVER history AS previous_shipment_date
FROM published s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN carriers k ON k.carrier_id = s.carrier_id
WINDOW history AS (PARTITION BY s.customer_id ORDER BY shipment_date NULLS FIRST, shipment_id)
