WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), current_customers AS (
    SELECT * FROM customer_intake
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY intake_id DESC) = 1
), loaded_customers AS (
    SELECT * FROM current_customers
    WHERE length(customer_id) <= 20 AND length(customer_name) <= 100
      AND coalesce(length(email), 0) <= 150 AND coalesce(length(city), 0) <= 100
      AND coalesce(length(region), 0) <= 50
), loaded_shipments AS (
    SELECT * FROM current
    WHERE length(shipment_id) <= 30 AND length(status) <= 30 AND length(destination_region) <= 50
      AND abs(package_weight_kg) < 100000000 AND abs(shipping_cost) < 10000000000
      AND shipment_date IS NOT NULL AND expected_delivery_date IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM loaded_customers)
      AND warehouse_id IN (SELECT warehouse_id FROM warehouses)
      AND carrier_id IN (SELECT carrier_id FROM carriers)
), counts (table_name, offered_rows, loaded_rows) AS (
    SELECT 'customers', count(*), (SELECT count(*) FROM loaded_customers) FROM customer_intake
    UNION ALL SELECT 'warehouses', count(*), count(*) FROM warehouses
    UNION ALL SELECT 'carriers', count(*), count(*) FROM carriers
    UNION ALL
    SELECT 'shipments', count(*), (SELECT count(*) FROM loaded_shipments) FROM shipment_intake
)
SELECT *, offered_rows - loaded_rows AS rejected_rows FROM counts
