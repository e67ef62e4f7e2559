WITH results (table_name, result) AS (
    SELECT 'shipment_intake', unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('warehouse_id', 'not_null', count(*) - count(warehouse_id)),
        ('carrier_id', 'not_null', count(*) - count(carrier_id)),
        ('shipment_date', 'not_null', count(*) - count(shipment_date)),
        ('expected_delivery_date', 'not_null', count(*) - count(expected_delivery_date)),
        ('status', 'not_null', count(*) - count(status)),
        ('package_weight_kg', 'not_null', count(*) - count(package_weight_kg)),
        ('shipping_cost', 'not_null', count(*) - count(shipping_cost)),
        ('destination_region', 'not_null', count(*) - count(destination_region)),
        ('shipment_id', 'max_length', count(*) FILTER (length(shipment_id) > 30)),
        ('customer_id', 'max_length', count(*) FILTER (length(customer_id) > 20)),
        ('warehouse_id', 'max_length', count(*) FILTER (length(warehouse_id) > 20)),
        ('status', 'max_length', count(*) FILTER (length(status) > 30)),
        ('destination_region', 'max_length', count(*) FILTER (length(destination_region) > 50)),
        ('package_weight_kg', 'precision', count(*) FILTER (abs(package_weight_kg) >= 100000000)),
        ('shipping_cost', 'precision', count(*) FILTER (abs(shipping_cost) >= 10000000000))
    ]) FROM shipment_intake
    UNION ALL
    SELECT 'customer_intake', unnest([
        ('customer_name', 'not_null', count(*) - count(customer_name)),
        ('customer_id', 'max_length', count(*) FILTER (length(customer_id) > 20)),
        ('customer_name', 'max_length', count(*) FILTER (length(customer_name) > 100)),
        ('email', 'max_length', count(*) FILTER (length(email) > 150)),
        ('city', 'max_length', count(*) FILTER (length(city) > 100)),
        ('region', 'max_length', count(*) FILTER (length(region) > 50))
    ]) FROM customer_intake
    UNION ALL
    SELECT 'warehouses', unnest([
        ('warehouse_name', 'not_null', count(*) - count(warehouse_name)),
        ('region', 'not_null', count(*) - count(region)),
        ('capacity', 'not_null', count(*) - count(capacity)),
        ('warehouse_id', 'max_length', count(*) FILTER (length(warehouse_id) > 20)),
        ('warehouse_name', 'max_length', count(*) FILTER (length(warehouse_name) > 100)),
        ('region', 'max_length', count(*) FILTER (length(region) > 50))
    ]) FROM warehouses
    UNION ALL
    SELECT 'carriers', unnest([
        ('carrier_name', 'not_null', count(*) - count(carrier_name)),
        ('service_level', 'not_null', count(*) - count(service_level)),
        ('carrier_name', 'max_length', count(*) FILTER (length(carrier_name) > 100)),
        ('service_level', 'max_length', count(*) FILTER (length(service_level) > 50))
    ]) FROM carriers
)
SELECT table_name, result[1] AS column_name, result[2] AS rule_name, result[3] AS failing_rows
FROM results
