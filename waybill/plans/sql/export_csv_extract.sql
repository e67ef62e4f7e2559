SELECT nullif(shipment_id, '') AS shipment_id, nullif(customer_id, '') AS customer_id,
       nullif(warehouse_id, '') AS warehouse_id, nullif(carrier_name, '') AS carrier,
       shipment_date, expected_delivery_date, actual_delivery_date, nullif(status, '') AS status,
       package_weight_kg, shipping_cost, nullif(destination_region, '') AS destination_region
FROM shipments LEFT JOIN carriers USING (carrier_id)
