SELECT shipment_id, customer_id, customer_name, city AS customer_city,
       customers.region AS customer_region, warehouse_id, warehouse_name,
       warehouses.region AS warehouse_region, carrier_id, carrier_name,
       shipments.* EXCLUDE (shipment_id, customer_id, warehouse_id, carrier_id),
       (actual_delivery_date - expected_delivery_date)::INT AS delivery_delay_days,
       coalesce(delivery_delay_days > 0, false)::INT AS is_delayed,
       (status = 'Cancelled')::INT AS is_cancelled
FROM shipments
LEFT JOIN customers USING (customer_id)
LEFT JOIN warehouses USING (warehouse_id)
LEFT JOIN carriers USING (carrier_id)
