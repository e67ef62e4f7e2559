SELECT shipment_id, min(shipment_id) OVER booking AS original_shipment_id, customer_id,
       shipping_cost, count(*) OVER booking AS booking_count
FROM shipments
WINDOW booking AS (PARTITION BY customer_id, warehouse_id, carrier_id, shipment_date,
                                destination_region, package_weight_kg, shipping_cost)
QUALIFY shipment_id <> original_shipment_id
