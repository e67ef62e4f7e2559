SELECT warehouse_id, destination_region, region AS warehouse_region, count(*) AS shipment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_region) AS destination_share,
       sum(shipping_cost)::DOUBLE / sum(package_weight_kg)::DOUBLE AS cost_per_kg,
       avg(expected_delivery_date - shipment_date) AS avg_promised_days,
       avg(actual_delivery_date - shipment_date) AS avg_delivery_days,
       avg((actual_delivery_date <= expected_delivery_date)::INT) AS on_time_rate
FROM shipments LEFT JOIN warehouses USING (warehouse_id)
WHERE package_weight_kg > 0 AND shipping_cost >= 0
GROUP BY warehouse_id, destination_region, region
