SELECT destination_region, sum(shipping_cost)::DECIMAL(22, 2) AS shipping_cost,
       avg(actual_delivery_date - expected_delivery_date) AS avg_delay_days,
       avg((actual_delivery_date <= expected_delivery_date)::INT) AS on_time_rate
FROM shipments
WHERE package_weight_kg > 0 AND shipping_cost >= 0
GROUP BY ALL ORDER BY destination_region LIMIT 20
