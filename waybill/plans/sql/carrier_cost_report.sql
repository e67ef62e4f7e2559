SELECT carrier_name, sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
       avg(actual_delivery_date - expected_delivery_date) AS avg_delay_days
FROM shipments LEFT JOIN carriers USING (carrier_id)
WHERE package_weight_kg > 0 AND shipping_cost >= 0
GROUP BY ALL ORDER BY total_shipping_cost DESC, carrier_name NULLS LAST LIMIT 10
